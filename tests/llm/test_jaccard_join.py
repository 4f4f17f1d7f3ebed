import random

import numpy as np
import pytest

from rentlens.llm import jaccard_join
from rentlens.llm.components import connected_components


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Class and number of links of every row, from all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and shared >= 0.8 * (len(sets[i]) + len(sets[j]) - shared) - 1e-9:
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((doc_id, least.get(root(i)), links[i]) for i, (doc_id, _) in enumerate(rows)), key=str)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "two words", "a a a a a a a a", "a a a a a"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([5, 9, 40, 150, 400]))]
        for _ in range(rng.choice([1, 2, 6, 20])):
            changed = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts += [" ".join(changed)] * rng.choice([1, 1, 3])
    return [(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [1024, 7])
def test_links_and_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(jaccard_join, "CROWDED", block - 2)
    rows = corpus(block)
    # A text that only a row without an id has is linked, too.
    rows += [(None, rows[40][1] + " more")]
    rows += [(rows[20][0], rows[20][1]), (None, rows[21][1]), (None, "nothing like the other texts here")]
    docs = spark.createDataFrame([(*row, "x", 5) for row in rows], "doc_id long, text string, band string, n_links int")
    found = jaccard_join.near_duplicates(docs)
    assert found.columns == ["doc_id", "class_id", "n_links"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)


def test_links_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 50)
    rows = [(2 * i + j, " ".join(f"w{i}x{k}" for k in range(100 + j))) for i in range(12) for j in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == [(i, i - i % 2, 1) for i in range(24)]


def test_pages_with_a_common_template_are_not_grouped(spark, monkeypatch):
    """Half of each page's words are shared: similar enough to meet in bands, but no near duplicates."""
    monkeypatch.setattr(jaccard_join, "CROWDED", 8)
    grouped = []

    def record(edges, *names):
        grouped.append(edges.count())
        return connected_components(edges, *names)

    monkeypatch.setattr(jaccard_join, "connected_components", record)
    template = " ".join(f"t{i}" for i in range(200))
    pages = [(page, f"{template} " + " ".join(f"p{page}x{i}" for i in range(200))) for page in range(600)]
    pages.append((600, pages[0][1] + " end"))
    found = jaccard_join.near_duplicates(spark.createDataFrame(pages, "doc_id long, text string")).where("n_links > 0")
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1), (600, 0, 1)]
    # Only the pair of near duplicates goes on to be verified, once for each band that it shares.
    assert 0 < grouped[0] <= 40 * 33 and grouped[1] == 2


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(0)
    needed = jaccard_join.needed_matches()
    for _ in range(200):
        shared, own = rng.integers(0, 1 << 63, 800, np.uint64), rng.integers(0, 1 << 63, 200, np.uint64)
        one = jaccard_join.minhashes(np.concatenate([shared, own[:100]]), 128, 2)
        two = jaccard_join.minhashes(np.concatenate([shared, own[100:]]), 128, 2)
        equal = np.cumsum(one == two)[31::32]
        assert (equal >= needed).all()


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)] + [(7, 7), (300, 300), (None, 5)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 180)]


def test_components_that_hang_on_one_node_need_no_round(spark, monkeypatch):
    from rentlens.llm import components
    edges = spark.createDataFrame([(5, 1), (1, 7), (7, 1), (4, 3), (2, 2), (None, 1)], "a int, b int")
    chain = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (9, 8), (7, 9)], "a int, b int")
    found = lambda links: sorted(map(tuple, components.connected_components(links, "a", "b").collect()))
    assert found(chain) == [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7), (9, 7)]
    monkeypatch.setattr(components, "_hang_on_least", None)
    assert found(edges) == [(1, 1), (3, 3), (4, 3), (5, 1), (7, 1)]


def test_what_earlier_operators_keep_is_freed():
    from rentlens.llm import quality_classifier, rows, tokens
    from rentlens.llm.bpe import read_definition
    tokens._encoder(read_definition("byte_bpe_50k.json")).encode("some words")
    quality_classifier.indicators("some words")
    assert tokens._encoder.cache_info().currsize and quality_classifier._words
    rows.empty_caches()
    assert not tokens._encoder.cache_info().currsize and not quality_classifier._words
