"""Quality rules against plain loops; the classifier against labels it has not seen."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import quality_classifier as classifier, quality_rules as rules


def plain_counts(text):
    """n_words, n_dup_lines and n_repeat_words by loops over the text."""
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    dup = sum(line in lines[:i] for i, line in enumerate(lines))
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    return len(words), dup, len(covered)


def test_counts_match_plain_loops():
    rng = random.Random(4)
    parts = ["a", "b", "a b a", "c|", "$$", "é", " ", " ", "\n", "\n\n", "\t", " ", "\x1c", "x y z x y z"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        n_words, _, chars, symbols, dup, repeated = rules.text_counts(text)
        assert (n_words, dup, repeated) == plain_counts(text), text
        assert chars == sum(c not in " \t\n\v\f\r" for c in text)
        assert symbols == sum(c in "#*$%&|<>" for c in text)


def test_distances_find_what_lies_apart_in_its_group(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group, slope in (("a", 2.0), ("b", -2.0), (None, 0.5)):
        x = rng.normal(size=2000)
        rows += [(group, float(v), float(slope * v + rng.normal() / 10), False) for v in x]
        # Far from the line of its group, though each value alone is common.
        rows += [(group, 1.0, -slope + (0 if abs(slope) > 1 else -3.0), True)] * 100
    rows += [("lone", 1.0, 2.0, False), ("a", None, 2.0, None)]
    table = spark.createDataFrame(rows, "g string, x double, y double, apart boolean")
    found = rules.robust_distances(table, {"x": 0.01, "y": 0.01}, ("g",)).collect()
    assert len(found) == len(rows)
    assert all(r.distance > 100 for r in found if r.apart)
    # 18.4: one in 10,000 for two normal statistics.
    assert np.mean([r.distance > 18.4 for r in found if r.apart is False]) < 0.005
    assert [r.distance for r in found if r.apart is None] == [None]


def test_junk_copied_into_a_third_of_a_group_is_rejected(spark):
    # Both the normal texts and the junk are made up for this test.
    rng = random.Random(6)
    normal = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 120)))
              for _ in range(400)]
    texts = normal + [" ".join(f"$word{i}" for i in range(80))] * 200
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in rules.judge_quality(docs).where("kept").collect()} == set(range(len(normal)))


def test_odd_documents_get_a_verdict(spark):
    rows = [(1, None, None, None, "x"), (2, "", "en", "s", "x"), (None, "word " * 60, "en", "s", "x"),
            (4, " ".join(f"word{i}" for i in range(30000)), "en", "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance string")
    found = {r.doc_id: r for r in rules.judge_quality(docs).collect()}
    assert len(found) == 4 and [found[i].kept for i in (1, 2, None, 4)] == [False, False, False, True]
    assert rules.judge_quality(docs.limit(0)).count() == 0


def test_all_of_a_text_without_spaces_gives_indicators():
    start, end = "字" * 20 * classifier.WORD_CHARS, "$1%" * classifier.WORD_CHARS
    assert np.isin(classifier.indicators(end), classifier.indicators(start + end)).all()


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_classifier_on_labels_it_has_not_seen(labelled):
    docs, labels = labelled
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = classifier.train(docs, labels.where(~unseen))
    scored = classifier.score_quality(docs, model).join(labels.where(unseen), "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.93
    assert np.mean([r.score >= 0.7 for r in scored if r.quality]) > 0.97
    again = classifier.train(docs, labels.where(~unseen))
    assert np.array_equal(again.weights, model.weights) and again.slope == model.slope


def test_classifier_scores_odd_rows_and_keeps_all_columns(spark, labelled):
    model = classifier.train(*labelled)
    docs = spark.createDataFrame([(1, None, 5.0, "a"), (None, "", 5.0, "b"), (3, "$$$ " * 30000, None, "c"),
                                  (3, "$$$ " * 30000, None, "c")], "doc_id long, text string, score double, x string")
    scores = [r.score for r in classifier.score_quality(docs, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert classifier.keep_good(docs, model, least_score=0.0).collect() == docs.collect()
    assert classifier.score_quality(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        classifier.train(docs, labelled[1].limit(0))
