"""Near-duplicate documents: pairs whose sets of five-word shingles have a Jaccard similarity of 0.8.

1. Documents with the same set count as copies of one; only one of them goes on.
2. Sets that share a band of MinHash values are compared, and no others. Their MinHash values are
   taken a few at a time, and a pair is dropped once the posterior probability that it reaches the
   threshold falls below a tolerance. A band that very many sets share is divided by further
   values first, so pages that have a template in common don't meet in one place.
3. What is left hangs together in groups of likely near duplicates. Only their texts are moved,
   and each group is verified on the sets themselves, in blocks of bounded size.

No pair is ever a row: a block returns, for each document, its number of links and the smallest
document it hangs together with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F, types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rentlens.llm.components import connected_components
from rentlens.llm.rows import empty_caches, map_rows, map_texts

WORDS = 5
THRESHOLD = 0.8
#: Two sets of similarity 0.8 share no band with a probability of 5 in a million.
BANDS, BAND_VALUES = 40, 6
#: MinHash values compared at a time when pruning, and how many there are in all.
STEP, COMPARED = 32, 128
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-7
#: The most documents and shingles of a group that make one block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 21
#: Bands that more sets share are divided by four further values, twice if need be. Two sets of similarity 0.8
#: then miss each other with a probability of 5 in 100 million.
CROWDED, FURTHER = BLOCK_DOCUMENTS, 4
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The set of hashed runs of `words` words, sorted. Shorter texts are one run; empty ones have none.

    Words end at ASCII white space, and A-Z count as lower case."""
    found = text.encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for place in range(size):
        runs = runs * MIX + hashes[place:place + len(runs)]
        runs ^= runs >> np.uint64(32)
    return np.unique(runs * MIX)


def minhashes(runs: np.ndarray, count: int, seed: int) -> np.ndarray:
    """For each of `count` hash functions, the least hash of a set."""
    factors = np.random.default_rng(seed).integers(1 << 30, 1 << 31, count, dtype=np.uint64) * 2 + 1
    factors = factors.astype(np.uint32)
    values = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(least, (values[start:start + 256, None] * factors).min(0), out=least)
    return least


def needed_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After each step, the fewest equal MinHash values with which a pair stays.

    With any similarity equally likely beforehand, m equal values of n leave a posterior
    Beta(m + 1, n - m + 1); the chance that it exceeds the threshold is a binomial tail."""
    needed = []
    for n in range(STEP, COMPARED + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def compare_block(sets: list[np.ndarray], sides: list[int], copies: list[int],
                  threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Links in a block: for each set, its linked documents and the first set that it hangs together with.

    Sets are compared with those of the other side, or all with all if there is one side."""
    needed = needed_matches(threshold)
    count, several = len(sets), len(set(sides)) > 1
    values = np.stack([minhashes(s, COMPARED, seed=2) for s in sets])
    sides, copies = np.array(sides), np.array(copies)
    lengths = np.array([len(s) for s in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    local = np.split(local, np.cumsum(lengths)[:-1])
    marked = np.zeros(int(max(part.max() for part in local)) + 1, np.int32)
    links, first = np.zeros(count, np.int64), np.arange(count)
    for one in range(count - 1):
        others = np.arange(one + 1, count)
        if several:
            others = others[sides[others] != sides[one]]
        equal = np.zeros(len(others), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * STEP, (step + 1) * STEP)
            equal += (values[others, part] == values[one, part]).sum(1)
            others, equal = others[equal >= least], equal[equal >= least]
        if not len(others):
            continue
        marked[local[one]] = 1
        starts = np.concatenate([[0], np.cumsum(lengths[others])[:-1]])
        shared = np.add.reduceat(marked[np.concatenate([local[o] for o in others])], starts)
        marked[local[one]] = 0
        near = others[shared >= threshold * (lengths[one] + lengths[others] - shared) - 1e-9]
        links[one] += copies[near].sum()
        links[near] += copies[one]
        joined = np.unique(first[np.append(near, one)])
        first[np.isin(first, joined)] = joined[0]
    return links, first


def likely_links(values: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each row of MinHash values, the first row that it hangs together with by likely near duplicates.

    Rows are compared with those of the other side, or all with all if there is one side. Rows that
    hang together already are not compared again."""
    needed, several = needed_matches(), len(np.unique(sides)) > 1
    first = np.arange(len(values))
    for one in range(len(values) - 1):
        others = np.flatnonzero(first[one + 1:] != first[one]) + one + 1
        if several:
            others = others[sides[others] != sides[one]]
        equal = np.zeros(len(others), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * STEP, (step + 1) * STEP)
            equal += (values[others, part] == values[one, part]).sum(1)
            others, equal = others[equal >= least], equal[equal >= least]
        if len(others):
            joined = np.unique(first[np.append(others, one)])
            first[np.isin(first, joined)] = joined[0]
    return first


def _in_blocks(members: DataFrame, group: str, value: str) -> DataFrame:
    """Rows for every pair of blocks of a group, sorted by pair: group, low, high, set_key, block, copies, value."""
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "set_key", "block", "copies", value)
    return pairs.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def _block() -> Column:
    return F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int").alias("block")


def _by_pair_of_blocks(rows: Iterator[tuple]) -> Iterator[tuple[list, list, list, list]]:
    """The keys, blocks, copies and values of each pair of blocks that has two sets to compare."""
    for (_, low, high), block in groupby(rows, key=lambda row: row[:3]):
        # An id that is repeated with the same text brings its set more than once.
        distinct = list({row[3]: row for row in block}.values())
        keys, sides, copies, values = ([row[i] for row in distinct] for i in (3, 4, 5, 6))
        # Sets of one block are compared with each other only where it is paired with itself.
        if len(keys) > 1 and (low == high or len(set(sides)) > 1):
            yield keys, sides, copies, values


def _likely_pairs(sets: DataFrame) -> DataFrame:
    """Links that join likely near duplicates among sets that share a band: (set_key, first)."""
    def shared(members: DataFrame) -> DataFrame:
        """The rows of bands that bring sets together. Of bands with the same sets, one is enough."""
        bands = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), *(
            F.bit_xor(F.xxhash64(F.lit(seed), "set_key")).alias(f"mark{seed}") for seed in (0, 1))).where("n > 1")
        # Written out, so that the join may split bands of many rows.
        return members.join(bands.groupBy("n", "mark0", "mark1").agg(F.min("band").alias("band")).select(
            "band", "n").checkpoint(), "band")

    signatures = sets.select("set_key", "signature")
    members, ready = shared(sets.select("set_key", F.explode("bands").alias("band"))).checkpoint(), []
    for spread in (1, COMPARED // FURTHER):
        ready.append(members.where(F.col("n") <= CROWDED))
        # Values that lie next to each other the first time, and far apart the second.
        start = FURTHER if spread == 1 else 1
        further = F.transform(F.sequence(F.lit(0), F.lit(COMPARED // FURTHER - 1)), lambda i: F.xxhash64(
            "band", i, *(F.substring("signature", i * start + place * spread + 1, F.lit(1)) for place in range(FURTHER))))
        crowded = members.where(F.col("n") > CROWDED).join(signatures, "set_key")
        members = shared(crowded.select("set_key", F.explode(further).alias("band"))).checkpoint()
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    placed = reduce(DataFrame.unionByName, [*ready, members]).withColumn("blocks", blocks).select(
        "*", _block(), F.lit(1).alias("copies")).join(signatures, "set_key")

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        for keys, sides, _, signatures in _by_pair_of_blocks(rows):
            first = likely_links(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(keys), -1), np.array(sides))
            yield from ((key, keys[at]) for place, (key, at) in enumerate(zip(keys, first)) if at != place)

    return map_rows(_in_blocks(placed, "band", "signature"), link, T.StructType.fromDDL("set_key binary, first binary"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Link every document with those of at least the threshold's similarity.

    Returns one row per row of docs: id, class_id (the smallest id of the documents that hang
    together by links) and n_links (how many other rows are linked to this one, copies
    included). Documents without words, NULL ones included, have no links and are classes of
    their own; so is a document without a link. Rows that repeat an id, or have none, count one by one.
    """
    def summarized(texts: Iterable[str]) -> Iterator[tuple]:
        empty_caches()
        for text in texts:
            runs = shingles(text)
            bands = minhashes(runs, BANDS * BAND_VALUES, seed=1).reshape(BANDS, BAND_VALUES)
            keys = [xxh3_64_intdigest(band.tobytes(), seed=place) >> 1 for place, band in enumerate(bands)]
            # One byte of each value is enough: more pairs seem equal, never fewer.
            signature = minhashes(runs, COMPARED, seed=2).astype(np.uint8).tobytes()
            yield _set_key(runs), len(runs), keys if len(runs) else [], signature

    # A row without an id is found again by its text.
    keyed = docs.select(F.col(id_col), F.col(text_col), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("__hash"))
    rows = map_texts(keyed, summarized, "set_key binary, n_shingles long, bands array<long>, signature binary",
                     id_col, text_col, ("__hash",)).checkpoint()
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(id_col).alias("sample_id"), F.min("__hash").alias("sample_hash"), F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    ).withColumn("sample_hash", F.when(F.col("sample_id").isNull(), F.col("sample_hash"))).checkpoint()
    groups = connected_components(_likely_pairs(sets), "set_key", "first").withColumnsRenamed(
        {"node": "set_key", "component": "group"})
    found = _compare_groups(keyed, sets.drop("bands", "signature"), groups, id_col, text_col, threshold).checkpoint()

    classes = connected_components(found, "set_key", "first").withColumnRenamed("node", "set_key")
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    placed = (sets.select("set_key", "sample_id", "copies").join(classes, "set_key", "left")
              .join(links, "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    named = placed.groupBy("component").agg(F.min("sample_id").alias("class_id")).checkpoint()
    placed = placed.join(named, "component").select(
        "set_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select(id_col, "set_key").join(placed, "set_key", "left").select(
        id_col, F.coalesce("class_id", id_col).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _set_key(runs: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    return xxh3_128_digest(runs.tobytes())


def _compare_groups(keyed: DataFrame, sets: DataFrame, groups: DataFrame, id_col: str, text_col: str,
                    threshold: float) -> DataFrame:
    """Compare the sets of each group: (set_key, links, first), one row per set and pair of blocks."""
    members = sets.join(groups, "set_key")
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")).checkpoint()
    members = members.join(blocks, "group").select(
        "sample_id", "sample_hash", "group", F.col("set_key").alias("expected"), "copies", "blocks", _block())
    texts = keyed.withColumnsRenamed({id_col: "__id", text_col: "__text"}).join(members, F.col("__id").eqNullSafe(
        F.col("sample_id")) & F.col("__hash").eqNullSafe(F.col("sample_hash")))

    def runs_of(rows: Iterable[str]) -> Iterator[tuple]:
        empty_caches()
        for text in rows:
            runs = shingles(text)
            yield _set_key(runs), runs.tobytes()

    held = map_texts(texts, runs_of, "set_key binary, runs binary", "group", "__text",
                     ("expected", "copies", "block", "blocks")).where("set_key = expected")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for keys, sides, copies, runs in _by_pair_of_blocks(rows):
            links, first = compare_block([np.frombuffer(part, np.uint64) for part in runs], sides, copies, threshold)
            yield from ((keys[i], int(links[i]), keys[first[i]]) for i in np.flatnonzero(links))

    return map_rows(_in_blocks(held, "group", "runs"), compare,
                    T.StructType.fromDDL("set_key binary, links long, first binary"))
