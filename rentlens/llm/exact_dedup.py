"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

The fingerprint of a text is a polynomial in its bytes. The value for a text follows from those
of its chunks, each shifted by the length of what stands after it, so chunks of huge texts are
hashed independently. Texts of equal length and fingerprint are then compared, one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, functions as F

from rentlens.llm.rows import map_texts

#: Two primes below 2**31, so that products fit 64 bits. Together they give 62 bits.
MODULI = (2147483647, 2147483629)
BASE = 1000003
CHUNK = 1 << 16
#: Bytes per row when texts are compared.
COMPARED_CHUNK = 1 << 20


@lru_cache
def _powers(modulus: int) -> np.ndarray:
    """BASE to the powers CHUNK-1 down to 0."""
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * BASE % modulus)
    return np.array(powers[::-1], np.uint64)


def fingerprint(data: bytes, modulus: int) -> int:
    """The polynomial of all bytes: chunk hashes, each shifted by the length of what follows it."""
    values = np.frombuffer(data, np.uint8)
    powers, total = _powers(modulus), 0
    for start in range(0, len(values), CHUNK):
        chunk = values[start:start + CHUNK].astype(np.uint64)
        total = combine(total, int(chunk @ powers[CHUNK - len(chunk):]) % modulus, len(chunk), modulus)
    return total


def combine(left: int, right: int, right_length: int, modulus: int) -> int:
    """The fingerprint of two joined texts from those of the parts."""
    return (left * pow(BASE, right_length, modulus) + right) % modulus


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     moduli: tuple[int, int] = MODULI) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z only.

    Returns one row per row of docs: id, keep_id (the largest id of the group), group_size,
    kept, true where the row's id is keep_id, and text_sha256, a name for the lower-cased text.
    NULL texts equal empty ones. Rows that repeat an id are each counted, and stay or go together.

    A group is never gathered in one task: counts, and the comparison of chunks (the least and
    the greatest chunk of a group must be the same), are combined before every shuffle.
    """
    def hashed(texts: Iterable[str], with_data: bool) -> Iterator[tuple]:
        for text in texts:
            data = text.encode().lower()
            first, second = (fingerprint(data, m) for m in moduli)
            name = sha256(data).hexdigest()
            yield (len(data), first << 31 | second, name, *([data] if with_data else []))

    key = ["n_bytes", "fingerprint"]
    schema = "n_bytes long, fingerprint long, text_sha256 string"
    rows = map_texts(docs, lambda texts: hashed(texts, False), schema, id_col, text_col).checkpoint()

    def grouped(table: DataFrame, by: list[str]) -> DataFrame:
        # Written out, so that the joins below may split the rows of a large group.
        return table.groupBy(by).agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()

    def result(table: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
        return table.join(groups, by).select(
            id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    groups = grouped(rows, key)
    repeated = groups.where("group_size > 1").select(key)
    texts = map_texts(docs, lambda texts: hashed(texts, True), schema + ", data binary", id_col, text_col)
    starts = F.sequence(F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(COMPARED_CHUNK))
    chunks = texts.join(repeated, key).withColumn("start", F.explode(starts)).select(
        F.struct(*key, "start").alias("place"),
        F.substring("data", F.col("start").cast("int") + 1, F.lit(COMPARED_CHUNK)).alias("chunk"))
    differing = (chunks.groupBy("place").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
                 .where(F.col("least") != F.col("greatest")).select("place.n_bytes", "place.fingerprint")
                 .distinct().checkpoint())
    if differing.isEmpty():
        return result(rows, groups, key)
    # Different texts share a fingerprint: group those by the texts themselves.
    mixed, by_text = texts.join(differing, key), [*key, "data"]
    return result(rows.join(differing, key, "left_anti"), groups, key).unionByName(
        result(mixed, grouped(mixed, by_text), by_text))
