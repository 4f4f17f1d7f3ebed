"""Reject unusual documents by robust multivariate outlier detection within language and source.

Every text is reduced to a few statistics. For each language and source, a minimum covariance
determinant estimate describes the bulk of the documents: starting from medians, the mean and
covariance are estimated again and again from the share of rows that lie closest. Documents far
from the bulk by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from rentlens.llm.rows import map_texts

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
COUNTS = "n_words long, n_lines long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: The transformed statistics and the spread that each is allowed even where all documents agree.
STATISTICS = {
    "ln(word_chars / n_words)": 0.15,
    "sqrt(n_symbols / n_words)": 0.10,
    "sqrt(n_dup_lines / n_lines)": 0.20,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
#: The share of documents that describes the bulk, and the number of times it is estimated again.
BULK, STEPS = 0.5, 6
#: Of normally distributed documents, one in 100,000 lies beyond the cutoff (chi-square, 4 degrees),
#: and the covariance of all is this many times that of the bulk.
CUTOFF, WIDER = 28.47, 2.109


def text_counts(text: str) -> tuple[int, ...]:
    """The counts that COUNTS names. Words end at ASCII white space, lines at line feeds.

    n_lines counts lines with a word, n_dup_lines those equal to an earlier one, n_repeat_words
    the words within runs of three words that the text has more than once."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(lines), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    names = dict(zip(set(words), count()))
    codes = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    runs = codes
    for place in (1, 2):
        runs = np.unique(runs[:-1] * len(names) + codes[place:], return_inverse=True)[1]
    repeated = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for place in range(3):
        covered[place:place + len(runs)] |= repeated
    return int(covered.sum())


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The counts of every text, with its id and the columns in keep; NULL counts as empty."""
    def run(texts: Iterable[str]) -> Iterator[tuple]:
        return map(text_counts, texts)

    return map_texts(docs, run, COUNTS, id_col, text_col, keep)


def robust_distances(rows: DataFrame, statistics: dict[str, float], groups: tuple[str, ...]) -> DataFrame:
    """rows with distance, the squared Mahalanobis distance from the bulk of the row's group.

    statistics maps expressions to their least spread; rows where one is NULL get a distance of
    NULL. Each estimate is one aggregation into counts and sums per group and band of distance,
    so a group of any size takes bounded memory in every task.
    """
    size = len(statistics)
    values = F.array(*(F.expr(s).cast("double") for s in statistics))
    measured = rows.withColumn("values", values).withColumn(
        "values", F.when(~F.exists("values", lambda v: v.isNull()), F.col("values")))
    floor = np.diag([spread ** 2 for spread in statistics.values()])
    keys = [F.col(g) for g in groups]
    schema = ", ".join(f"`{g}` {rows.schema[g].dataType.simpleString()}" for g in groups) + \
        ", center array<double>, precision array<double>"

    quartiles = F.array(*(F.percentile_approx(F.col("values")[i], [0.25, 0.5, 0.75], 1000) for i in range(size)))

    def start(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            found = [np.array([list(q) for q in row]) for row in table["quartiles"]]
            spreads = [np.diag(((q[:, 2] - q[:, 0]) / 1.35) ** 2) + floor for q in found]
            yield table[list(groups)].assign(center=[q[:, 1] for q in found],
                                             precision=[np.linalg.inv(s).ravel() for s in spreads])

    def estimate(bands: pd.DataFrame) -> pd.DataFrame:
        bands = bands.sort_values("band")
        n, before = BULK * bands["n"].sum(), bands["n"].cumsum() - bands["n"]
        # The band in which the bulk ends counts only as far as it is needed.
        part = ((n - before) / bands["n"]).clip(0, 1).to_numpy()
        center = part @ np.stack(bands["sums"]) / n
        spread = (part @ np.stack(bands["products"])).reshape(size, size) / n - np.outer(center, center)
        spread = spread * WIDER + floor
        return bands[list(groups)].head(1).assign(center=[center], precision=[np.linalg.inv(spread).ravel()])

    model = measured.where("values IS NOT NULL").groupBy(*keys).agg(quartiles.alias("quartiles")).mapInPandas(
        start, schema).checkpoint()
    products = [F.sum(F.col("values")[i] * F.col("values")[j]) for i in range(size) for j in range(size)]
    for _ in range(STEPS):
        near = _with_distance(measured.where("values IS NOT NULL"), model, groups, size)
        band = F.ceil(F.log2(F.greatest("distance", F.lit(2.0 ** -10))) * 4).cast("int")
        model = near.groupBy(*keys, band.alias("band")).agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("values")[i]) for i in range(size))).alias("sums"),
            F.array(*products).alias("products")).groupBy(*keys).applyInPandas(estimate, schema).checkpoint()
    return _with_distance(measured, model, groups, size).drop("values")


def _with_distance(rows: DataFrame, model: DataFrame, groups: tuple[str, ...], size: int) -> DataFrame:
    named = model.withColumnsRenamed({g: f"__{g}" for g in groups})
    same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups]
    apart = [F.col("values")[i] - F.col("center")[i] for i in range(size)]

    def term(i: int, j: int) -> Column:
        return apart[i] * apart[j] * F.col("precision")[i * size + j]

    distance = sum((term(i, j) for i in range(size) for j in range(size)), F.lit(0.0))
    return rows.join(named, same, "left").withColumn("distance", distance).select(*rows.columns, "distance")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Judge every document: id, the counts, base_failed, distance and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated runs. Others are
    kept unless their distance from the bulk of their language and source exceeds the cutoff.
    NULL is a language, or a source, of its own. The distance of rows that base_failed is NULL.
    """
    counted = count_texts(docs.withColumnsRenamed({lang_col: "__lang", source_col: "__source"}), id_col, text_col,
                          ("__lang", "__source")).checkpoint()
    # Rows that fail the fixed rules get no distance, and don't shape the bulk.
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    statistics = {f"CASE WHEN NOT base_failed THEN {s} END": spread for s, spread in STATISTICS.items()}
    judged = robust_distances(counted, statistics, ("__lang", "__source"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return judged.drop("__lang", "__source").withColumn("kept", kept)
