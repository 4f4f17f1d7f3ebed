"""Mix sources to target weights by capped water-filling, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are put in this many groups in seeded order, so that no task orders a
#: whole source.
ORDER_GROUPS = 1 << 12


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source_col: str = "source",
                   weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the distinct sources in code point order (NULL last), repeating the given ones."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last(source_col))) - 1
    cycle = F.array(*map(F.lit, weights))
    return (sources.select(source_col).distinct()
            .withColumn("weight", F.get(cycle, place % len(weights)).cast("double")))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float,
                   source_col: str = "source") -> DataFrame:
    """How many words to take from each source: (source, source_size, target).

    sizes has one row per source with source_size. The targets share `share` times all words by
    weight. A source is clamped at max_epochs times its size, and the excess goes to the others
    by weight until none is above its limit. Sources without a weight, or with one of 0, get 0.
    """
    # The water level is the words per unit of weight of the sources below their limit. Sorted by
    # the level at which they reach it, clamped sources come first; trying each source as the first
    # free one gives the level as the largest of the results.
    by_level = Window.orderBy("full_at", F.asc_nulls_last(source_col))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    given = weights.select(F.col(source_col).alias("__source"), "weight")
    limited = (sizes.join(given, F.col(source_col).eqNullSafe(F.col("__source")), "left")
               .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
               .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
               .withColumn("full_at", F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))
                           .otherwise(F.lit(float("inf")))))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    free = F.sum("weight").over(after)
    level = F.when(free > 0, (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / free)
    return (limited.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select(source_col, "source_size",
                    F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))).alias("target")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                max_epochs: float = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How much of every document a mix takes: one row per document.

    weights has source and weight; by default sources weigh 5, 2, 1 and so on in order. Returns
    id, source, size (words), source_size, target (of the source), and taken: the words that the
    mix takes of the document, repeats counted. Every document is repeated whole as often as its
    source's target allows. For the fraction left, documents are taken whole in seeded order; the
    last of them is the one that brings the source nearest to its target.

    NULL texts have no words. NULL is a source of its own. The same rows and seed give the same
    mix. No task holds a whole source: sums per group of documents place each group in the order.
    """
    group = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(ORDER_GROUPS))
    sized = (docs.select(F.col(id_col), F.col(source_col), count_words(F.col(text_col)).alias("size"))
             .withColumn("group", group).checkpoint())
    groups = sized.groupBy(source_col, "group").agg(F.sum("size").alias("group_size"))
    sizes = groups.groupBy(source_col).agg(F.sum("group_size").alias("source_size"))
    if weights is None:
        weights = cyclic_weights(sizes, source_col)
    targets = source_targets(sizes, weights, share, max_epochs, source_col)

    def same_source(other: DataFrame) -> Column:
        return F.col(source_col).eqNullSafe(other["__source"])

    targets = targets.withColumnRenamed(source_col, "__source")
    in_order = Window.partitionBy(source_col).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    placed = (groups.withColumn("words_before", F.coalesce(F.sum("group_size").over(in_order), F.lit(0)))
              .join(targets, same_source(targets)).drop("group_size")
              .withColumnRenamed("group", "__group"))
    in_group = (Window.partitionBy(source_col, "group").orderBy(F.xxhash64(id_col, F.lit(seed + 1)), id_col, "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    ordered = sized.withColumn("earlier", F.coalesce(F.sum("size").over(in_group), F.lit(0)))
    joined = ordered.join(placed.drop(source_col), same_source(placed) & (F.col("group") == F.col("__group")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rest = F.round("target").cast("long") - whole * F.col("source_size")
    missing = rest - F.col("words_before") - F.col("earlier")
    once_more = F.when((missing > 0) & (2 * missing >= F.col("size")), 1).otherwise(0)
    return joined.select(id_col, source_col, "size", "source_size", "target",
                         ((whole + once_more) * F.col("size")).cast("long").alias("taken"))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix, each repeated whole as often as the mix says, with the columns of docs.

    Rows that share an id are all repeated as the most repeated of them.
    """
    plan = (mix.where(F.col("taken") > 0).groupBy(F.col(id_col).alias("__id"))
            .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("__times")))
    repeated = docs.join(plan, F.col(id_col).eqNullSafe(F.col("__id"))).withColumn(
        "__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return repeated.select(*docs.columns)
