"""Prepare a training corpus from raw documents, stage by stage.

Texts of poor quality go, then exact copies, then near duplicates; the rest is mixed to the
sources' target weights and encoded as tokens. Each stage gets what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rentlens.llm import exact_dedup, jaccard_join, mixing, quality_classifier, queries, tokens
from rentlens.llm.bpe import read_definition
from rentlens.session import job_dir


def _with_keys(docs: DataFrame, first: Column) -> DataFrame:
    """docs with __key, which orders rows by first, id and text; only rows that share id and text share it."""
    return docs.withColumn("__text", F.sha2(F.coalesce("text", F.lit("")), 256)).withColumn(
        "__key", F.struct(first.alias("first"), "doc_id", "__text"))


def _keep(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows whose __key is judged as kept, and only one of those that share it."""
    special = judged.groupBy("__key").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where(
        "NOT kept OR n > 1").checkpoint()
    result, repeated = keyed.join(special, "__key", "left_anti"), special.where("kept")
    if not repeated.isEmpty():
        result = result.unionByName(
            keyed.join(repeated, "__key", "left_semi").dropDuplicates(["doc_id", "__text"]))
    return result.drop("__key", "__text")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at 0.7 or more."""
    return quality_classifier.keep_good(docs, queries.learn_quality(spark, docs, tables_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text, that with the largest id."""
    keyed = _with_keys(docs, F.col("doc_id").isNotNull())
    return _keep(keyed, exact_dedup.exact_duplicates(keyed, "__key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates, that with the smallest id."""
    keyed = _with_keys(docs, F.col("doc_id").isNull())
    classes = jaccard_join.near_duplicates(keyed, "__key")
    return _keep(keyed, classes.withColumn("kept", F.col("__key") == F.col("class_id")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of 150% of all words."""
    return mixing.take_mix(docs, mixing.mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix, as little-endian unsigned 32-bit integers."""
    return tokens.encode_texts(docs, read_definition("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("mixing to target weights", mix_to_weights),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to documents. Each result but the last is written to shared storage and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = job_dir(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return STAGES[-1][1](spark, docs, tables_dir)
