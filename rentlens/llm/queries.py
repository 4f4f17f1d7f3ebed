"""The corpus operators over whole tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rentlens.llm import (exact_dedup, html_text, jaccard_join, merge_rounds, mixing, pii, quality_classifier,
                          quality_rules, secret_scan, tokens)
from rentlens.llm.bpe import read_definition
from rentlens.session import job_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again, returning digests of the ids and of the text."""
    definition = read_definition("byte_bpe_50k.json")
    encoded = tokens.encode_texts(_table(spark, tables_dir, "documents"), definition)
    hashed = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = tokens.decode_ids(hashed, definition, keep=("n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as word pieces, with an end id, and decode it again; returns digests of both."""
    model = read_definition("piece_bpe_32k.model")
    encoded = merge_rounds.encode_pieces(_table(spark, tables_dir, "documents"), model)
    hashed = encoded.withColumn("ids_sha256", F.sha2(F.array_join("ids", " "), 256))
    decoded = merge_rounds.decode_pieces(hashed, model, keep=("n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = tokens.count_tokens(_table(spark, tables_dir, "documents"),
                                  read_definition("piece_bpe_32k.model"), budget=4096)
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > 4096).alias("over_limit"), "chars_in_budget")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 5, 2, 1 in turn, at most twice each."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def _span_report(kinds: tuple[str, ...], findings: str = "findings") -> list[Column]:
    """Counts of the named kinds, a digest of their spans, and the spans of all kinds as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(findings, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    named = F.filter(findings, lambda s: s["kind"].isin(*kinds))
    return [*map(count, kinds), F.sha2(written(named), 256).alias("base_sha256"), written(F.col(findings)).alias("spans")]


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanning each distinct text once, with a new ledger."""
    docs = _table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(spark, docs, job_dir(spark, "secret-ledger"))
    return found.select("doc_id", *_span_report(("assign", "access", "hex")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *_span_report(("email", "ip", "card", "phone")), F.col("findings.score").alias("scores"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links, at a similarity of 0.8."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def held_out() -> Column:
    """Whether a document's label is set aside to test classifiers: a quarter of them, by id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learn_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality_classifier.QualityModel:
    """A quality model learned from the labels that are not held out."""
    return quality_classifier.train(docs, _table(spark, tables_dir, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of good quality."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality_classifier.score_quality(docs, learn_quality(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether it is kept as normal for its language and source."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"), keep=("url",))
