"""Scan every version of every text for secrets, reading each distinct content once.

Each content (blob) is named by its hash. A ledger, a table on shared storage, records which
blobs were scanned under which version of the rules, with what was found. A run scans only the
pairs of blob and rule version that the ledger lacks, then joins the findings back to all rows
that hold the blob.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rentlens.llm.spans import find_all, in_order

#: Change this with the rules: blobs scanned under another version are scanned again.
RULES_VERSION = 1
ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEX_STRING = r"[0-9a-f]{16,}+"
PRIVATE_KEY = r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"
WEB_TOKEN = r"\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"
LEAST_VALUE = 12
#: Up to this many new blobs, about 10 MB of names, their texts are picked before any shuffle.
FEW_BLOBS = 100_000
LEDGER = "blob_id string, rules_version int, findings array<struct<kind:string,start:int,end:int>>"


def _secrets(text: Column) -> Column:
    long_value = lambda span: F.length(F.regexp_extract(span["found"], ASSIGNMENT, 2)) >= LEAST_VALUE
    return in_order({
        "assign": F.filter(find_all(text, ASSIGNMENT), long_value),
        "access": find_all(text, ACCESS_KEY, F.contains(text, F.lit("AKIA"))),
        "hex": find_all(text, HEX_STRING),
        "private_key": find_all(text, PRIVATE_KEY, F.contains(text, F.lit("PRIVATE KEY"))),
        "web_token": find_all(text, WEB_TOKEN, F.contains(text, F.lit("eyJ"))),
    })


def with_blob_id(versions: DataFrame, text_col: str = "text") -> DataFrame:
    """versions with blob_id, the SHA-256 of the text in UTF-8 (NULL counts as empty)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return versions.withColumn("blob_id", F.sha2(F.encode(text, "UTF-8"), 256))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's rows; a ledger not begun yet has none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger_dir)


def scan_new_blobs(spark: SparkSession, versions: DataFrame, ledger_dir: str,
                   text_col: str = "text", rules_version: int = RULES_VERSION) -> None:
    """Scan the blobs that the ledger lacks under this rules version and add them to it.

    A repeated text is scanned once. If the job stops early, nothing is added, and the next
    run scans the same blobs. One run at a time may write to a ledger.
    """
    known = read_ledger(spark, ledger_dir).where(F.col("rules_version") == rules_version)
    texts = with_blob_id(versions.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    unseen = texts.select("blob_id").distinct().join(known.select("blob_id"), "blob_id", "left_anti").checkpoint()
    n_unseen = unseen.count()
    if not n_unseen:
        return
    if n_unseen <= FEW_BLOBS:
        texts = texts.join(F.broadcast(unseen), "blob_id", "left_semi")
    # Copies collapse in each task first, so that no shuffle gathers those of a frequent text.
    new = texts.dropDuplicates(["blob_id"])
    if n_unseen > FEW_BLOBS:
        new = new.join(unseen, "blob_id", "left_semi")
    found = new.select("blob_id", _secrets(F.col("text")).alias("found"))
    (found.select("blob_id", F.lit(rules_version).alias("rules_version"),
                  F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                          s["end"].alias("end"))).alias("findings"))
     .write.mode("append").parquet(ledger_dir))


def find_secrets(spark: SparkSession, versions: DataFrame, ledger_dir: str, path_cols: tuple[str, ...] = ("doc_id",),
                 text_col: str = "text", rules_version: int = RULES_VERSION) -> DataFrame:
    """The secrets in every version: path_cols, blob_id and findings, one row per row of versions.

    A finding has kind (assign, access, hex, private_key, web_token), start and end in
    characters. The secret itself is not copied. NULL and empty texts have no findings.
    """
    scan_new_blobs(spark, versions, ledger_dir, text_col, rules_version)
    known = read_ledger(spark, ledger_dir).where(
        (F.col("rules_version") == rules_version) & (F.size("findings") > 0))
    paths = with_blob_id(versions.select(*path_cols, F.col(text_col).alias("__text")), "__text").drop("__text")
    joined = paths.join(known.select("blob_id", "findings"), "blob_id", "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return joined.select(*path_cols, "blob_id", F.coalesce("findings", none).alias("findings"))
