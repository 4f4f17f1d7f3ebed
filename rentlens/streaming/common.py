"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk, checkpoints
    incrementally) unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, source_dir: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a folder as a stream, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def batch_key(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other stream uses: its query's id, which
    the checkpoint keeps over restarts, and its number."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}:{batch_id}"


def consume(batch: DataFrame) -> None:
    """Compute a batch without keeping it. A replayed batch that is already
    stored must still be read, or its streaming state is not committed."""
    batch.write.format("noop").mode("overwrite").save()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
