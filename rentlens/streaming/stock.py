"""Shelf state of every copy, maintained from a stream of rental rows.

A rental row without a return date marks its copy as out. The stream keeps
the set of copies seen out (state bounded by the number of copies) and
appends each newly-out copy once; the shelf state is the inventory minus
that set. Late and repeated rows change nothing, since marking is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.schemas import DDL
from rentlens.sources.stored import StoredTable
from rentlens.streaming.common import batch_key, consume, file_stream, run_to_end, use_rocksdb_state

OUT_SCHEMA = "inventory_id bigint"


def start_stock_stream(spark: SparkSession, rental_source: str, state_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None):
    use_rocksdb_state(spark)
    out_ids = (file_stream(spark, rental_source, DDL["rental"], max_files_per_trigger=max_files_per_trigger)
               .where(F.col("return_date").isNull())
               .select("inventory_id").dropDuplicates())
    table = StoredTable(spark, state_path, schema=OUT_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not table.append(batch, batch_key(batch, batch_id)):
            consume(batch)

    return (out_ids.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def shelf_state(spark: SparkSession, inventory: DataFrame, state_path: str) -> DataFrame:
    """Current shelf state: one row per copy. Columns: inventory_id, in_stock."""
    out = (StoredTable(spark, state_path, schema=OUT_SCHEMA).read()
           .distinct().withColumn("out", F.lit(True)))
    return (inventory.select("inventory_id").join(out, "inventory_id", "left")
            .select("inventory_id", F.col("out").isNull().alias("in_stock")))


def rental_stream_stock_state(spark: SparkSession, rental_source: str, inventory: DataFrame,
                              work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the rental stream and return the shelf state of every copy."""
    run_to_end(start_stock_stream(spark, rental_source, f"{work_dir}/out_copies",
                                  f"{work_dir}/checkpoint", max_files_per_trigger))
    return shelf_state(spark, inventory, f"{work_dir}/out_copies")
