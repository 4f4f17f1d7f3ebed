"""Running payment totals per film category from a stream of payments.

The rental-to-category mapping is computed once and stored before the
stream starts, so each micro-batch joins against a stored table instead of
recomputing it. Repeated payments are dropped by streaming de-duplication on
``payment_id`` (no watermark: late payments still count), and the running
totals are written whole after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.common import distinct_rentals, film_categories
from rentlens.schemas import DDL
from rentlens.sources.stored import StoredTable
from rentlens.streaming.common import batch_key, consume, file_stream, run_to_end, use_rocksdb_state

TOTALS_SCHEMA = "category string, total_sales decimal(15,2)"


def store_rental_categories(spark: SparkSession, t, path: str) -> DataFrame:
    """Store (rental_id, category) for every rental and read it back."""
    mapping = (distinct_rentals(t["rental"]).select("rental_id", "inventory_id")
               .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
               .join(film_categories(t["film_category"]), "film_id")
               .select("rental_id", F.col("category_name").alias("category")))
    table = StoredTable(spark, path)
    if not table.exists():
        table.replace(mapping)
    return table.read()


def start_revenue_stream(spark: SparkSession, payment_source: str, categories: DataFrame,
                         totals_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream. Totals that another stream wrote are refused: this
    one's would start from zero and replace them."""
    use_rocksdb_state(spark)
    payments = (file_stream(spark, payment_source, DDL["payment"], max_files_per_trigger=max_files_per_trigger)
                .dropDuplicates(["payment_id"]))
    totals = (payments.join(categories, "rental_id")
              .groupBy("category").agg(F.sum("amount").cast("decimal(15,2)").alias("total_sales")))
    table = StoredTable(spark, totals_path, schema=TOTALS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch, batch_id)
        if table.tables.state()["labels"].keys() - {key.rpartition(":")[0]}:
            raise ValueError(f"{totals_path} holds the totals of another stream; resume it from its checkpoint "
                             "or start with an empty folder")
        # Complete mode hands over every category's running total.
        if not table.replace(batch, key):
            consume(batch)

    return (totals.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def payment_stream_category_revenue(spark: SparkSession, payment_source: str, t,
                                    work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the payment stream; return the stored running totals."""
    categories = store_rental_categories(spark, t, f"{work_dir}/rental_categories")
    run_to_end(start_revenue_stream(spark, payment_source, categories, f"{work_dir}/totals",
                                    f"{work_dir}/checkpoint", max_files_per_trigger))
    return (StoredTable(spark, f"{work_dir}/totals", schema=TOTALS_SCHEMA).read()
            .orderBy(F.col("total_sales").desc(), "category"))
