"""Routing a stream of payments into the monthly payment table.

Each micro-batch is appended under its batch id: rows outside the accepted
months go to the rejected output, rows already stored are skipped, and a
batch replayed after a restart is recognised by its stream and number and not
written again. Several streams may feed one table, one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.schemas import DDL
from rentlens.sources import payments
from rentlens.streaming.common import batch_key, consume, file_stream, run_to_end


def start_payment_routing(spark: SparkSession, payment_source: str, store_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    stream = file_stream(spark, payment_source, DDL["payment"], max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not payments.append_payment_batch(spark, batch, batch_key(batch, batch_id), store_dir):
            consume(batch)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def payment_stream_monthly_partition(spark: SparkSession, payment_source: str,
                                     work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the payment stream into monthly partitions; return the stored table."""
    run_to_end(start_payment_routing(spark, payment_source, f"{work_dir}/store", f"{work_dir}/checkpoint", max_files_per_trigger))
    return payments.stored_payments(spark, f"{work_dir}/store")
