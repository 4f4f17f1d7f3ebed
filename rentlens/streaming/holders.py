"""Who holds each copy, kept from a stream of rental and return events in any order.

Streaming state keeps, per rental, what its events have told so far, so a return that comes before
its rental is not lost and repeated events change nothing. Each batch stores the rentals that changed
by copy, and renews the holders of those copies only. Batches are stored whole and once, so a
restarted stream neither loses nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.stored import StoredTables, bucket, in_buckets_of
from rentlens.streaming.common import batch_key, consume, file_stream, run_to_end, use_rocksdb_state

#: kind is 'rented', with the copy, the customer and the start, or 'returned', with the rental's id alone.
EVENTS = "kind string, rental_id bigint, inventory_id bigint, customer_id bigint, at timestamp_ntz"
RENTALS = "rental_id bigint, inventory_id bigint, customer_id bigint, since timestamp_ntz, returned boolean, bucket int"
#: So many tasks share the writing of a bucket.
WRITERS = 4
HOLDERS = "inventory_id bigint, customer_id bigint, since timestamp_ntz, version int"


def _store_batch(tables: StoredTables, batch: DataFrame, label: str) -> None:
    """Store the rentals of a batch and the holders of their copies."""
    change = tables.begin()
    known = batch.where("inventory_id IS NOT NULL").withColumn("bucket", bucket("inventory_id"))
    # Several tasks write each bucket, which may hold a copy with very many rentals.
    added = change.add("rentals", known.repartition("bucket", F.col("rental_id") % WRITERS), ("bucket",))
    # Found once: they choose the folders to read as well as the rows.
    copies = added.select("inventory_id").distinct().checkpoint()
    earlier = in_buckets_of(tables.read("rentals", RENTALS), copies, "inventory_id")
    rentals = earlier.unionByName(added).join(copies, "inventory_id", "left_semi").groupBy("inventory_id", "rental_id").agg(
        F.max_by(F.struct("since", "rental_id", "customer_id"), "returned").alias("rental"), F.max("returned").alias("returned"))
    # Of several open rentals of a copy, the latest counts.
    holder = F.max(F.when(~F.col("returned"), F.col("rental")))
    change.add("holders", rentals.groupBy("inventory_id").agg(holder.alias("holder")).select(
        "inventory_id", "holder.customer_id", "holder.since", F.lit(change.place).alias("version")))
    change.publish(label)


def start_holder_stream(spark: SparkSession, events_dir: str, store_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Take up all waiting files of events."""
    use_rocksdb_state(spark)
    rented = F.when(F.col("kind") == "rented", F.struct("at", "inventory_id", "customer_id"))
    rentals = (file_stream(spark, events_dir, EVENTS, max_files_per_trigger=max_files_per_trigger)
               .groupBy("rental_id").agg(F.max(rented).alias("row"), F.max(F.col("kind") == "returned").alias("returned"))
               .select("rental_id", "row.inventory_id", "row.customer_id", F.col("row.at").alias("since"), "returned"))
    tables = StoredTables(spark, store_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_key(batch, batch_id)
        if tables.took(label):
            consume(batch)
        else:
            _store_batch(tables, batch, label)

    return (rentals.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def copy_holders(spark: SparkSession, inventory: DataFrame, store_dir: str) -> DataFrame:
    """The holder of every copy and since when; both NULL for copies that nobody holds."""
    stored = StoredTables(spark, store_dir).read("holders", HOLDERS).groupBy("inventory_id").agg(
        F.max_by(F.struct("customer_id", "since"), "version").alias("holder"))
    return inventory.select("inventory_id").join(stored, "inventory_id", "left").select(
        "inventory_id", "holder.customer_id", "holder.since")


def track_copy_holders(spark: SparkSession, events_dir: str, inventory: DataFrame, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stream of events and return the holder of every copy."""
    run_to_end(start_holder_stream(spark, events_dir, f"{work_dir}/holders", f"{work_dir}/checkpoint", max_files_per_trigger))
    return copy_holders(spark, inventory, f"{work_dir}/holders")
