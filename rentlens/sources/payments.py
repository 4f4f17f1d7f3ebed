"""The monthly payment table: one partition folder per calendar month.

Payments are stored under ``month=YYYY-MM-01`` for the months the table
accepts (half-open UTC months); rows dated outside go to a rejected output.
Readers filter on ``month``, which Spark turns into partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.dates import ntz
from rentlens.schemas import PAYMENT_RANGE
from rentlens.sources.stored import StoredTables

PAYMENT_COLUMNS = ("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")
PAYMENT_SCHEMA = ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                  "amount decimal(5,2), payment_date timestamp_ntz")
STORED_SCHEMA = f"{PAYMENT_SCHEMA}, month date"
# Months the payment table accepts: January to July 2022, as [first, stop).
FIRST_MONTH, STOP_MONTH = PAYMENT_RANGE


def _in_range(first: dt.date, stop: dt.date) -> Column:
    ts = F.col("payment_date")
    return (ts >= ntz(first)) & (ts < ntz(stop))


def route_by_month(payments: DataFrame, first: dt.date = FIRST_MONTH,
                   stop: dt.date = STOP_MONTH) -> tuple[DataFrame, DataFrame]:
    """Split distinct payments into ``(accepted with month, rejected)``."""
    rows = payments.select(*PAYMENT_COLUMNS)
    ok = _in_range(first, stop)
    # Split first, then remove repeats within each side: every row is
    # shuffled once, whichever output it goes to.
    accepted = (rows.where(ok).dropDuplicates()
                .withColumn("month", F.trunc(F.to_date("payment_date"), "MM")))
    rejected = rows.where(~ok | F.col("payment_date").isNull()).dropDuplicates()
    return accepted, rejected


def stored_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """The payment table."""
    return StoredTables(spark, store_dir).read("payment", STORED_SCHEMA)


def rejected_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Payments dated outside the table's months."""
    return StoredTables(spark, store_dir).read("rejected", PAYMENT_SCHEMA)


def partition_payments_by_month(spark: SparkSession, payments: DataFrame, store_dir: str) -> DataFrame:
    """Replace the table with ``payments`` routed to monthly partitions and
    return the stored table read back; rejected rows are stored beside it."""
    accepted, rejected = route_by_month(payments)
    change = StoredTables(spark, store_dir).begin()
    change.replace("payment", accepted, ("month",))
    change.replace("rejected", rejected)
    change.publish()
    return stored_payments(spark, store_dir)


def _stored_around(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored payments that a batch may repeat: those of its months (at most
    seven folders) and its range of payment ids."""
    months, low, high = batch.agg(F.collect_set("month"), F.min("payment_id"), F.max("payment_id")).first()
    near = F.col("payment_id").between(low, high) | F.col("payment_id").isNull()
    return stored.where(F.col("month").isin(months) & near)


def append_payment_batch(spark: SparkSession, batch: DataFrame, batch_id: str, store_dir: str) -> bool:
    """Append one batch exactly once.

    Rows already stored (identical in every column) are not stored again;
    a batch id that came last already is skipped. Returns whether the batch
    was written.
    """
    tables = StoredTables(spark, store_dir)
    if tables.took(batch_id):
        return False
    accepted, rejected = route_by_month(batch)
    stored = _stored_around(tables.read("payment", STORED_SCHEMA), accepted)
    change = tables.begin()
    change.add("payment", accepted.join(stored, [accepted[c].eqNullSafe(stored[c]) for c in PAYMENT_COLUMNS], "left_anti"),
               ("month",))
    change.add("rejected", rejected)
    change.publish(batch_id)
    return True


def read_payment_months(spark: SparkSession, store_dir: str, first: dt.date,
                        last: dt.date) -> DataFrame:
    """Stored payments whose month lies in ``[first, last]``; only those
    months' partition folders are read."""
    lo, hi = first.replace(day=1), last.replace(day=1)
    return stored_payments(spark, store_dir).where(
        (F.col("month") >= F.lit(lo)) & (F.col("month") <= F.lit(hi)))
