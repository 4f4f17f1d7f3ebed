"""Add deliveries to stored tables, checking each against what is stored already.

Stored rows lie in folders by a hash of their id. A delivery is compared with the folders of its own
ids only, so that its cost follows its size. All tables of a delivery become current together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.validation import (CheckedRows, check_housing_rooms, check_housing_students, check_payments,
                                            check_rentals, find_first)
from rentlens.sources.payments import PAYMENT_SCHEMA
from rentlens.sources.stored import Change, StoredTables, bucket, in_buckets_of, unlike

ROOMS = "id bigint, name string"
STUDENTS = "id bigint, birthday string, name string, room bigint, sex string"
STORED = "delivery int, bucket int"
RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]
#: A rental's newest version holds. added and changed are the months whose deliveries did so.
RENTALS = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz, "
           "staff_id bigint, last_update timestamp_ntz, added date, changed date, version int, bucket int")
PAYMENTS = f"{PAYMENT_SCHEMA}, added date, bucket int"


def _stored(tables: StoredTables, table: str, columns: str) -> DataFrame:
    return tables.read(table, f"{columns}, {STORED}")


def _add_new(change: Change, table: str, columns: str, rows: DataFrame, check) -> DataFrame:
    """Check the rows that are not stored yet; add those admitted, and the rest to the quarantine."""
    stored = in_buckets_of(_stored(change.tables, table, columns), rows, "id")
    new = unlike(rows.distinct(), stored.drop("delivery", "bucket")).checkpoint()
    taken = new.select("id").distinct().join(stored.select("id"), "id", "left_semi").withColumn("taken", F.lit(True))
    checked: CheckedRows = check(new)
    reasons = F.when(F.col("taken"), F.array_append("reasons", F.lit("id is stored"))).otherwise(F.col("reasons"))
    judged = checked.rows.join(taken, "id", "left").withColumn("reasons", reasons).drop("taken").withColumn(
        "delivery", F.lit(change.place)).checkpoint()
    change.add(f"{table}_rejected", judged.where(F.size("reasons") > 0))
    return change.add(table, judged.where(F.size("reasons") == 0).drop("reasons").withColumn("bucket", bucket("id"))
                      .repartition("bucket"), ("bucket",))


def add_housing_delivery(spark: SparkSession, students: DataFrame, rooms: DataFrame, store_dir: str) -> None:
    """Add the rows of a delivery that are new and keep all rules to the stored rooms and students.

    Rows are compared as sent. One that equals a stored row changes nothing. Any other is rejected if
    its id is stored, or if it breaks a rule; a student's room may be stored or come with the same
    delivery. Rejected rows go to a quarantine with their reasons, and are tried again when sent again.
    """
    tables = StoredTables(spark, store_dir)
    change = tables.begin()
    earlier = _stored(tables, "rooms", ROOMS).select("id")
    known = earlier.union(_add_new(change, "rooms", ROOMS, rooms, check_housing_rooms).select("id"))
    _add_new(change, "students", STUDENTS, students, lambda rows: check_housing_students(rows, known))
    change.publish()


def stored_housing(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The stored rooms and students, with the delivery that added each row."""
    tables = StoredTables(spark, store_dir)
    return {name: _stored(tables, name, columns).drop("bucket")
            for name, columns in (("rooms", ROOMS), ("students", STUDENTS))}


def rejected_housing(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The quarantine: rejected rows with the reasons and their delivery."""
    tables = StoredTables(spark, store_dir)
    return {name: tables.read(f"{name}_rejected", f"{columns}, reasons array<string>, delivery int")
            for name, columns in (("rooms", ROOMS), ("students", STUDENTS))}


def _near(tables: StoredTables, table: str, columns: str, rows: DataFrame, id_col: str) -> DataFrame:
    """What is stored of a table in the folders of these rows' ids."""
    return in_buckets_of(tables.read(table, columns), rows, id_col)


def _put(change: Change, table: str, rows: DataFrame, id_col: str) -> DataFrame:
    return change.add(table, rows.withColumn("bucket", bucket(id_col)).repartition("bucket"), ("bucket",))


def _newest(rows: DataFrame, id_col: str) -> DataFrame:
    """The last version of each row."""
    others = [c for c in rows.columns if c not in (id_col, "version", "bucket")]
    return rows.groupBy(id_col).agg(F.max_by(F.struct(*others), "version").alias("row")).select(id_col, "row.*")


def _sent_again(sent: DataFrame, id_col: str, *tables: DataFrame) -> list[DataFrame]:
    """For each table, those of its ids that are sent. Stored rows are many, and few of them are sent again."""
    return find_first([table.select(id_col).join(sent.select(id_col), id_col, "left_semi").distinct() for table in tables])


def _unlike_stored(sent: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """The sent rows that do not equal the stored row of their id, with first: when that was added, or NULL."""
    others = [c for c in sent.columns if c != id_col]
    held = stored.select(id_col, *(F.col(c).alias(f"stored_{c}") for c in others), F.col("added").alias("first"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in others], F.col("first").isNotNull())
    return sent.join(held, id_col, "left").where(~same).select(*sent.columns, "first")


def add_rental_delivery(spark: SparkSession, rental: DataFrame, payment: DataFrame, t: Mapping[str, DataFrame],
                        month: dt.date, store_dir: str) -> None:
    """Add a month's new rentals, the returns of earlier ones, and payments to the stored tables.

    ``t`` has the copies, customers and staff that rows may name. A row that equals the stored one
    changes nothing. A later row of a rental takes the place of its stored row, or is rejected if the
    first one was. A payment waits until its rental is stored. Rows that break a rule go to a quarantine
    with their reasons.
    """
    tables = StoredTables(spark, store_dir)
    change, this_month = tables.begin(), F.lit(month)
    waiting = tables.read("payment_waiting", PAYMENT_SCHEMA)
    sent = rental.select(RENTAL_COLUMNS).distinct().checkpoint()
    paid = payment.select(waiting.columns).union(waiting).distinct().checkpoint()
    # Stored rentals grow with every delivery, so their ids are read once for both its rentals and its payments.
    named = sent.select("rental_id").union(paid.select("rental_id"))
    stored = _near(tables, "rental", RENTALS, named, "rental_id")
    held = stored.select("rental_id").join(named, "rental_id", "left_semi").distinct().checkpoint()
    rejected = _near(tables, "rental_rejected", f"{RENTALS}, reasons array<string>", sent, "rental_id")
    again, refused = _sent_again(sent, "rental_id", held, rejected)
    earlier = in_buckets_of(stored, again, "rental_id").join(again, "rental_id", "left_semi")
    new = _unlike_stored(sent, _newest(earlier, "rental_id"), "rental_id").checkpoint()
    judged = (check_rentals(new, t, distinct=True, ahead=True).rows
              .join(refused.withColumn("refused", F.lit(True)), "rental_id", "left").withColumns({
                  "reasons": F.when(F.expr("refused AND first IS NULL"), F.array_append("reasons", F.lit("earlier row was rejected")))
                  .otherwise(F.col("reasons")),
                  "added": F.coalesce("first", this_month), "changed": F.when(F.col("first").isNotNull(), this_month),
                  "version": F.lit(change.place)}).drop("first", "refused").checkpoint())
    added = _put(change, "rental", judged.where("size(reasons) = 0").drop("reasons"), "rental_id")
    _put(change, "rental_rejected", judged.where("size(reasons) > 0"), "rental_id")

    stored = _near(tables, "payment", PAYMENTS, paid, "payment_id")
    again, = _sent_again(paid, "payment_id", stored)
    new = _unlike_stored(paid, stored.join(again, "payment_id", "left_semi"), "payment_id").checkpoint()
    rentals = held.union(added.select("rental_id"))
    judged = check_payments(new, {**t, "rental": rentals}, distinct=True, ahead=True).rows.withColumns({
        "reasons": F.when(F.col("first").isNotNull(), F.array_append("reasons", F.lit("id is stored"))).otherwise(F.col("reasons")),
        "added": this_month}).drop("first").checkpoint()
    waits = F.col("reasons") == F.array(F.lit("unknown rental_id"))
    _put(change, "payment", judged.where("size(reasons) = 0").drop("reasons"), "payment_id")
    change.replace("payment_waiting", judged.where(waits).select(waiting.columns))
    _put(change, "payment_rejected", judged.where((F.size("reasons") > 0) & ~waits), "payment_id")
    change.publish()


def stored_rentals(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The stored rentals, with the months that added and changed each row, and the stored payments."""
    tables = StoredTables(spark, store_dir)
    return {"rental": _newest(tables.read("rental", RENTALS), "rental_id"),
            "payment": tables.read("payment", PAYMENTS).drop("bucket")}
