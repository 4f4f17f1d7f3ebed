"""Validated loads: admit rows that pass the declared keys, references and
column rules, write them as tables, and quarantine the rest with reasons.

Parents are checked, written and read back before their children are checked,
so a child's references are checked against the rows actually stored, and
each written table cuts the lineage for the next step. Nothing becomes visible
until every table of a load is written and checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import housing, validation
from rentlens.operators.validation import CheckedRows
from rentlens.schemas import LOAD_ORDER, schema_of
from rentlens.session import job_dir
from rentlens.sources import records
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables, table_path


class RejectedRows(ValueError):
    """Raised when rows are rejected and quarantine is off."""


class Load:
    """The tables of one load, which become current together at its end."""

    def __init__(self, spark: SparkSession, out_dir: str, quarantine: bool):
        self.change, self.quarantine = StoredTables(spark, out_dir).begin(), quarantine

    def store(self, checked: CheckedRows, partition_by: tuple[str, ...] = (), prepare=None) -> DataFrame:
        """Write the admitted rows as the table, and the others with their reasons
        beside it. Returns the admitted rows read back.

        With ``quarantine`` off, any rejected row fails the load.
        """
        rows = checked.rows.checkpoint()
        rejected = self.change.replace(f"{checked.table}_rejected", rows.where(F.size("reasons") > 0))
        if not self.quarantine and not rejected.isEmpty():
            raise RejectedRows(f"{checked.table}: rows rejected and quarantine is off")
        admitted = rows.where(F.size("reasons") == 0).drop("reasons")
        return self.change.replace(checked.table, admitted if prepare is None else prepare(admitted), partition_by)

    def publish(self) -> None:
        self.change.publish()


def admitted_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The stored table: admitted rows only."""
    return StoredTables(spark, out_dir).read(table)


def quarantined_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rejected rows with their reasons."""
    return StoredTables(spark, out_dir).read(f"{table}_rejected")


def _decisions(spark: SparkSession, out_dir: str, tables: list[str]) -> DataFrame:
    admitted = F.array().cast("array<string>")
    frames = [validation.decisions(rows, t) for t in tables for rows in (
        admitted_rows(spark, out_dir, t).withColumn("reasons", admitted), quarantined_rows(spark, out_dir, t))]
    return reduce(DataFrame.unionByName, frames)


def load_housing(spark: SparkSession, students: DataFrame, rooms: DataFrame, out_dir: str,
                 quarantine: bool = True, unreadable: str | None = None) -> DataFrame:
    """Validate and store rooms, then students. Returns the decisions:
    one row per distinct input row with ``tbl, id, accepted, reasons``.

    ``unreadable`` names a column of both that lists values which failed to convert.
    """
    load = Load(spark, out_dir, quarantine)
    stored_rooms = load.store(validation.check_housing_rooms(rooms, unreadable))
    load.store(validation.check_housing_students(students, stored_rooms, unreadable))
    load.publish()
    return _decisions(spark, out_dir, ["rooms", "students"])


def load_rentals(spark: SparkSession, t: Mapping[str, DataFrame], out_dir: str,
                 quarantine: bool = True) -> DataFrame:
    """Validate and store rentals, then payments against the stored rentals.
    Returns the decisions (``tbl, id, accepted, reasons``)."""
    load = Load(spark, out_dir, quarantine)
    stored_rentals = load.store(validation.check_rentals(t["rental"], t))
    load.store(validation.check_payments(t["payment"], {**t, "rental": stored_rentals}))
    load.publish()
    return _decisions(spark, out_dir, ["rental", "payment"])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(F.to_date("payment_date"), "MM"))


def load_rental_catalog(spark: SparkSession, sources: Mapping[str, str], out_dir: str,
                        quarantine: bool = True) -> DataFrame:
    """Read every rental-domain table with its declared schema, validate it
    against all declared keys, column rules and references to admitted
    parents, and write the keyed tables (payments by month).

    Returns one row per table: tbl, rows_read, rows_written, rows_rejected.
    """
    load = Load(spark, out_dir, quarantine)
    stored: dict[str, DataFrame] = {}
    counts = []
    for table in LOAD_ORDER:
        raw = spark.read.schema(schema_of(table)).parquet(sources[table])
        # Read once: copies are counted, and all checks run on the distinct rows.
        rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
        checked = CheckedRows(table, validation.check_rows(
            rows.drop("copies"), table, validation.table_keys(table), validation.table_rules(table),
            validation.table_references(table), stored, distinct=True, ahead=True))
        partition = ("month",) if table == "payment" else ()
        stored[table] = load.store(checked, partition, _with_month if table == "payment" else None)
        whole = rows.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"), F.count(F.lit(1)).alias("distinct_rows"))
        written = stored[table].agg(F.count(F.lit(1)).alias("rows_written"))
        counts.append(_side_by_side(table, whole, written))
    load.publish()
    return reduce(DataFrame.unionByName, counts).select(
        "tbl", "rows_read", "rows_written", (F.col("distinct_rows") - F.col("rows_written")).alias("rows_rejected"))


def _side_by_side(table: str, *one_row_each: DataFrame) -> DataFrame:
    """Single rows joined into one, with the table's name."""
    return reduce(lambda left, right: left.join(right, "tbl"), (rows.withColumn("tbl", F.lit(table)) for rows in one_row_each))


def housing_validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the housing tables and store admitted rows below the shared folder."""
    t = load_tables(spark, tables_dir)
    return load_housing(spark, t["students"], t["rooms"], job_dir(spark, "housing_load"))


def rental_validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate rentals and payments and store admitted rows below the shared folder."""
    return load_rentals(spark, load_tables(spark, tables_dir), job_dir(spark, "rental_load"))


def rental_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all ten rental tables from a folder of Parquet files."""
    sources = {name: table_path(tables_dir, name) for name in LOAD_ORDER}
    return load_rental_catalog(spark, sources, job_dir(spark, "rental_catalog"))


# Writer options per report format: JSON keeps NULL fields; XML writes one
# <row> element per row under a <rows> root.
REPORT_FORMATS = {
    "json": {"ignoreNullFields": "false"},
    "xml": {"rootTag": "rows", "rowTag": "row", "ignoreSurroundingSpaces": "false"},
}


def run_housing_pipeline(spark: SparkSession, students_docs: str, rooms_docs: str, out_dir: str,
                         as_of: dt.date | None = None, k: int = 5, fmt: str = "json") -> DataFrame:
    """The whole housing job: JSON record files in, JSON report files out.

    Reads both record sets with a declared schema, types them, validates
    rooms then students, stores admitted rows (rejected ones with reasons),
    runs the four room reports on the stored rows and writes each as JSON
    with NULL fields kept (or as XML with ``fmt="xml"``). A re-run replaces what
    was stored rather than doubling it. Returns the four reports united.
    """
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"unknown report format: {fmt}")
    as_of = as_of or dt.date.today()
    rooms_raw = records.read_json_records(spark, records.string_schema(records.ROOM_FIELDS),
                                          documents=rooms_docs)
    students_raw = records.read_json_records(spark, records.string_schema(records.STUDENT_FIELDS),
                                             documents=students_docs)
    load_housing(spark, records.with_typed_ids(students_raw, ["id", "room"]),
                 records.with_typed_ids(rooms_raw, ["id"]), out_dir, unreadable="unreadable")
    stored_rooms = admitted_rows(spark, out_dir, "rooms")
    stored_students = admitted_rows(spark, out_dir, "students")
    typed_students = stored_students.withColumn("birthday", records.parse_birthday("birthday"))
    null_id, null_amount = F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    reports = {
        "occupancy": housing.room_occupancy(typed_students, stored_rooms)
        .select(null_id.alias("id"), "room", "amount"),
        "youngest": housing.youngest_rooms(typed_students, stored_rooms, as_of, k)
        .select("id", "room", null_amount.alias("amount")),
        "widest_gap": housing.widest_age_gap_rooms(typed_students, stored_rooms, as_of, k)
        .select("id", "room", null_amount.alias("amount")),
        "mixed_sex": housing.mixed_sex_rooms(typed_students, stored_rooms)
        .select("id", "room", null_amount.alias("amount")),
    }
    change = StoredTables(spark, f"{out_dir}/reports", fmt, REPORT_FORMATS[fmt]).begin()
    stored = [change.replace(name, df).select(F.lit(name).alias("report"), "id", "room", "amount")
              for name, df in reports.items()]
    change.publish()
    return reduce(DataFrame.unionByName, stored)


def _catalog_sql() -> str:
    """DuckDB statement of the catalog load's per-table counts: each table's
    distinct rows are admitted when their keys are held once, their column
    rules hold and their references name admitted parents."""
    spec = {
        # table: (primary key, unique key, row conditions)
        "store": ("store_id", "manager_staff_id", []),
        "staff": ("staff_id", None, ["first_name is not null", "last_name is not null",
                                     "username is not null", "(store_id is null or store_id in (select store_id from store_ok))"]),
        "film": ("film_id", None, ["title is not null", "language_id is not null",
                                   "rental_duration is not null", "rental_rate is not null",
                                   "replacement_cost is not null",
                                   "(release_year is null or release_year between 1901 and 2155)",
                                   "(rating is null or rating in ('G', 'PG', 'PG-13', 'R', 'NC-17'))"]),
        "actor": ("actor_id", None, []),
        "film_actor": ("actor_id, film_id", None, ["actor_id in (select actor_id from actor_ok)",
                                                   "film_id in (select film_id from film_ok)"]),
        "film_category": ("film_id, category_id", None, ["film_id in (select film_id from film_ok)"]),
        "inventory": ("inventory_id", None, ["film_id in (select film_id from film_ok)",
                                             "store_id in (select store_id from store_ok)"]),
        "patron": ("customer_id", None, ["store_id is not null", "first_name is not null",
                                         "last_name is not null", "activebool is not null",
                                         "create_date is not null",
                                         "store_id in (select store_id from store_ok)"]),
        "rental": ("rental_id", "rental_date, inventory_id, customer_id",
                   ["(inventory_id is null or inventory_id in (select inventory_id from inventory_ok))",
                    "(customer_id is null or customer_id in (select customer_id from patron_ok))",
                    "(staff_id is null or staff_id in (select staff_id from staff_ok))"]),
        "payment": ("payment_date, payment_id", None,
                    ["(customer_id is null or customer_id in (select customer_id from patron_ok))",
                     "(staff_id is null or staff_id in (select staff_id from staff_ok))",
                     "(rental_id is null or rental_id in (select rental_id from rental_ok))"]),
    }
    ctes, counts = [], []
    for table, (primary, unique, conditions) in spec.items():
        windows = f"count(*) over (partition by {primary}) as _h1"
        keep = ["_h1 = 1"] + [f"{c.strip()} is not null" for c in primary.split(",")]
        if unique:
            windows += f", count(*) over (partition by {unique}) as _h2"
            keep.append("(" + " or ".join(f"{c.strip()} is null" for c in unique.split(",")) + " or _h2 = 1)")
        ctes.append(f"{table}_d as (select distinct * from {table})")
        ctes.append(f"{table}_k as (select *, {windows} from {table}_d)")
        ctes.append(f"{table}_ok as (select * from {table}_k where {' and '.join(keep + conditions)})")
        counts.append(f"select '{table}' as tbl, (select count(*) from {table}) as rows_read, "
                      f"(select count(*) from {table}_ok) as rows_written, "
                      f"(select count(*) from {table}_d) - (select count(*) from {table}_ok) as rows_rejected")
    return "with " + ",\n".join(ctes) + "\n" + "\nunion all\n".join(counts)


RENTAL_CATALOG_LOAD_SQL = _catalog_sql()
