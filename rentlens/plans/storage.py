"""Jobs that write tables or report files and serve the result read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import maintenance, revenue
from rentlens.operators.common import require_unique
from rentlens.session import job_dir
from rentlens.sources import payments, records
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables

SALES_SCHEMA = "category string, total_sales decimal(15,2)"


def refresh_sales_by_category(spark: SparkSession, t, path: str) -> DataFrame:
    """Recompute per-category sales and make them the stored table's whole
    content, replacing earlier content atomically; returns the stored table.
    A category that occurs twice fails the refresh and leaves the table as it was.
    """
    change = StoredTables(spark, path).begin()
    require_unique(change.replace("sales", revenue.sales_by_film_category(t)), ["category"], "sales by category")
    change.publish()
    return stored_sales(spark, path).orderBy(F.col("total_sales").desc(), F.col("category"))


def stored_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales per category as refreshed last."""
    return StoredTables(spark, path).read("sales", SALES_SCHEMA)


def rental_by_category_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_sales_by_category(spark, load_tables(spark, tables_dir),
                                     job_dir(spark, "rental_by_category"))


def partition_payments_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "payments_by_month")
    return payments.partition_payments_by_month(
        spark, load_tables(spark, tables_dir)["payment"], base)


# Months read back by the range-read job.
READ_FIRST_MONTH = dt.date(2022, 3, 1)
READ_LAST_MONTH = dt.date(2022, 5, 1)


def read_payment_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "payments_by_month")
    payments.partition_payments_by_month(
        spark, load_tables(spark, tables_dir)["payment"], base)
    return payments.read_payment_months(spark, base, READ_FIRST_MONTH, READ_LAST_MONTH)


def report_json_export(spark: SparkSession, tables_dir: str, layout: str = "lines") -> DataFrame:
    """Write the rooms table as report records ``id, room`` and read them back."""
    path = job_dir(spark, "report_json")
    rooms = load_tables(spark, tables_dir)["rooms"]
    records.write_json_report(rooms, path, ["id", "room"], layout)
    return records.read_json_report(spark, path, "id bigint, room string", layout)


def report_xml_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rooms table as an XML report ``id, room`` and read it back."""
    path = job_dir(spark, "report_xml")
    rooms = load_tables(spark, tables_dir)["rooms"]
    records.write_xml_report(rooms, path, ["id", "room"])
    return records.read_xml_report(spark, path, "id bigint, room string")


# Films released before this year are requested for deletion.
DELETE_BEFORE_YEAR = 1960


def restricted_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete old films unless cast, category or copy rows refer to them;
    store the remaining film table and return one row per requested film."""
    t = load_tables(spark, tables_dir)
    film = t["film"]
    requested = film.where(F.col("release_year") < DELETE_BEFORE_YEAR).select("film_id")
    report, remaining = maintenance.restricted_delete(
        film, "film_id", requested,
        [(t["film_actor"], "film_id"), (t["film_category"], "film_id"), (t["inventory"], "film_id")])
    change = StoredTables(spark, job_dir(spark, "film_delete")).begin()
    change.replace("film", remaining)
    stored_report = change.replace("report", report)
    change.publish()
    return stored_report


PAYMENT_MONTHS_SQL = """
select distinct payment_id, customer_id, staff_id, rental_id, amount, payment_date,
       cast(date_trunc('month', payment_date) as date) as month
from payment
where payment_date >= timestamp '2022-01-01' and payment_date < timestamp '2022-08-01'
"""

PAYMENT_MONTHS_IN_RANGE_SQL = """
select distinct payment_id, customer_id, staff_id, rental_id, amount, payment_date,
       cast(date_trunc('month', payment_date) as date) as month
from payment
where payment_date >= timestamp '2022-03-01' and payment_date < timestamp '2022-06-01'
"""

ROOMS_REPORT_SQL = "select id, name as room from rooms"

RESTRICTED_DELETE_SQL = """
select film_id,
       not (film_id in (select film_id from film_actor)
            or film_id in (select film_id from film_category)
            or film_id in (select film_id from inventory)) as deleted
from film where release_year < 1960
"""
