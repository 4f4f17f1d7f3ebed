"""The rental reports as one batch job, each written to its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import reports, revenue
from rentlens.session import job_dir
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables

RENTAL_REPORTS = {
    "films_per_category": reports.films_per_category,
    "top_actors_by_rentals": reports.top_actors_by_rentals,
    "top_category_by_revenue": revenue.top_category_by_revenue,
    "films_without_inventory": reports.films_without_inventory,
    "top_actors_in_category": reports.top_actors_in_category,
    "customer_activity_by_city": reports.customer_activity_by_city,
    "top_category_by_rental_hours": reports.top_category_by_rental_hours,
}


def run_report_batch(spark: SparkSession, t, out_dir: str) -> DataFrame:
    """Store every rental report in ``out_dir``, all at once, and return
    ``report, rows`` counted from what was stored."""
    summary, change = None, StoredTables(spark, out_dir).begin()
    for name, build in RENTAL_REPORTS.items():
        counted = (change.replace(name, build(t)).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("report"), "rows"))
        summary = counted if summary is None else summary.unionByName(counted)
    change.publish()
    return summary


def rental_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_report_batch(spark, load_tables(spark, tables_dir), job_dir(spark, "rental_reports"))
