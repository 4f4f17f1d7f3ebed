"""Run SQL files, or one script of several queries, over the registered tables and write each result as a report."""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.plans.catalog import register_catalog
from rentlens.plans.linked_tables import build_linked_tables
from rentlens.plans.loads import REPORT_FORMATS
from rentlens.plans.storage import refresh_sales_by_category
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables

#: What holds no separator: quoted text and names, comments, and other text.
SCRIPT_PART = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(--[^\n]*|/\*.*?\*/)|(;)|.""", re.DOTALL)


def split_script(script: str) -> list[str]:
    """The queries of a script, which ';' separates outside of comments and quotes; comments are left out."""
    queries = [""]
    for part in SCRIPT_PART.finditer(script):
        comment, separator = part.groups()
        if separator:
            queries.append("")
        else:
            queries[-1] += " " if comment else part[0]
    return [query.strip() for query in queries if query.strip()]


def run_sql_script(spark: SparkSession, tables_dir: str, script: str, out_dir: str, fmt: str = "json") -> list[DataFrame]:
    """Run a script of queries written for linked tables; write each result to ``out_dir/<its number>``.

    ``script`` is a file. The linked tables are built first, below ``out_dir``. Queries may name them,
    ``category``, ``customer``, ``address`` and ``city`` among them, and everything else of the SQL
    catalog. Returns the results as read back, in the order of the queries.
    """
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"unknown report format: {fmt}")
    queries = split_script(spark.read.text(script, wholetext=True).first()[0])
    build_linked_tables(spark, load_tables(spark, tables_dir), f"{out_dir}/tables")
    register_catalog(spark, tables_dir, linked_tables=f"{out_dir}/tables")
    results = []
    for number, query in enumerate(queries, 1):
        rows, options = spark.sql(query), REPORT_FORMATS[fmt]
        rows.write.format(fmt).options(**options).save(f"{out_dir}/{number}")
        results.append(spark.read.format(fmt).options(**options).schema(rows.schema).load(f"{out_dir}/{number}"))
    return results


def run_sql_files(spark: SparkSession, tables_dir: str, sql_dir: str, out_dir: str, fmt: str = "json") -> dict[str, DataFrame]:
    """Run every ``.sql`` file of a folder, one query each, and write a report per file.

    Queries may name all tables, views and functions of the SQL catalog, and
    ``rental_by_category``, the stored sales, which are refreshed first.
    Returns the reports as read back, by file name without its ending.
    """
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"unknown report format: {fmt}")
    files = spark.read.option("wholetext", True).option("pathGlobFilter", "*.sql").text(sql_dir).select(
        F.col("_metadata.file_name").alias("name"), "value").collect()
    sales_dir = f"{out_dir}/rental_by_category"
    refresh_sales_by_category(spark, load_tables(spark, tables_dir), sales_dir)
    register_catalog(spark, tables_dir, stored_sales=sales_dir)
    change = StoredTables(spark, f"{out_dir}/reports", fmt, REPORT_FORMATS[fmt]).begin()
    reports = {}
    for file in sorted(files):
        name = os.path.splitext(file.name)[0]
        reports[name] = change.replace(name, spark.sql(file.value.strip().rstrip(";")))
    change.publish()
    return reports


def labelled_amounts(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports of two columns, a label and an amount, in one table: file, label, amount."""
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("file"), F.col(rows.columns[0]).cast("string").alias("label"),
                    F.col(rows.columns[1]).cast("decimal(18,2)").alias("amount")) for name, rows in reports.items()))
