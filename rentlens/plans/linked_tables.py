"""Split flat records into linked tables: countries, cities, addresses and
categories, and people and stores that refer to addresses by id."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import validation
from rentlens.operators.validation import CheckedRows
from rentlens.plans.loads import Load, admitted_rows
from rentlens.schemas import Key, Reference, Rule
from rentlens.session import job_dir
from rentlens.sources.tables import load_tables

# table: (columns, those that may be NULL, the reference to an earlier table)
ENTRIES = {
    "country": (("country_id", "country"), (), None),
    "city": (("city_id", "city", "country_id"), (), Reference("city", "country_id", "country", "country_id")),
    "address": (("address_id", "address", "address2", "district", "city_id", "postal_code", "phone"),
                ("address2", "postal_code"), Reference("address", "city_id", "city", "city_id")),
    "category": (("category_id", "category_name"), (), None),
}
# Flat tables that hold an address, and their names as linked tables.
HOLDERS = {"patron": "customer", "staff": "staff", "store": "store"}


def build_linked_tables(spark: SparkSession, t: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the linked tables and return the entries stored: tbl, id, name, parent_id.

    An entry is quarantined with reasons if a required column is NULL, another
    entry has its id, or the city or country that it names is not stored.
    """
    addresses = reduce(DataFrame.unionByName, (
        t[name].where("address IS NOT NULL").select("address.*") for name in HOLDERS))
    load, stored = Load(spark, out_dir, quarantine=True), {}
    for table, (columns, optional, reference) in ENTRIES.items():
        rows = (t["film_category"] if table == "category" else addresses).select(*columns)
        rules = [Rule(table, c, "not_null") for c in columns if c not in optional]
        checked = validation.check_rows(rows, table, [Key(table, columns[:1])], rules,
                                        [reference] if reference else [], stored)
        stored[table] = load.store(CheckedRows(table, checked))
    for flat, linked in HOLDERS.items():
        rows = t[flat].withColumn("address", F.col("address.address_id")).withColumnRenamed("address", "address_id")
        load.store(CheckedRows(linked, rows.withColumn("reasons", F.array().cast("array<string>"))))
    load.publish()

    def listed(table: str) -> DataFrame:
        columns, _, reference = ENTRIES[table]
        parent = F.col(reference.column) if reference else F.lit(None)
        return stored[table].select(F.lit(table).alias("tbl"), F.col(columns[0]).alias("id"),
                                    F.col(columns[1]).alias("name"), parent.cast("bigint").alias("parent_id"))

    return reduce(DataFrame.unionByName, map(listed, ENTRIES))


def read_linked_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The linked tables stored in a folder. ``category`` has its name as ``name``, too."""
    tables = {name: admitted_rows(spark, out_dir, name) for name in (*ENTRIES, *HOLDERS.values())}
    return tables | {"category": tables["category"].withColumn("name", F.col("category_name"))}


def schema_tables_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the linked tables of a folder of flat tables below the shared folder."""
    return build_linked_tables(spark, load_tables(spark, tables_dir), job_dir(spark, "linked_tables"))


_ENTRY_SQL = """
{t}_d as (select distinct {columns} from {source}),
{t}_ok as (select * from {t}_d where {required} and {id} in (select {id} from {t}_d group by {id} having count(*) = 1)
           {parent})"""


def _linked_tables_sql() -> str:
    """DuckDB statement of the entries stored."""
    ctes = ["a as (select unnest(address) from patron union all select unnest(address) from staff "
            "union all select unnest(address) from store)"]
    parts = []
    for table, (columns, optional, reference) in ENTRIES.items():
        parent = f"and {reference.column} in (select {reference.column} from {reference.parent}_ok)" if reference else ""
        ctes.append(_ENTRY_SQL.format(
            t=table, columns=", ".join(columns), source="film_category" if table == "category" else "a", id=columns[0],
            required=" and ".join(f"{c} is not null" for c in columns if c not in optional), parent=parent))
        parts.append(f"select '{table}' as tbl, {columns[0]} as id, {columns[1]} as name, "
                     f"cast({reference.column if reference else 'null'} as bigint) as parent_id from {table}_ok")
    return "with " + ",\n".join(ctes) + "\n" + "\nunion all\n".join(parts)


SCHEMA_TABLES_BUILD_SQL = _linked_tables_sql()
