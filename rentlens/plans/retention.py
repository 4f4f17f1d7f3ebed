"""Delete outdated rows of several tables together, as far as nothing that stays refers to them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.dates import ntz
from rentlens.schemas import REFERENCES, first_column
from rentlens.session import job_dir
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables

#: Tables whose rows go with the row that they belong to, by the column that names it.
BELONGS = {"payment": "rental_id", "film_actor": "film_id", "film_category": "film_id"}
#: Those that always go with it, so that they never keep it.
DETAILS = {"film_actor", "film_category"}


class Purge:
    """The largest set of requested rows that can go together.

    At first all requested rows may go. A row must stay if one that stays refers to it, or if it
    belongs to one that stays. Each table is looked at again when rows of a table that bears on it were
    found to stay, until no more are. Where tables don't refer to each other in circles, that is once or twice.
    """

    def __init__(self, t: Mapping[str, DataFrame], requested: Mapping[str, DataFrame]):
        """requested has a table's ids under its name, in the first column."""
        self.t, self.requested = t, requested
        self.links = [r for r in REFERENCES if r.parent in requested and r.table in t and r.table not in DETAILS]
        self.going = {name: ids.distinct().checkpoint() for name, ids in requested.items()}
        waiting = list(requested)
        while waiting:
            table = waiting.pop(0)
            left = self._free(table).checkpoint()
            shrunk = left.count() < self.going[table].count()
            self.going[table] = left
            if shrunk:
                bears_on = [r.parent for r in self.links if r.table == table] + [
                    r.table for r in self.links if r.parent == table and BELONGS.get(r.table) == r.column]
                waiting += [name for name in dict.fromkeys(bears_on) if name in self.going and name not in waiting]

    def staying(self, table: str) -> DataFrame:
        """The rows of a table that are not deleted."""
        if table in DETAILS:
            return self.t[table].join(self.going["film"], BELONGS[table], "left_anti")
        return self.t[table].join(self.going[table], first_column(table), "left_anti") if table in self.going else self.t[table]

    def _free(self, table: str) -> DataFrame:
        """The ids that may still go, by what stays now."""
        id_col, ids = first_column(table), self.going[table]
        for link in self.links:
            if link.parent == table:
                keeps = self.staying(link.table).select(F.col(link.column).alias(id_col)).distinct()
                ids = ids.join(keeps, id_col, "left_anti")
            elif link.table == table and BELONGS.get(table) == link.column:
                owned = self.t[table].join(self.going[link.parent], link.column, "left_semi").select(id_col).distinct()
                ids = ids.join(owned, id_col, "left_semi")
        return ids

    def report(self, tables: tuple[str, ...]) -> DataFrame:
        """Every requested row of some tables: tbl, id, deleted, and blocked_by, the tables that keep it."""
        parts = []
        for table in tables:
            id_col = first_column(table)
            rows = self.requested[table].distinct().select(F.col(id_col).alias("id"))
            blocks = self.t[table].sparkSession.createDataFrame([], "id bigint, blocker string")
            for link in self.links:
                if link.parent == table:
                    blocks = blocks.union(self.staying(link.table).select(link.column, F.lit(link.table)).distinct())
            blocked = blocks.groupBy("id").agg(F.sort_array(F.collect_set("blocker")).alias("blocked_by"))
            parts.append(rows.join(blocked, "id", "left").select(
                F.lit(table).alias("tbl"), "id", F.col("blocked_by").isNull().alias("deleted"),
                F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by")))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def purge_outdated(spark: SparkSession, t: Mapping[str, DataFrame], first_year: int, cutoff: dt.datetime,
                   store_dir: str) -> DataFrame:
    """Delete old films and their copies, inactive customers, and rentals returned before ``cutoff``.

    Payments go with their rental and only with it; those dated at or after ``cutoff`` always stay. Cast and
    category rows go with their film. What remains of all tables is stored and becomes current at once.
    Returns one row per requested film, copy, customer and rental: tbl, id, deleted, blocked_by.
    """
    old = t["film"].where(F.col("release_year") < first_year).select("film_id")
    purge = Purge(t, {
        "payment": t["payment"].where(F.col("payment_date") < ntz(cutoff)).select("payment_id"),
        "rental": t["rental"].where(F.col("return_date") < ntz(cutoff)).select("rental_id"),
        "inventory": t["inventory"].join(old, "film_id", "left_semi").select("inventory_id"),
        "patron": t["patron"].where(~F.col("activebool")).select("customer_id"), "film": old})
    change = StoredTables(spark, store_dir).begin()
    for table in ("film", "film_actor", "film_category", "inventory", "rental", "payment", "patron"):
        change.replace(table, purge.staying(table))
    change.publish()
    return purge.report(("film", "inventory", "patron", "rental"))


def retention_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge films from before 1960 and what was over by May 2022."""
    return purge_outdated(spark, load_tables(spark, tables_dir), 1960, dt.datetime(2022, 5, 1), job_dir(spark, "retention"))


RETENTION_PURGE_SQL = """
with p as (select distinct * from payment), r as (select distinct * from rental),
rq as (select distinct rental_id from r where return_date < timestamp '2022-05-01'),
rs as (select * from r where rental_id not in (select rental_id from rq)
       or rental_id in (select rental_id from p where payment_date >= timestamp '2022-05-01')),
ps as (select * from p where payment_date >= timestamp '2022-05-01' or rental_id in (select rental_id from rs)
       or rental_id not in (select rental_id from r)),
fq as (select film_id from film where release_year < 1960),
iq as (select inventory_id, film_id from inventory where film_id in (select film_id from fq)),
x as (
  select 'rental' as tbl, rental_id as id, case when rental_id in (select rental_id from ps) then ['payment'] else [] end as blocked_by from rq
  union all select 'inventory', inventory_id, case when inventory_id in (select inventory_id from rs) then ['rental'] else [] end from iq
  union all select 'film', film_id, case when film_id in (select film_id from iq where inventory_id in (select inventory_id from rs))
                                    then ['inventory'] else [] end from fq
  union all select 'patron', customer_id, list_concat(
    case when customer_id in (select customer_id from ps) then ['payment'] else [] end,
    case when customer_id in (select customer_id from rs) then ['rental'] else [] end) from patron where not activebool)
select tbl, id, len(blocked_by) = 0 as deleted, blocked_by from x
"""
