"""Where copies are: on the shelf, rented out, and who holds them.

Answers are set-based over every copy at once; the optional key arguments
only filter. Open rentals are reduced to one row per copy before any join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.dates import days_late, elapsed_micros, ntz
from rentlens.operators.common import distinct_rentals, open_copies


def _filter(df: DataFrame, **equal) -> DataFrame:
    for column, value in equal.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def inventory_in_stock(t: Mapping[str, DataFrame], inventory_id: int | None = None) -> DataFrame:
    """For every copy, whether it is on the shelf: false exactly when some
    rental of it has no return date. Columns: inventory_id, in_stock."""
    copies = _filter(t["inventory"].select("inventory_id"), inventory_id=inventory_id)
    out = open_copies(t["rental"]).withColumn("out", F.lit(True))
    return (copies.join(out, "inventory_id", "left")
            .select("inventory_id", F.col("out").isNull().alias("in_stock")))


def _stock_split(t, film_id, store_id, how: str) -> DataFrame:
    copies = _filter(t["inventory"].select("film_id", "store_id", "inventory_id"),
                     film_id=film_id, store_id=store_id)
    return copies.join(open_copies(t["rental"]), "inventory_id", how).select(
        "film_id", "store_id", "inventory_id")


def film_in_stock(t: Mapping[str, DataFrame], film_id: int | None = None,
                  store_id: int | None = None) -> DataFrame:
    """Copies on the shelf, optionally of one film at one store.
    Columns: film_id, store_id, inventory_id."""
    return _stock_split(t, film_id, store_id, "left_anti")


def film_not_in_stock(t: Mapping[str, DataFrame], film_id: int | None = None,
                      store_id: int | None = None) -> DataFrame:
    """Copies rented out, optionally of one film at one store.
    Columns: film_id, store_id, inventory_id."""
    return _stock_split(t, film_id, store_id, "left_semi")


def inventory_held_by_customer(t: Mapping[str, DataFrame],
                               inventory_id: int | None = None) -> DataFrame:
    """For every copy, the customer of its open rental (the latest by date,
    then rental id), or NULL. Columns: inventory_id, customer_id."""
    holder = (t["rental"].where(F.col("return_date").isNull())
              .groupBy("inventory_id")
              .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))
    copies = _filter(t["inventory"].select("inventory_id"), inventory_id=inventory_id)
    return copies.join(holder, "inventory_id", "left")


def film_stock_by_store(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per film and store: copies held and copies on the shelf.
    Columns: film_id, store_id, copies, in_stock."""
    out = open_copies(t["rental"]).withColumn("out", F.lit(True))
    return (t["inventory"].select("inventory_id", "film_id", "store_id")
            .join(out, "inventory_id", "left")
            .groupBy("film_id", "store_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count(F.when(F.col("out").isNull(), F.lit(1))).alias("in_stock")))


def overdue_open_rentals(t: Mapping[str, DataFrame], as_of) -> DataFrame:
    """Open rentals whose film's rental duration has run out at ``as_of``.
    Columns: rental_id, inventory_id, customer_id, days_overdue."""
    at = ntz(as_of)
    open_rentals = (distinct_rentals(t["rental"])
                    .where(F.col("return_date").isNull() & (F.col("rental_date") <= at))
                    .select("rental_id", "inventory_id", "customer_id", "rental_date"))
    durations = (t["inventory"].select("inventory_id", "film_id")
                 .join(t["film"].select("film_id", "rental_duration"), "film_id"))
    excess_us = (elapsed_micros("rental_date", at)
                 - F.col("rental_duration").cast("bigint") * F.lit(86400000000))
    return (open_rentals.join(durations, "inventory_id")
            .where(excess_us > 0)
            .select("rental_id", "inventory_id", "customer_id",
                    days_late("rental_date", at, "rental_duration").alias("days_overdue")))


INVENTORY_IN_STOCK_SQL = """
select i.inventory_id,
       not exists (select 1 from rental r where r.inventory_id = i.inventory_id and r.return_date is null) as in_stock
from inventory i
"""

FILM_IN_STOCK_SQL = """
select film_id, store_id, inventory_id from inventory i
where not exists (select 1 from rental r where r.inventory_id = i.inventory_id and r.return_date is null)
"""

FILM_NOT_IN_STOCK_SQL = """
select film_id, store_id, inventory_id from inventory i
where exists (select 1 from rental r where r.inventory_id = i.inventory_id and r.return_date is null)
"""

INVENTORY_HELD_BY_CUSTOMER_SQL = """
select i.inventory_id,
       (select r.customer_id from rental r where r.inventory_id = i.inventory_id and r.return_date is null
        order by r.rental_date desc, r.rental_id desc limit 1) as customer_id
from inventory i
"""

FILM_STOCK_BY_STORE_SQL = """
select film_id, store_id, count(*) as copies,
       count(*) filter (where not exists (select 1 from rental r where r.inventory_id = i.inventory_id
                                          and r.return_date is null)) as in_stock
from inventory i group by film_id, store_id
"""

OVERDUE_OPEN_RENTALS_SQL = """
with r as (select distinct * from rental),
x as (select r.rental_id, r.inventory_id, r.customer_id,
             epoch_us(timestamp '2022-08-01 00:00:00') - epoch_us(r.rental_date)
               - f.rental_duration * 86400000000 as excess
      from r join inventory i on i.inventory_id = r.inventory_id
      join film f on f.film_id = i.film_id
      where r.return_date is null and r.rental_date <= timestamp '2022-08-01 00:00:00')
select rental_id, inventory_id, customer_id, cast(floor(excess / 86400000000) as bigint) as days_overdue
from x where excess > 0
"""
