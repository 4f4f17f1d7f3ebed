"""The rental chain's analytical reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import elapsed_hours, hour_field
from rentlens.operators.common import (cast_pairs, copy_films, distinct_rentals,
                                       film_categories, top_k)


def films_per_category(t: Mapping[str, DataFrame]) -> DataFrame:
    """Films per category name, largest first. Columns: name, amount."""
    return (t["film_category"].groupBy(F.col("category_name").alias("name"))
            .agg(F.count(F.lit(1)).alias("amount"))
            .orderBy(F.col("amount").desc(), F.col("name").asc()))


def top_actors_by_rentals(t: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most; a rental counts once
    for every cast member of its film.
    Columns: actor_id, first_name, last_name, rental_amount."""
    per_copy = (distinct_rentals(t["rental"]).groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("rentals")))
    per_film = (per_copy.join(copy_films(t["inventory"], t["film"]), "inventory_id")
                .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))
    per_actor = (per_film.join(cast_pairs(t["film_actor"]), "film_id")
                 .groupBy("actor_id").agg(F.sum("rentals").cast("bigint").alias("rental_amount")))
    named = per_actor.join(t["actor"].select("actor_id", "first_name", "last_name"), "actor_id")
    return top_k(named, k, F.col("rental_amount").desc(), F.col("actor_id").asc()).select(
        "actor_id", "first_name", "last_name", "rental_amount")


def films_without_inventory(t: Mapping[str, DataFrame]) -> DataFrame:
    """Films of which no store holds a copy, by id. Columns: film_id, title."""
    return (t["film"].select("film_id", "title")
            .join(t["inventory"].select("film_id"), "film_id", "left_anti")
            .orderBy("film_id"))


def top_actors_in_category(t: Mapping[str, DataFrame], category: str = "Children",
                           max_rank: int = 3) -> DataFrame:
    """Actors ranked by their number of films in ``category``; every actor
    with rank at most ``max_rank`` is kept, ties included.
    Columns: first_name, last_name, amount."""
    films = (film_categories(t["film_category"], t["film"])
             .where(F.col("category_name") == F.lit(category)).select("film_id"))
    per_actor = (cast_pairs(t["film_actor"]).join(films, "film_id")
                 .groupBy("actor_id").agg(F.countDistinct("film_id").alias("amount")))
    named = per_actor.join(t["actor"].select("actor_id", "first_name", "last_name"), "actor_id")
    # A rank filter over a global order: Spark keeps only each partition's
    # top ranks before the single-partition window, so this stays bounded.
    ranked = named.withColumn("rnk", F.rank().over(Window.orderBy(F.col("amount").desc())))
    return (ranked.where(F.col("rnk") <= max_rank)
            .orderBy("rnk", "actor_id").select("first_name", "last_name", "amount"))


def customer_activity_by_city(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per city name, customers flagged active and not active; NULL flags
    count as neither. Columns: city, active, not_active."""
    return (t["patron"].groupBy(F.col("address.city").alias("city"))
            .agg(F.sum("active").cast("bigint").alias("active"),
                 (F.count("active") - F.sum("active")).cast("bigint").alias("not_active"))
            .orderBy(F.col("not_active").desc_nulls_first(), F.col("city").asc_nulls_first()))


# City patterns of the rental-hours report: a lower-case 'a', and a hyphen.
CITY_PATTERNS = ("a", "-")


def top_category_by_rental_hours(t: Mapping[str, DataFrame],
                                 patterns: tuple[str, ...] = CITY_PATTERNS,
                                 hours: str = "field") -> DataFrame:
    """For each city pattern, the category with the most rental hours among
    customers whose city contains it; the winners united without repeats.

    ``hours="field"`` sums the hour field of the rental interval (whole
    hours modulo 24); ``hours="elapsed"`` sums whole elapsed hours.
    Columns: name, sum.
    """
    if hours not in ("field", "elapsed"):
        raise ValueError(f"unknown hours mode: {hours}")
    measure = hour_field if hours == "field" else elapsed_hours
    rentals = distinct_rentals(t["rental"]).select(
        "inventory_id", "customer_id",
        measure("rental_date", "return_date").alias("hours"))
    categories = (copy_films(t["inventory"], t["film"])
                  .join(film_categories(t["film_category"]), "film_id")
                  .select("inventory_id", "category_name"))
    # Sum per customer and category before the customer's city is attached:
    # a customer holding a third of all rentals shrinks map-side to one row
    # per category and task.
    per_customer = (rentals.join(categories, "inventory_id")
                    .groupBy("customer_id", "category_name")
                    .agg(F.sum("hours").alias("h"), F.count(F.lit(1)).alias("n")))
    city = F.col("address.city")
    customers = t["patron"].select(
        "customer_id",
        *[F.coalesce(city.contains(p), F.lit(False)).alias(f"m{i}") for i, p in enumerate(patterns)])
    # One pass computes every pattern's sum and match count per category.
    per_category = (per_customer.join(customers, "customer_id")
                    .groupBy("category_name")
                    .agg(*[agg for i in range(len(patterns)) for agg in (
                        F.sum(F.when(F.col(f"m{i}"), F.col("h"))).alias(f"s{i}"),
                        F.sum(F.when(F.col(f"m{i}"), F.col("n"))).alias(f"n{i}"))]))
    winners = None
    for i in range(len(patterns)):
        w = top_k(per_category.where(F.col(f"n{i}") > 0), 1,
                  F.col(f"s{i}").desc_nulls_first(), F.col("category_name").asc()).select(
            F.col("category_name").alias("name"), F.col(f"s{i}").cast("bigint").alias("sum"))
        winners = w if winners is None else winners.unionByName(w)
    return winners.distinct()


_RENTAL_HOURS_SQL = """
with r as (select distinct * from rental),
h as (
  select fc.category_name as name, p.address.city as city,
         {hours} as hours
  from r
  join inventory i on i.inventory_id = r.inventory_id
  join film f on f.film_id = i.film_id
  join film_category fc on fc.film_id = f.film_id
  join patron p on p.customer_id = r.customer_id),
a as (select name, sum(hours) as s from h where city like '%a%' group by name
      order by s desc nulls first, name limit 1),
b as (select name, sum(hours) as s from h where city like '%-%' group by name
      order by s desc nulls first, name limit 1)
select name, cast(s as bigint) as sum from a
union
select name, cast(s as bigint) as sum from b
"""

_ELAPSED = "cast(trunc((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0) as bigint)"

TOP_CATEGORY_BY_RENTAL_HOURS_SQL = _RENTAL_HOURS_SQL.format(hours=f"({_ELAPSED}) % 24")
TOP_CATEGORY_BY_ELAPSED_RENTAL_HOURS_SQL = _RENTAL_HOURS_SQL.format(hours=_ELAPSED)

FILMS_PER_CATEGORY_SQL = """
select category_name as name, count(*) as amount from film_category
group by category_name order by amount desc, name
"""

TOP_ACTORS_BY_RENTALS_SQL = """
select a.actor_id, a.first_name, a.last_name, count(*) as rental_amount
from (select distinct * from rental) r
join inventory i on i.inventory_id = r.inventory_id
join film f on f.film_id = i.film_id
join (select distinct actor_id, film_id from film_actor) fa on fa.film_id = f.film_id
join actor a on a.actor_id = fa.actor_id
group by a.actor_id, a.first_name, a.last_name
order by rental_amount desc, a.actor_id
limit 10
"""

FILMS_WITHOUT_INVENTORY_SQL = """
select f.film_id, f.title from film f
where not exists (select 1 from inventory i where i.film_id = f.film_id)
order by f.film_id
"""

TOP_ACTORS_IN_CATEGORY_SQL = """
with c as (
  select a.actor_id, a.first_name, a.last_name, count(distinct f.film_id) as amount
  from (select distinct actor_id, film_id from film_actor) fa
  join film f on f.film_id = fa.film_id
  join film_category fc on fc.film_id = f.film_id and fc.category_name = 'Children'
  join actor a on a.actor_id = fa.actor_id
  group by a.actor_id, a.first_name, a.last_name),
r as (select *, rank() over (order by amount desc) as rnk from c)
select first_name, last_name, amount from r where rnk <= 3
"""

CUSTOMER_ACTIVITY_BY_CITY_SQL = """
select address.city as city, cast(sum(active) as bigint) as active,
       cast(count(active) - sum(active) as bigint) as not_active
from patron group by address.city
"""
