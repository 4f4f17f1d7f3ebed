"""Catalogue and directory views: actor filmographies, film lists with their
cast, title lists per category, customer and staff directories.

String lists are built with ``listagg ... WITHIN GROUP (ORDER BY ...)`` so
their order never depends on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import capitalized_name, group_concat
from rentlens.operators.common import cast_pairs, film_categories


def actor_info(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every actor with ``Category: Title, Title, Other: Title`` listing the
    titles of the actor's films per category name; NULL when there is
    nothing to list. Columns: actor_id, first_name, last_name, film_info."""
    titled = (cast_pairs(t["film_actor"])
              .join(t["film"].select("film_id", "title"), "film_id")
              .join(film_categories(t["film_category"]), "film_id"))
    entries = (titled.groupBy("actor_id", "category_name")
               .agg(group_concat("title").alias("titles"))
               .select("actor_id", "category_name",
                       F.concat(F.col("category_name"), F.lit(": "), F.col("titles")).alias("entry")))
    per_actor = (entries.groupBy("actor_id")
                 .agg(group_concat("entry", order_by="category_name").alias("film_info")))
    return (t["actor"].select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id", "left"))


def _film_list(t: Mapping[str, DataFrame], written_name) -> DataFrame:
    cast = (cast_pairs(t["film_actor"])
            .join(t["actor"].select("actor_id", "first_name", "last_name"), "actor_id")
            .select("film_id", written_name.alias("written")))
    per_film = cast.groupBy("film_id").agg(group_concat("written").alias("actors"))
    films = t["film"].select(F.col("film_id"), "title", "description",
                             F.col("rental_rate").alias("price"), "length", "rating")
    return (per_film.join(film_categories(t["film_category"]), "film_id")
            .join(films, "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description",
                    F.col("category_name").alias("category"), "price", "length", "rating", "actors"))


def film_list(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per film and category name with its cast as
    ``First Last, ...``; films lacking cast or category are absent.
    Columns: fid, title, description, category, price, length, rating, actors."""
    return _film_list(t, F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))


def film_list_capitalized(t: Mapping[str, DataFrame]) -> DataFrame:
    """As :func:`film_list`, with each cast member written first-letter
    capitalized and without a space: ``Mary annSmith``."""
    return _film_list(t, capitalized_name("first_name", "last_name"))


def film_titles_by_category(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per category name, its film titles sorted and joined with ``', '``,
    all of them and distinct ones. Columns: name, titles, distinct_titles."""
    titled = (film_categories(t["film_category"])
              .join(t["film"].select("film_id", "title"), "film_id"))
    return (titled.groupBy(F.col("category_name").alias("name"))
            .agg(group_concat("title").alias("titles"),
                 group_concat("title", distinct=True).alias("distinct_titles")))


def _directory(people: DataFrame, id_col: str, extra: list) -> DataFrame:
    a = F.col("address")
    return people.select(
        F.col(id_col).alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        a["address"].alias("address"), a["postal_code"].alias("zip code"),
        a["phone"].alias("phone"), a["city"].alias("city"), a["country"].alias("country"),
        *extra, F.col("store_id").alias("sid"))


def customer_list(t: Mapping[str, DataFrame]) -> DataFrame:
    """Customer directory; ``notes`` is ``active`` or the empty string.
    Columns: id, name, address, zip code, phone, city, country, notes, sid."""
    notes = F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes")
    return _directory(t["patron"], "customer_id", [notes])


def staff_list(t: Mapping[str, DataFrame]) -> DataFrame:
    """Staff directory, inactive staff included.
    Columns: id, name, address, zip code, phone, city, country, sid."""
    return _directory(t["staff"], "staff_id", [])


ACTOR_INFO_SQL = """
with fa as (select distinct actor_id, film_id from film_actor),
e as (
  select fa.actor_id, fc.category_name,
         fc.category_name || ': ' || string_agg(f.title, ', ' order by f.title) as entry
  from fa join film f on f.film_id = fa.film_id
  join film_category fc on fc.film_id = f.film_id
  group by fa.actor_id, fc.category_name)
select a.actor_id, a.first_name, a.last_name,
       (select string_agg(e.entry, ', ' order by e.category_name) from e where e.actor_id = a.actor_id) as film_info
from actor a
"""

_FILM_LIST_SQL = """
with fa as (select distinct actor_id, film_id from film_actor),
c as (select fa.film_id, string_agg({written}, ', ' order by {written}) as actors
      from fa join actor a on a.actor_id = fa.actor_id group by fa.film_id)
select f.film_id as fid, f.title, f.description, fc.category_name as category,
       f.rental_rate as price, f.length, f.rating, c.actors
from film f join c on c.film_id = f.film_id
join (select distinct film_id, category_name from film_category) fc on fc.film_id = f.film_id
"""

FILM_LIST_SQL = _FILM_LIST_SQL.format(written="a.first_name || ' ' || a.last_name")
FILM_LIST_CAPITALIZED_SQL = _FILM_LIST_SQL.format(
    written="upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) || "
            "upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2))")

FILM_TITLES_BY_CATEGORY_SQL = """
select fc.category_name as name,
       string_agg(f.title, ', ' order by f.title) as titles,
       string_agg(distinct f.title, ', ' order by f.title) as distinct_titles
from film_category fc join film f on f.film_id = fc.film_id
group by fc.category_name
"""

CUSTOMER_LIST_SQL = """
select customer_id as id, first_name || ' ' || last_name as name, address.address as address,
       address.postal_code as "zip code", address.phone as phone, address.city as city,
       address.country as country, case when activebool then 'active' else '' end as notes,
       store_id as sid
from patron
"""

STAFF_LIST_SQL = """
select staff_id as id, first_name || ' ' || last_name as name, address.address as address,
       address.postal_code as "zip code", address.phone as phone, address.city as city,
       address.country as country, store_id as sid
from staff
"""
