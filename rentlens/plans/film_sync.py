"""Bring the stored film catalog to the state of a full delivery.

The catalog's tables become current together, so a stopped run leaves the
earlier catalog.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.dates import ntz
from rentlens.sources.stored import StoredTables

CATALOG_TABLES = ("film", "film_actor", "film_category")


def read_film_catalog(spark: SparkSession, catalog_dir: str) -> dict[str, DataFrame]:
    """The current film, film_actor and film_category tables."""
    return {name: StoredTables(spark, catalog_dir).read(name) for name in CATALOG_TABLES}


def write_film_catalog(spark: SparkSession, tables: Mapping[str, DataFrame], catalog_dir: str) -> None:
    """Make these tables the catalog, all at once."""
    change = StoredTables(spark, catalog_dir).begin()
    for name in CATALOG_TABLES:
        change.replace(name, tables[name])
    change.publish()


def sync_film_catalog(spark: SparkSession, delivery: Mapping[str, DataFrame], inventory: DataFrame,
                      catalog_dir: str, now: dt.datetime) -> DataFrame:
    """Apply a full delivery of films, cast and categories to the stored catalog.

    New films are inserted and changed ones updated, with ``last_update`` set
    to ``now``. Stored films that the delivery lacks are deleted with their
    cast and categories, unless a copy of them exists. Returns one row per
    film stored or delivered: film_id, action (inserted, updated, unchanged,
    kept, deleted) and its last_update afterwards. The same delivery again
    changes nothing.
    """
    stored = read_film_catalog(spark, catalog_dir)
    compared = [c for c in delivery["film"].columns if c not in ("film_id", "last_update")]
    old = stored["film"].select("film_id", F.struct(*compared).alias("_old"), F.col("last_update").alias("_stamp"),
                                F.lit(True).alias("_stored"))
    new = delivery["film"].select("film_id", F.struct(*compared).alias("_new"), F.lit(True).alias("_delivered"))
    held = inventory.select("film_id").distinct().withColumn("_held", F.lit(True))
    action = (F.when(F.col("_stored").isNull(), "inserted")
              .when(F.col("_delivered").isNull(), F.when(F.col("_held"), "kept").otherwise("deleted"))
              .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("updated"))
    stamp = F.when(F.col("action").isin("inserted", "updated"), ntz(now)).when(
        F.col("action") != "deleted", F.col("_stamp"))
    decided = (old.join(new, "film_id", "full").join(held, "film_id", "left")
               .withColumn("action", action).withColumn("last_update", stamp)
               .select("film_id", "action", "last_update", "_old", "_new").checkpoint())

    film = decided.where("action != 'deleted'").select(
        "film_id", F.inline(F.array(F.coalesce("_new", "_old"))), "last_update")
    kept = decided.where("action = 'kept'").select("film_id")
    following = {"film": film.select(stored["film"].columns)}
    for name in CATALOG_TABLES[1:]:
        following[name] = delivery[name].select(stored[name].columns).unionByName(
            stored[name].join(kept, "film_id", "left_semi"))
    write_film_catalog(spark, following, catalog_dir)
    return decided.select("film_id", "action", "last_update")
