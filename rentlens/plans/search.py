"""Film text jobs: term vectors and word search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import search
from rentlens.sources.tables import load_tables

# Words the search job looks for.
SEARCH_TERMS = ("boat", "squirrel")


def film_text_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    film = load_tables(spark, tables_dir)["film"]
    return search.text_search_vector(film, "film_id", ["title", "description"])


def film_text_search(spark: SparkSession, tables_dir: str, terms=SEARCH_TERMS,
                     mode: str = "all") -> DataFrame:
    film = load_tables(spark, tables_dir)["film"]
    return search.text_search(film, "film_id", ["title", "description"], terms, mode)
