"""Access to the tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

HOUSING_TABLES = ("students", "rooms")
RENTAL_TABLES = ("film", "actor", "film_actor", "film_category", "inventory",
                 "rental", "payment", "patron", "staff", "store")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class TableSet(Mapping):
    """Lazy mapping from table name to DataFrame for one data folder.

    Reading is deferred until a table is used, so a job touches only the
    tables (and, after pruning, the columns) it needs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 names: Iterable[str] = HOUSING_TABLES + RENTAL_TABLES):
        self._spark = spark
        self._dir = tables_dir
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self._spark, self._dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)
