"""Parquet tables of one folder that change together.

A change writes its rows with Spark's own writer, each table's into a partition folder of its own
number, and then becomes current by one small file that is renamed into place. Readers filter on the
number, which Spark prunes on. A change that stops before that is never seen, its number never used
again, and nothing is deleted. Two changes at a time are refused: the later one to finish fails.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a table are spread over this many folders by their id, so that a batch meets only its own.
BUCKETS = 16


class StoredTables:
    """The current state of the tables in a folder, as Parquet or in another of Spark's formats."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark, self.path, self.fmt, self.options = spark, path.rstrip("/"), fmt, options or {}
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/changes")
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self) -> list[str]:
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._folder)) if self._files.exists(
            self._folder) else []

    def _write(self, name: str, text: str = "") -> None:
        """Create a small file, whole or not at all."""
        part = self._path(f"{name}.part") if text else self._path(name)
        out = self._files.create(part, False)
        out.write(bytearray(text.encode()))
        out.close()
        if text and not self._files.rename(part, self._path(name)):
            raise FileExistsError(f"{self.path}: {name} exists")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def state(self) -> dict:
        """The last change: its number, how many there were, stopped numbers, since when tables count, and
        the last label of each source."""
        done = [name for name in self._names() if name.endswith(".done")]
        if not done:
            return {"last": 0, "changes": 0, "labels": {}, "stopped": [], "since": {}}
        return json.loads(self.spark.read.text(f"{self.path}/changes/{done[-1]}", wholetext=True).first()[0])

    def took(self, label: str) -> bool:
        """Whether the last change of the label's source has this label. 'a:7' is of source 'a'."""
        return self.state()["labels"].get(label.rpartition(":")[0]) == label

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """A table's current rows. One never written is empty and needs a schema."""
        state = self.state()
        if table not in state["since"]:
            if schema is None:
                raise FileNotFoundError(f"{self.path} has no table {table}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(f"{schema}, change int")
        rows = reader.load(f"{self.path}/{table}")
        return rows.where(F.col("change").between(state["since"][table], state["last"])
                          & ~F.col("change").isin(state["stopped"])).drop("change")

    def begin(self) -> Change:
        """Start a change of any of the tables."""
        return Change(self)


class Change:
    """Rows being written. Nobody sees them until the change is published."""

    def __init__(self, tables: StoredTables):
        self.tables, self.state = tables, tables.state()
        started = [int(name.split(".")[0]) for name in tables._names()]
        self.number = max(started, default=0) + 1
        self.since = dict(self.state["since"])
        tables._write(f"{self.number:09d}.started")

    @property
    def place(self) -> int:
        """Which change of the tables this is, from 1; stopped ones don't count."""
        return self.state["changes"] + 1

    def add(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write rows to be added to a table; returns them read back."""
        folder = f"{self.tables.path}/{table}/change={self.number}"
        fmt, options = self.tables.fmt, self.tables.options
        rows.write.partitionBy(*partition_by).format(fmt).options(**options).save(folder)
        self.since.setdefault(table, self.number)
        return self.tables.spark.read.format(fmt).options(**options).schema(rows.schema).load(folder)

    def replace(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write rows that become the table's whole content; returns them read back."""
        self.since[table] = self.number
        return self.add(table, rows, partition_by)

    def publish(self, label: str | None = None) -> None:
        """Make everything written current, all at once."""
        if self.tables.state()["last"] != self.state["last"]:
            raise FileExistsError(f"{self.tables.path}: another change became current meanwhile")
        last, labels = self.state["last"], self.state["labels"]
        if label is not None:
            labels = labels | {label.rpartition(":")[0]: label}
        self.tables._write(f"{self.number:09d}.done", json.dumps({
            "last": self.number, "changes": self.place, "labels": labels, "since": self.since,
            "stopped": self.state["stopped"] + list(range(last + 1, self.number))}))


class StoredTable:
    """One table in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None, partition_by: tuple[str, ...] = ()):
        self.tables, self.schema, self.partition_by = StoredTables(spark, path), schema, partition_by

    def exists(self) -> bool:
        return "rows" in self.tables.state()["since"]

    def read(self) -> DataFrame:
        return self.tables.read("rows", self.schema)

    def replace(self, rows: DataFrame, label: str | None = None) -> bool:
        """Make rows the whole content. With a label that came last already, nothing is written."""
        return self._write(rows, label, whole=True)

    def append(self, rows: DataFrame, label: str) -> bool:
        """Add rows, unless this label came last already; returns whether they were written."""
        return self._write(rows, label, whole=False)

    def _write(self, rows: DataFrame, label: str | None, whole: bool) -> bool:
        if label is not None and self.tables.took(label):
            return False
        change = self.tables.begin()
        (change.replace if whole else change.add)("rows", rows, self.partition_by)
        change.publish(label)
        return True


def bucket(id_col: str) -> Column:
    """The folder of a row with this id."""
    return F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int")


def in_buckets_of(stored: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """The stored rows that may share an id with rows: only their buckets are read."""
    own = [row[0] for row in rows.select(bucket(id_col)).distinct().collect()]
    return stored.where(F.col("bucket").isin(own))


def unlike(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that equal none of the stored ones, NULLs being equal."""
    same = reduce(Column.__and__, [rows[c].eqNullSafe(stored[c]) for c in rows.columns])
    return rows.join(stored, same, "left_anti")
