"""Run a function over the texts of a table, batch by batch, inside Spark tasks."""

from __future__ import annotations

import gc
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows whose results a task holds at a time.
ROWS_AT_ONCE = 500

_shared_with: set[str] = set()
_caches: list[Callable[[], None]] = []


def register_cache(empty: Callable[[], None]) -> None:
    """Name what empties a cache that this worker process begins to keep from task to task."""
    _caches.append(empty)


def empty_caches() -> None:
    """Free what earlier operators keep in this worker process, for one that needs the memory and not their results."""
    if _caches:
        while _caches:
            _caches.pop()()
        gc.collect()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application; they may have no copy of it."""
    context, package = spark.sparkContext, Path(__file__).parent.parent
    if context.applicationId in _shared_with or not package.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="rentlens-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shared_with.add(context.applicationId)


def map_texts(docs: DataFrame, function: Callable[[Iterable[str]], Iterator[tuple]], schema: str,
              id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One output row per row of docs: its id, the columns in keep, and what function yields.

    function gets the texts (or binary values, or lists as arrays) of a batch in order, NULL as an empty one, and
    yields one tuple per text with the columns that schema declares. Only the named columns
    are read.
    """
    share_package(docs.sparkSession)
    named = [id_col, *keep]
    text_type = docs.schema[text_col].dataType
    lists = isinstance(text_type, T.ArrayType)
    empty = (F.array() if lists else F.lit("")).cast(text_type)
    source = docs.select(*named, F.coalesce(F.col(text_col), empty).alias("__text"))
    added = T.StructType.fromDDL(schema)
    result = T.StructType([source.schema[c] for c in named] + added.fields)
    arrow = to_arrow_schema(result)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches
                      for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            texts = batch.column(len(named))
            rows = list(function((value.values.to_numpy(zero_copy_only=False) for value in texts) if lists
                                 else (value.as_py() for value in texts)))
            columns = list(zip(*rows)) if rows else [()] * len(added)
            made = [pa.array(column, arrow.field(len(named) + i).type) for i, column in enumerate(columns)]
            kept = [batch.column(i).cast(arrow.field(i).type) for i in range(len(named))]
            yield pa.RecordBatch.from_arrays(kept + made, schema=arrow)

    return source.mapInArrow(run, result)


def map_rows(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Run function over the rows of each partition in order; it gets and yields tuples, batch by batch."""
    share_package(rows.sparkSession)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while portion := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*portion), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)
