"""Reading raw JSON records and writing reports as JSON or XML.

Records are read with a declared all-string schema and typed afterwards
with ``try_cast``, so one bad value marks its own field instead of making
the whole file unreadable. Malformed JSON fails the read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentlens.functions.dates import parse_birthday

STUDENT_FIELDS = ("id", "birthday", "name", "room", "sex")
ROOM_FIELDS = ("id", "name")


def string_schema(fields: Iterable[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


def read_json_records(spark: SparkSession, schema: StructType,
                      documents: str | Sequence[str] | None = None,
                      lines: str | Sequence[str] | None = None) -> DataFrame:
    """Read JSON records with a declared schema.

    ``documents`` are files each holding one JSON array of records or one
    record; ``lines`` are JSON Lines files, which Spark can split. Absent keys
    read as NULL; a file that is not JSON fails the job.
    """
    frames = []
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if documents:
        frames.append(reader.option("multiLine", True).json(documents))
    if lines:
        frames.append(spark.read.schema(schema).option("mode", "FAILFAST").json(lines))
    if not frames:
        raise ValueError("no input given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path."""
    cols, stack = [], [((), df.schema)]
    while stack:
        prefix, struct = stack.pop(0)
        for field in struct.fields:
            path = prefix + (field.name,)
            if isinstance(field.dataType, StructType):
                stack.append((path, field.dataType))
            else:
                cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)))
    return df.select(*cols)


def _failed(raw: str, typed) -> F.Column:
    return F.col(raw).isNotNull() & (F.col(raw) != "") & typed.isNull()


def normalize_student_records(raw: DataFrame) -> DataFrame:
    """Type raw student records and flag values that fail to convert.

    id and room become bigint; birthday becomes a timestamp when its trimmed
    text is a real date (``YYYY-MM-DD``, optionally ``T`` and a time);
    name and sex stay as sent. ``bad`` lists the fields whose non-empty text
    failed to convert. Columns: id, birthday, name, room, sex, bad.
    """
    flat = flatten(raw)
    for f in STUDENT_FIELDS:
        if f not in flat.columns:
            flat = flat.withColumn(f, F.lit(None).cast("string"))
    id_ = F.col("id").try_cast("bigint")
    room = F.col("room").try_cast("bigint")
    birthday = parse_birthday("birthday")
    bad = F.array_compact(F.array(F.when(_failed("id", id_), F.lit("id")),
                                  F.when(_failed("birthday", birthday), F.lit("birthday")),
                                  F.when(_failed("room", room), F.lit("room"))))
    return flat.select(id_.alias("id"), birthday.alias("birthday"), F.col("name"),
                       room.alias("room"), F.col("sex"), bad.cast("array<string>").alias("bad"))


def normalize_room_records(raw: DataFrame) -> DataFrame:
    """Type raw room records: id to bigint, name unchanged; ``bad`` marks a
    non-NULL id that fails to convert. Columns: id, name, bad."""
    flat = flatten(raw)
    for f in ROOM_FIELDS:
        if f not in flat.columns:
            flat = flat.withColumn(f, F.lit(None).cast("string"))
    id_ = F.col("id").try_cast("bigint")
    return flat.select(id_.alias("id"), F.col("name"),
                       (F.col("id").isNotNull() & id_.isNull()).alias("bad"))


def with_typed_ids(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records with ``columns`` as bigint, and ``unreadable``: each non-empty
    value of them that is no whole number, as ``<column>: <value>``."""
    failed = [F.when(_failed(c, F.col(c).try_cast("bigint")), F.concat(F.lit(f"{c}: "), F.col(c))) for c in columns]
    return raw.withColumn("unreadable", F.array_compact(F.array(*failed))).withColumns(
        {c: F.col(c).try_cast("bigint") for c in columns})


JSON_LAYOUTS = ("lines", "array")


def _array_lines(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of one JSON array, from rows already rendered as JSON."""
    start = "["
    for batch in batches:
        if len(batch):
            lines = ("," + batch["j"]).tolist()
            lines[0] = start + lines[0][1:] if start else lines[0]
            start = ""
            yield pd.DataFrame({"value": lines})
    yield pd.DataFrame({"value": [start + "]"]})


def write_json_report(df: DataFrame, path: str, field_names: Sequence[str] | None = None,
                      layout: str = "lines") -> None:
    """Write report rows as JSON records with NULL fields kept.

    ``field_names`` rename the columns by position. ``lines`` writes JSON
    Lines; ``array`` writes each partition as one JSON array of objects, a line per object.
    Any other layout raises ``ValueError``.
    """
    if layout not in JSON_LAYOUTS:
        raise ValueError(f"unknown report layout: {layout}")
    if field_names is not None:
        df = df.toDF(*field_names)
    if layout == "lines":
        df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
        return
    rendered = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    rendered.mapInPandas(_array_lines, "value string").write.mode("errorifexists").text(path)


def read_json_report(spark: SparkSession, path: str, schema: StructType | str,
                     layout: str = "lines") -> DataFrame:
    if layout not in JSON_LAYOUTS:
        raise ValueError(f"unknown report layout: {layout}")
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if layout == "array":
        reader = reader.option("multiLine", True)
    return reader.json(path)


def write_xml_report(df: DataFrame, path: str, field_names: Sequence[str] | None = None,
                     root_tag: str = "rows", row_tag: str = "row") -> None:
    """Write report rows as XML: one ``row_tag`` element per row and one
    child element per field, under ``root_tag``."""
    if field_names is not None:
        df = df.toDF(*field_names)
    (df.write.mode("errorifexists").format("xml")
     .option("rootTag", root_tag).option("rowTag", row_tag).save(path))


def read_xml_report(spark: SparkSession, path: str, schema: StructType | str,
                    row_tag: str = "row") -> DataFrame:
    return (spark.read.format("xml").schema(schema).option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", False).option("mode", "FAILFAST").load(path))
