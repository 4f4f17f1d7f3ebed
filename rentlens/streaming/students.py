"""Ingesting student record files as they arrive.

New JSON files are read once each (the file source remembers them in its
checkpoint), and every batch adds its records to the stored set of records
seen so far. Once the waiting files are drained, all records seen are checked
together, so a later conflicting version of an id also withdraws an earlier
admission, and the students table and the quarantine are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import validation
from rentlens.sources import records
from rentlens.sources.stored import StoredTable
from rentlens.streaming.common import batch_key, consume, file_stream, run_to_end

SEEN_SCHEMA = "id bigint, birthday string, name string, room bigint, sex string, unreadable array<string>"
STUDENT_SCHEMA = "id bigint, birthday timestamp_ntz, name string, room bigint, sex string"


def start_student_ingest(spark: SparkSession, source_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None):
    """Add the records of new files to those seen so far."""
    seen = StoredTable(spark, f"{work_dir}/seen", schema=SEEN_SCHEMA)
    stream = file_stream(spark, source_dir, records.string_schema(records.STUDENT_FIELDS),
                         fmt="json", max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = records.with_typed_ids(batch, ["id", "room"]).dropDuplicates()
        if not seen.append(typed, batch_key(batch, batch_id)):
            consume(batch)

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(availableNow=True).start())


def publish_students(spark: SparkSession, rooms: DataFrame, work_dir: str) -> DataFrame:
    """Check all records seen and replace the students table and the quarantine.

    Returns the students table. The quarantine holds each rejected record once, with reasons."""
    stored_rooms = StoredTable(spark, f"{work_dir}/rooms")
    stored_rooms.replace(validation.check_housing_rooms(rooms).admitted)
    seen = StoredTable(spark, f"{work_dir}/seen", schema=SEEN_SCHEMA).read()
    checked = validation.check_housing_students(seen, stored_rooms.read(), "unreadable")
    students = StoredTable(spark, f"{work_dir}/students", schema=STUDENT_SCHEMA)
    StoredTable(spark, f"{work_dir}/quarantine").replace(checked.rejected)
    students.replace(checked.admitted.withColumn("birthday", records.parse_birthday("birthday")))
    return students.read()


def student_stream_ingest(spark: SparkSession, source_dir: str, rooms: DataFrame, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the student file stream; return the stored students table."""
    run_to_end(start_student_ingest(spark, source_dir, work_dir, max_files_per_trigger))
    return publish_students(spark, rooms, work_dir)
