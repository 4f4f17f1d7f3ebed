"""Room reports over the student housing tables.

Students are de-duplicated once, aggregated per room id, and only then joined
to ``rooms``; a room's name is attached after the aggregate so the join sees
one row per room.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentlens.functions.dates import age_in_years, parse_birthday
from rentlens.operators.common import top_k


def _birth(students: DataFrame):
    """Birthday as a timestamp whether it arrives as text or typed."""
    if isinstance(students.schema["birthday"].dataType, StringType):
        return parse_birthday("birthday")
    return F.col("birthday").cast("timestamp_ntz")


def room_occupancy(students: DataFrame, rooms: DataFrame) -> DataFrame:
    """Named students per room name; rooms sharing a name merge.

    Columns: room, amount. Rooms without joined students are absent.
    """
    per_room = (students.dropDuplicates()
                .where(F.col("room").isNotNull())
                .groupBy("room").agg(F.count("name").alias("amount")))
    return (per_room.join(rooms.select(F.col("id").alias("room"), F.col("name")), "room")
            .groupBy(F.col("name").alias("room"))
            .agg(F.sum("amount").cast("bigint").alias("amount")))


def _room_ages(students: DataFrame, as_of) -> DataFrame:
    return (students.dropDuplicates()
            .where(F.col("room").isNotNull())
            .select("room", age_in_years(_birth(students), as_of).alias("age")))


def _with_room_name(per_room: DataFrame, rooms: DataFrame) -> DataFrame:
    return per_room.join(rooms.select("id", F.col("name").alias("room")),
                         per_room["room_id"] == F.col("id")).drop("room_id")


def youngest_rooms(students: DataFrame, rooms: DataFrame,
                   as_of: dt.date | str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the lowest average student age (NULL averages
    last, ties by id). Columns: id, room."""
    as_of = as_of or dt.date.today()
    per_room = (_room_ages(students, as_of).groupBy(F.col("room").alias("room_id"))
                .agg(F.avg("age").alias("avg_age")))
    ranked = _with_room_name(per_room, rooms)
    return top_k(ranked, k, F.col("avg_age").asc_nulls_last(), F.col("id").asc()).select("id", "room")


def widest_age_gap_rooms(students: DataFrame, rooms: DataFrame,
                         as_of: dt.date | str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the largest oldest-minus-youngest age (NULL gaps
    first, ties by id). Columns: id, room."""
    as_of = as_of or dt.date.today()
    per_room = (_room_ages(students, as_of).groupBy(F.col("room").alias("room_id"))
                .agg((F.max("age") - F.min("age")).alias("gap")))
    ranked = _with_room_name(per_room, rooms)
    return top_k(ranked, k, F.col("gap").desc_nulls_first(), F.col("id").asc()).select("id", "room")


def mixed_sex_rooms(students: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms whose students show exactly two distinct non-NULL sex values,
    compared as stored. Columns: id, room."""
    per_room = (students.where(F.col("room").isNotNull())
                .groupBy(F.col("room").alias("room_id"))
                .agg(F.countDistinct("sex").alias("sexes"))
                .where(F.col("sexes") == 2).select("room_id"))
    return _with_room_name(per_room, rooms).select("id", "room")


# DuckDB statements that state the same results over tables registered as
# views under their own names; the tests compare the operators with them.
_VALID_BIRTH_SQL = """
  case when regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]{1,6})?)?)?')
        and try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d') is not null
       then year(try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')) end"""

ROOM_OCCUPANCY_SQL = """
with s as (select distinct * from students)
select r.name as room, count(s.name) as amount
from s join rooms r on s.room = r.id
group by r.name
"""

YOUNGEST_ROOMS_SQL = f"""
with s as (select distinct * from students),
a as (select room, 2024 - {_VALID_BIRTH_SQL} as age from s)
select r.id, r.name as room
from a join rooms r on a.room = r.id
group by r.id, r.name
order by avg(a.age) asc nulls last, r.id asc
limit 5
"""

WIDEST_AGE_GAP_ROOMS_SQL = f"""
with s as (select distinct * from students),
a as (select room, 2024 - {_VALID_BIRTH_SQL} as age from s)
select r.id, r.name as room
from a join rooms r on a.room = r.id
group by r.id, r.name
order by max(a.age) - min(a.age) desc nulls first, r.id asc
limit 5
"""

MIXED_SEX_ROOMS_SQL = """
select r.id, r.name as room
from students s join rooms r on s.room = r.id
group by r.id, r.name
having count(distinct s.sex) = 2
"""
