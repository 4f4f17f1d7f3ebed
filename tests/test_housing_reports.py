import datetime as dt


from rentlens.operators import housing
from rentlens.sources.tables import load_tables
from tests.oracle import assert_same


def test_room_occupancy_matches_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    assert_same(housing.room_occupancy(t["students"], t["rooms"]), sf_mid,
                housing.ROOM_OCCUPANCY_SQL)


def test_youngest_rooms_matches_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    df = housing.youngest_rooms(t["students"], t["rooms"], as_of=dt.date(2024, 6, 1))
    assert_same(df, sf_mid, housing.YOUNGEST_ROOMS_SQL, ordered=True)


def test_widest_age_gap_matches_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    df = housing.widest_age_gap_rooms(t["students"], t["rooms"], as_of=dt.date(2024, 6, 1))
    assert_same(df, sf_mid, housing.WIDEST_AGE_GAP_ROOMS_SQL, ordered=True)


def test_mixed_sex_rooms_matches_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    assert_same(housing.mixed_sex_rooms(t["students"], t["rooms"]), sf_mid,
                housing.MIXED_SEX_ROOMS_SQL)


def _students(spark, rows):
    return spark.createDataFrame(rows, "id bigint, birthday string, name string, room bigint, sex string")


def _rooms(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string")


def test_occupancy_merges_names_and_skips_null_names(spark):
    students = _students(spark, [(1, None, "a", 1, "M"), (2, None, "b", 2, "F"),
                                 (3, None, None, 2, "F"), (3, None, None, 2, "F"),
                                 (4, None, "", 3, "M"), (5, None, "x", 99, "M")])
    rooms = _rooms(spark, [(1, "A"), (2, "A"), (3, None), (4, "Empty")])
    got = {tuple(r) for r in housing.room_occupancy(students, rooms).collect()}
    assert got == {("A", 2), (None, 1)}


def test_youngest_tie_breaks_on_id_and_null_average_last(spark):
    students = _students(spark, [(1, "2000-01-01", "a", 2, "M"), (2, "2000-12-31T10:00:00", "b", 1, "F"),
                                 (3, "31/02/2001", "c", 3, "M"), (4, "2001-02-30", "d", 3, "M")])
    rooms = _rooms(spark, [(1, "R1"), (2, "R2"), (3, "R3")])
    got = [tuple(r) for r in housing.youngest_rooms(students, rooms, dt.date(2024, 1, 1), k=3).collect()]
    assert got == [(1, "R1"), (2, "R2"), (3, "R3")]


def test_widest_gap_puts_rooms_without_ages_first(spark):
    students = _students(spark, [(1, "1990-05-05", "a", 1, "M"), (2, "2000-01-01", "b", 1, "F"),
                                 (3, None, "c", 2, "M"), (4, "", "d", 2, "M")])
    rooms = _rooms(spark, [(1, "R1"), (2, "R2")])
    got = [r.id for r in housing.widest_age_gap_rooms(students, rooms, dt.date(2024, 1, 1)).collect()]
    assert got == [2, 1]


def test_mixed_sex_needs_exactly_two_values(spark):
    students = _students(spark, [(1, None, "a", 1, "M"), (2, None, "b", 1, "F"),
                                 (3, None, "c", 2, "M"), (4, None, "d", 2, None),
                                 (5, None, "e", 3, "M"), (6, None, "f", 3, "F"), (7, None, "g", 3, "X"),
                                 (8, None, "h", 4, "M"), (9, None, "i", 4, "m")])
    rooms = _rooms(spark, [(1, "R1"), (2, "R2"), (3, "R3"), (4, "R4")])
    got = sorted(r.id for r in housing.mixed_sex_rooms(students, rooms).collect())
    assert got == [1, 4]
