
import pytest

from rentlens.operators import validation as v
from rentlens.sources.tables import HOUSING_TABLES, RENTAL_TABLES, load_tables
from tests.oracle import assert_same, duck

CASES = [
    (v.duplicate_key_report, v.DUPLICATE_KEY_REPORT_SQL),
    (v.orphan_reference_report, v.ORPHAN_REFERENCE_REPORT_SQL),
    (v.column_rule_violations, v.COLUMN_RULE_VIOLATIONS_SQL),
    (lambda t: v.repeated_row_report(t, HOUSING_TABLES + RENTAL_TABLES), v.REPEATED_ROW_REPORT_SQL),
    (v.conflicting_key_versions, v.CONFLICTING_KEY_VERSIONS_SQL),
]


@pytest.mark.parametrize("op,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_quality_reports_match_sql(spark, sf_mid, op, sql):
    assert_same(op(load_tables(spark, sf_mid)), sf_mid, sql)


def _accepted(df):
    return sorted(tuple(r) for r in df.select("tbl", "id", "accepted").collect())


def test_housing_decisions_match_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    rooms = v.check_housing_rooms(t["rooms"])
    students = v.check_housing_students(t["students"], rooms.admitted)
    got = _accepted(rooms.decisions.unionByName(students.decisions))
    _, expected = duck(sf_mid, v.HOUSING_VALIDATED_LOAD_SQL)
    assert got == sorted(expected)


def test_rental_decisions_match_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    rentals = v.check_rentals(t["rental"], t)
    payments = v.check_payments(t["payment"], {**t, "rental": rentals.admitted})
    got = _accepted(rentals.decisions.unionByName(payments.decisions))
    _, expected = duck(sf_mid, v.RENTAL_VALIDATED_LOAD_SQL)
    assert got == sorted(expected)


def test_reference_check_ignores_null_and_finds_unknown(spark):
    students = spark.createDataFrame(
        [(1, "2000-01-01", "a", None, "M"), (2, "2000-01-01", "b", 7, "M"), (3, "", "c", 1, "MF"),
         (4, "2001-02-30", "d", 1, "F"), (4, "2001-02-28", "d", 1, "F"), (5, "2001-02-28", "e", 1, "F"),
         (5, "2001-02-28", "e", 1, "F")],
        "id bigint, birthday string, name string, room bigint, sex string")
    rooms = spark.createDataFrame([(1, "Room #1"), (2, "Room #2 is long")], "id bigint, name string")
    r = v.check_housing_rooms(rooms)
    s = v.check_housing_students(students, r.admitted)
    got = {(row.tbl, row.id, row.accepted, tuple(row.reasons))
           for row in r.decisions.unionByName(s.decisions).collect()}
    assert got == {
        ("rooms", 1, True, ()), ("rooms", 2, False, ("max_length name",)),
        ("students", 1, True, ()), ("students", 2, False, ("unknown room",)),
        ("students", 3, False, ("max_length sex",)),
        ("students", 4, False, ("duplicate id", "date_form birthday")),
        ("students", 4, False, ("duplicate id",)), ("students", 5, True, ()),
    }


def test_year_rule_bounds(spark):
    film = spark.createDataFrame([(1, 1900), (2, 1901), (3, 2155), (4, 2156), (5, None)],
                                 "film_id bigint, release_year int")
    rule = [r for r in v.COLUMN_RULES if r.kind == "year_range"]
    got = sorted(r.row_id for r in v.column_rule_violations({"film": film}, rule).collect())
    assert got == [1, 4]
