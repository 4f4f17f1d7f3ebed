import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlens.plans import loads
from rentlens.sources.tables import load_tables


def test_housing_load_splits_admitted_and_quarantine(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    decisions = loads.load_housing(spark, t["students"], t["rooms"], scratch)
    n_students = t["students"].distinct().count()
    assert decisions.where(F.col("tbl") == "students").count() == n_students
    admitted = loads.admitted_rows(spark, scratch, "students")
    rejected = loads.quarantined_rows(spark, scratch, "students")
    assert admitted.count() + rejected.count() == n_students
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert set(admitted.columns) == set(t["students"].columns)
    rooms = {r.id for r in loads.admitted_rows(spark, scratch, "rooms").collect()}
    assert all(r.room is None or r.room in rooms for r in admitted.collect())


def test_rejected_rows_fail_without_quarantine(spark, scratch):
    rooms = spark.createDataFrame([(1, "Room #1"), (1, "Room #one")], "id bigint, name string")
    students = spark.createDataFrame([], "id bigint, birthday string, name string, room bigint, sex string")
    with pytest.raises(loads.RejectedRows):
        loads.load_housing(spark, students, rooms, scratch, quarantine=False)


def test_catalog_load_counts_add_up(spark, sf_small, scratch):
    from rentlens.schemas import LOAD_ORDER
    from rentlens.sources.tables import table_path
    sources = {n: table_path(sf_small, n) for n in LOAD_ORDER}
    counts = {r.tbl: r for r in loads.load_rental_catalog(spark, sources, scratch).collect()}
    t = load_tables(spark, sf_small)
    for name in LOAD_ORDER:
        row = counts[name]
        assert row.rows_read == t[name].count()
        assert row.rows_written + row.rows_rejected == t[name].dropDuplicates().count()
    months = loads.admitted_rows(spark, scratch, "payment").select("month").distinct().count()
    assert months >= 7
    again = {r.tbl: tuple(r) for r in loads.load_rental_catalog(spark, sources, scratch).collect()}
    assert again == {k: tuple(v) for k, v in counts.items()}


def test_catalog_load_counts_match_sql(spark, sf_mid, scratch):
    from rentlens.schemas import LOAD_ORDER
    from rentlens.sources.tables import table_path
    from tests.oracle import assert_same
    sources = {n: table_path(sf_mid, n) for n in LOAD_ORDER}
    assert_same(loads.load_rental_catalog(spark, sources, scratch), sf_mid, loads.RENTAL_CATALOG_LOAD_SQL)


def test_catalog_load_leaves_rows_in_place_for_the_checks(spark, scratch, monkeypatch):
    from rentlens.schemas import LOAD_ORDER, schema_of
    start = dt.datetime(2022, 1, 5)
    # Made-up rows: a rental sent twice, one that shares its id with another, and one of an unknown copy; no other
    # table has rows, so the remaining rentals name nothing.
    rental = lambda key, copy=None, back=None: (key, start, copy, None, back, None, start)
    rows = {"rental": [rental(1), rental(1), rental(2), rental(2, back=start), rental(3, copy=77), rental(None)]}
    sources = {name: f"{scratch}/in/{name}" for name in LOAD_ORDER}
    for name, path in sources.items():
        spark.createDataFrame(rows.get(name, []), schema_of(name)).write.parquet(path)
    plans, store = {}, loads.Load.store

    def seen(load, checked, *args):
        plans[checked.table] = checked.rows._jdf.queryExecution().toString()
        return store(load, checked, *args)

    monkeypatch.setattr(loads.Load, "store", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = {row.tbl: tuple(row)[1:] for row in loads.load_rental_catalog(spark, sources, f"{scratch}/out").collect()}
        reasons = {(r.rental_id, *r.reasons) for r in loads.quarantined_rows(spark, f"{scratch}/out", "rental").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(plans) == sorted(LOAD_ORDER) and not any("hashpartitioning" in plan for plan in plans.values())
    assert counts == {name: (6, 1, 4) if name == "rental" else (0, 0, 0) for name in LOAD_ORDER}
    assert reasons == {(2, "duplicate rental_id"), (3, "unknown inventory_id"), (None, "null rental_id")}
