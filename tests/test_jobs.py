"""Whole jobs: loads that fail leave everything as it was, the command line, the report batch,
and the SQL catalog's edge cases. All records here are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rentlens.__main__ import main
from rentlens.operators import billing, maintenance, search
from rentlens.plans import batch, catalog, loads, storage
from rentlens.sources import records
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables

NOW = dt.datetime(2024, 3, 1, 9, 30)


def test_a_refused_load_leaves_every_table_as_it_was(spark, scratch):
    rooms = spark.createDataFrame([(1, "Room #1")], "id bigint, name string")
    schema = "id bigint, birthday string, name string, room bigint, sex string"
    good = spark.createDataFrame([(1, None, "a", 1, "F")], schema)
    loads.load_housing(spark, good, rooms, scratch, quarantine=False)
    more_rooms = spark.createDataFrame([(1, "Room #1"), (2, "Room #2")], "id bigint, name string")
    bad = spark.createDataFrame([(1, None, "a", 9, "F")], schema)
    with pytest.raises(loads.RejectedRows):
        loads.load_housing(spark, bad, more_rooms, scratch, quarantine=False)
    assert loads.admitted_rows(spark, scratch, "rooms").count() == 1
    assert loads.admitted_rows(spark, scratch, "students").count() == 1


def test_key_checks_use_no_window_and_spread_null_ids(spark):
    from rentlens.operators import validation
    rows = spark.range(4000).select(F.lit(None).cast("bigint").alias("id"), F.col("id").cast("string").alias("name"))
    rows = rows.union(spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "id bigint, name string"))
    checked = validation.check_housing_rooms(rows)
    assert "Window" not in checked.rows._jdf.queryExecution().executedPlan().toString()
    reasons = {(r.id, r.name): r.reasons for r in checked.rows.where("id IS NOT NULL OR name = '5'").collect()}
    assert reasons == {(7, "a"): ["duplicate id"], (7, "b"): ["duplicate id"], (8, "c"): [], (None, "5"): ["null id"]}


def test_a_room_that_is_no_number_is_quarantined(spark, scratch):
    with open(f"{scratch}/students.json", "w") as file:
        json.dump([{"id": "1", "name": "a", "room": "seven", "sex": "F"}, {"id": "2", "name": "b", "room": 1}], file)
    with open(f"{scratch}/rooms.json", "w") as file:
        json.dump([{"id": 1, "name": "Room #1"}], file)
    loads.run_housing_pipeline(spark, f"{scratch}/students.json", f"{scratch}/rooms.json", f"{scratch}/out")
    assert [r.id for r in loads.admitted_rows(spark, f"{scratch}/out", "students").collect()] == [2]
    rejected = loads.quarantined_rows(spark, f"{scratch}/out", "students").collect()
    assert [(r.id, r.reasons) for r in rejected] == [(1, ["unreadable room: seven"])]


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_housing_job_from_the_command_line(spark, scratch, fmt):
    for name, rows in {"students": [{"id": 1, "birthday": "2001-02-03", "name": "a", "room": 1, "sex": "F"}],
                       "rooms": [{"id": 1, "name": "Room #1"}]}.items():
        with open(f"{scratch}/{name}.json", "w") as file:
            json.dump(rows, file)
    inputs = ["housing", f"{scratch}/students.json", f"{scratch}/rooms.json", "--out", f"{scratch}/out"]
    assert main([*inputs, "--format", fmt, "--as-of", "2024-01-01"]) == 0
    assert sorted(os.listdir(f"{scratch}/out/reports")) == ["changes", "mixed_sex", "occupancy", "widest_gap", "youngest"]
    with pytest.raises(SystemExit):
        main([*inputs, "--format", "csv"])


def test_report_batch_stores_what_each_report_returns(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    counts = {r.report: r.rows for r in batch.run_report_batch(spark, t, scratch).collect()}
    assert set(counts) == set(batch.RENTAL_REPORTS)
    for name, build in batch.RENTAL_REPORTS.items():
        expected = sorted(map(str, build(t).collect()))
        stored = sorted(map(str, StoredTables(spark, scratch).read(name).collect()))
        assert stored == expected and counts[name] == len(expected)


def test_refresh_with_a_repeated_category_changes_nothing(spark, sf_small, scratch, monkeypatch):
    t = load_tables(spark, sf_small)
    before = storage.refresh_sales_by_category(spark, t, scratch).collect()
    doubled = lambda tables: spark.createDataFrame([("A", None), ("A", None)], storage.SALES_SCHEMA)
    monkeypatch.setattr(storage.revenue, "sales_by_film_category", doubled)
    with pytest.raises(ValueError):
        storage.refresh_sales_by_category(spark, t, scratch)
    assert "rental_by_category" in catalog.register_catalog(spark, sf_small, stored_sales=scratch)
    assert sorted(spark.table("rental_by_category").collect()) == sorted(before)


def test_sql_balance_counts_whole_late_days(spark, sf_small):
    t = dict(load_tables(spark, sf_small))
    catalog.register_catalog(spark, sf_small)
    film = t["film"].where("rental_duration = 3").limit(1)
    start = dt.datetime(2022, 1, 1)
    # Returned 20 ms before the first late day is full, and exactly when it is.
    ends = [start + dt.timedelta(days=4, milliseconds=-20), start + dt.timedelta(days=4)]
    rows = [(i, start, 1, i, end, 1, start) for i, end in enumerate(ends, 1)]
    t["rental"] = spark.createDataFrame(rows, t["rental"].schema)
    t["inventory"] = film.select(F.lit(1).cast("bigint").alias("inventory_id"), "film_id",
                                 F.lit(1).cast("bigint").alias("store_id"), "last_update")
    t["payment"] = t["payment"].limit(0)
    for name in ("rental", "inventory", "payment"):
        t[name].createOrReplaceTempView(name)
    when = dt.datetime(2022, 5, 15, 12)
    direct = {r.customer_id: r.balance for r in billing.customer_balance(t, when).collect()}
    catalog_sql = next(f for f in catalog.FUNCTIONS if "FUNCTION customer_balance" in f)
    spark.sql(catalog_sql)
    by_sql = {r.customer_id: r.balance for r in
              spark.sql("SELECT * FROM customer_balance(NULL, timestamp_ntz'2022-05-15 12:00:00')").collect()}
    assert by_sql == direct and direct[2] - direct[1] == 1


def test_json_array_reports_are_valid_for_any_number_of_rows(spark, scratch):
    for n in (0, 1, 25000):
        rows = spark.range(n).select("id", F.lit(None).cast("string").alias("room")).coalesce(1)
        records.write_json_report(rows, f"{scratch}/{n}", layout="array")
        files = [f for f in os.listdir(f"{scratch}/{n}") if f.endswith(".txt")]
        found = [row for f in files for row in json.load(open(f"{scratch}/{n}/{f}"))]
        assert len(found) == n and all(row["room"] is None for row in found)
        assert records.read_json_report(spark, f"{scratch}/{n}", "id bigint, room string", "array").count() == n


def test_key_maps_that_merge_rows_are_refused(spark):
    parent = spark.createDataFrame([(1, None), (2, None), (3, None)], "id bigint, last_update timestamp_ntz")

    def renumber(*pairs):
        key_map = spark.createDataFrame(pairs, "old_id bigint, new_id bigint")
        return sorted(r.id for r in maintenance.cascade_key_update(parent, "id", key_map, [], [], NOW)[0].collect())

    assert renumber((1, 2), (2, 1)) == [1, 2, 3] and renumber((1, 3), (3, 9)) == [2, 3, 9]
    for pairs in (((1, 9), (2, 9)), ((1, 3),)):
        with pytest.raises(ValueError):
            renumber(*pairs)


def test_search_splits_before_it_lowers_and_needs_no_shuffle(spark):
    film = spark.createDataFrame([(1, "İSTANBUL", None), (2, "running boats", "run")],
                                 "film_id bigint, title string, description string")
    cols = ["title", "description"]
    find = lambda *terms: [r.film_id for r in search.text_search(film, "film_id", cols, terms).collect()]
    assert find("İSTANBUL") == [1] and find("stanbul") == [] and find() == []
    assert "Exchange" not in search.text_search(film, "film_id", cols, ["a"])._jdf.queryExecution().executedPlan().toString()
    lexemes = spark.createDataFrame([("running", "run"), ("boats", "boat")], "word string, lexeme string")
    vectors = search.text_search_vector(film, "film_id", cols, lexemes=lexemes)
    stored = {r.film_id: [(e.lexeme, e.positions) for e in r.fulltext] for r in vectors.collect()}
    assert stored[2] == [("boat", [2]), ("run", [1, 3])]
    assert [r.film_id for r in search.search_vectors(vectors, "film_id", ["Boat", "run"]).collect()] == [2]
