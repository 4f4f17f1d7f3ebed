import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rentlens.operators import maintenance, search
from rentlens.schemas import FILM_DEFAULTS

NOW = dt.datetime(2024, 3, 1, 9, 30)


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "R")], "film_id bigint, rating string")
    got = maintenance.apply_defaults(df, FILM_DEFAULTS, NOW).orderBy("film_id").collect()
    assert [r.rating for r in got] == [None, "R"]
    assert {(r.rental_duration, str(r.rental_rate), str(r.replacement_cost), r.last_update)
            for r in got} == {(3, "4.99", "19.99", NOW)}
    absent = maintenance.apply_defaults(df.drop("rating"), FILM_DEFAULTS, NOW)
    assert {r.rating for r in absent.collect()} == {"G"}


def test_assigned_keys_equal_a_global_numbering(spark):
    rows = [(i % 7, (i * 37) % 11, None if i % 5 == 0 else i) for i in range(200)]
    new = spark.createDataFrame(rows, "a int, b int, c int").dropDuplicates().repartition(5)
    order = [F.col("a"), F.col("b"), F.col("c").asc_nulls_first()]
    got = maintenance.assign_keys(new, "k", order, 1000)
    brute = new.withColumn("k", F.row_number().over(Window.orderBy(*order)) + 1000)
    got_by_key = {r.k: (r.a, r.b, r.c) for r in got.collect()}
    assert got_by_key == {r.k: (r.a, r.b, r.c) for r in brute.collect()}
    assert sorted(got_by_key) == list(range(1001, 1001 + new.count()))


def test_updates_stamp_every_match_and_reject_duplicates(spark):
    df = spark.createDataFrame([(1, "A@x", NOW - dt.timedelta(days=9)), (2, None, None), (3, "c", None)],
                               "customer_id bigint, email string, last_update timestamp_ntz")
    changes = spark.createDataFrame([(1, "a@x"), (2, None), (9, "z")], "customer_id bigint, email string")
    snap, unmatched = maintenance.apply_updates(df, changes, "customer_id", NOW)
    assert sorted(map(tuple, snap.collect())) == [(1, "a@x", NOW), (2, None, NOW), (3, "c", None)]
    assert [r.customer_id for r in unmatched.collect()] == [9]
    dup = changes.unionByName(changes.limit(1))
    with pytest.raises(ValueError):
        maintenance.apply_updates(df, dup, "customer_id", NOW)


def test_cascade_blocks_keys_named_by_payments(spark):
    patron = spark.createDataFrame([(1000, None), (2000, None)], "customer_id bigint, last_update timestamp_ntz")
    rental = spark.createDataFrame([(1, 1000, None), (2, 2000, None)],
                                   "rental_id bigint, customer_id bigint, last_update timestamp_ntz")
    payment = spark.createDataFrame([(5, 1000)], "payment_id bigint, customer_id bigint")
    key_map = patron.select(F.col("customer_id").alias("old_id"), (F.col("customer_id") + 1).alias("new_id"))
    nxt, children, blocked = maintenance.cascade_key_update(
        patron, "customer_id", key_map, [("rental", rental, "customer_id")], [(payment, "customer_id")], NOW)
    assert sorted(r.customer_id for r in nxt.collect()) == [1000, 2001]
    assert sorted((r.rental_id, r.customer_id, r.last_update) for r in children["rental"].collect()) == [
        (1, 1000, None), (2, 2001, NOW)]
    assert [r.old_id for r in blocked.collect()] == [1000]


def test_restricted_delete(spark):
    film = spark.createDataFrame([(1,), (2,), (3,)], "film_id bigint")
    inventory = spark.createDataFrame([(10, 2)], "inventory_id bigint, film_id bigint")
    requested = spark.createDataFrame([(1,), (2,), (4,)], "film_id bigint")
    report, remaining = maintenance.restricted_delete(film, "film_id", requested, [(inventory, "film_id")])
    assert sorted(map(tuple, report.collect())) == [(1, True), (2, False)]
    assert sorted(r.film_id for r in remaining.collect()) == [2, 3]


def test_text_vector_positions_skip_stop_words(spark):
    # Made-up film texts for the test.
    film = spark.createDataFrame([(1, "THE BOAT", "A boat and a Boat-house 2"), (2, None, None)],
                                 "film_id bigint, title string, description string")
    got = {r.film_id: [(e.lexeme, list(e.positions)) for e in r.fulltext]
           for r in search.text_search_vector(film, "film_id", ["title", "description"]).collect()}
    assert got == {1: [("2", [9]), ("boat", [2, 4, 7]), ("house", [8])], 2: []}


def test_text_search_all_any_and_no_stemming(spark):
    film = spark.createDataFrame([(1, "Boat", "river of boats"), (2, "Ship", None), (3, "x", "Boat river")],
                                 "film_id bigint, title string, description string")
    cols = ["title", "description"]
    all_ = {r.film_id: r.matched for r in search.text_search(film, "film_id", cols, ["BOAT", "river"]).collect()}
    any_ = {r.film_id: r.matched for r in
            search.text_search(film, "film_id", cols, ["boat", "ship"], mode="any").collect()}
    assert all_ == {1: 2, 3: 2}
    assert any_ == {1: 1, 2: 1, 3: 1}
    assert search.text_search(film, "film_id", cols, ["boa"]).count() == 0
