"""Rows of several tables go together, and nothing that stays loses what it refers to."""

import datetime as dt

from rentlens.plans.retention import RETENTION_PURGE_SQL, purge_outdated
from rentlens.schemas import REFERENCES
from rentlens.sources.stored import StoredTables
from rentlens.sources.tables import load_tables
from tests.oracle import assert_same

CUTOFF = dt.datetime(2022, 5, 1)
TABLES = ("film", "film_actor", "film_category", "inventory", "rental", "payment", "patron")


def test_purge_matches_sql_and_leaves_references_whole(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    report = purge_outdated(spark, t, 1960, CUTOFF, f"{scratch}/first")
    assert_same(report, sf_small, RETENTION_PURGE_SQL)
    left = {name: StoredTables(spark, f"{scratch}/first").read(name) for name in TABLES}
    gone = {row.tbl: row["count"] for row in report.where("deleted").groupBy("tbl").count().collect()}
    assert gone["rental"] > 0 and left["inventory"].count() == t["inventory"].count() - gone["inventory"]
    for link in REFERENCES:
        if link.table in left and link.parent in left:
            lost = t[link.parent].join(left[link.parent], link.parent_column, "left_anti").withColumnRenamed(
                link.parent_column, link.column)
            assert left[link.table].join(lost, link.column, "left_semi").isEmpty(), link
    again = purge_outdated(spark, left, 1960, CUTOFF, f"{scratch}/second")
    assert again.where("deleted").isEmpty() and again.count() == report.where("NOT deleted").count()


def test_one_late_payment_keeps_what_it_needs(spark, scratch):
    early, late = dt.datetime(2022, 1, 1), dt.datetime(2022, 6, 1)
    # Made-up rows: two old films; a payment of film 1's only rental came late.
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    t = {"film": table([(1, 1950), (2, 1950), (3, None)], "film_id bigint, release_year int"),
         "film_actor": table([(7, 1), (7, 2)], "actor_id bigint, film_id bigint"),
         "film_category": table([(2, 5)], "film_id bigint, category_id bigint"),
         "inventory": table([(10, 1), (20, 2)], "inventory_id bigint, film_id bigint"),
         "rental": table([(100, 10, 5, early), (200, 20, 6, early), (200, 20, 6, early)],
                         "rental_id bigint, inventory_id bigint, customer_id bigint, return_date timestamp_ntz"),
         "payment": table([(1, 5, 100, early), (2, 8, 100, late), (3, 6, 200, early)],
                          "payment_id bigint, customer_id bigint, rental_id bigint, payment_date timestamp_ntz"),
         "patron": table([(5, False), (6, False), (8, False), (9, True)], "customer_id bigint, activebool boolean")}
    found = {(r.tbl, r.id): list(r.blocked_by) for r in purge_outdated(spark, t, 1960, CUTOFF, scratch).collect()}
    assert found == {("film", 1): ["inventory"], ("film", 2): [], ("inventory", 10): ["rental"], ("inventory", 20): [],
                     ("rental", 100): ["payment"], ("rental", 200): [], ("patron", 5): ["payment", "rental"],
                     ("patron", 6): [], ("patron", 8): ["payment"]}
    assert [r.film_id for r in StoredTables(spark, scratch).read("film_actor").collect()] == [1]
