"""Reports stay exact when one customer holds a third of all rentals and
rows arrive in many copies."""

import os

import pytest
from pyspark.sql import functions as F

from rentlens.operators import billing, reports, revenue, stock, validation
from rentlens.sources.tables import RENTAL_TABLES, HOUSING_TABLES, load_tables
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    t = load_tables(spark, sf_small)
    rental = t["rental"]
    n = rental.count()
    hot = rental.limit(1).first().customer_id
    # Every other rental is moved to one customer, so it holds well over a
    # third of them; its rows also arrive ten times each.
    moved = rental.withColumn("customer_id", F.when(F.col("rental_id") % 2 == 0, F.lit(hot))
                              .otherwise(F.col("customer_id")))
    copies = (moved.where(F.col("customer_id") == hot)
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("_copy"))
    skewed_rental = moved.unionByName(copies.select(*moved.columns))
    assert skewed_rental.count() > n
    payment = t["payment"]
    pay_copies = (payment.where(F.col("payment_id") % 3 == 0)
                  .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("_copy"))
    skewed_payment = payment.unionByName(pay_copies.select(*payment.columns))
    for name in RENTAL_TABLES + HOUSING_TABLES:
        df = {"rental": skewed_rental, "payment": skewed_payment}.get(name, t[name])
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


CASES = [
    (reports.top_actors_by_rentals, reports.TOP_ACTORS_BY_RENTALS_SQL),
    (reports.top_category_by_rental_hours, reports.TOP_CATEGORY_BY_RENTAL_HOURS_SQL),
    (revenue.sales_by_film_category, revenue.SALES_BY_FILM_CATEGORY_SQL),
    (revenue.sales_by_store, revenue.SALES_BY_STORE_SQL),
    (billing.customer_rental_summary, billing.CUSTOMER_RENTAL_SUMMARY_SQL),
    (billing.monthly_customer_balances, billing.MONTHLY_CUSTOMER_BALANCES_SQL),
    (stock.inventory_held_by_customer, stock.INVENTORY_HELD_BY_CUSTOMER_SQL),
    (validation.conflicting_key_versions, validation.CONFLICTING_KEY_VERSIONS_SQL),
    (validation.orphan_reference_report, validation.ORPHAN_REFERENCE_REPORT_SQL),
]


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_under_skew(spark, skewed_dir, op, sql):
    assert_same(op(load_tables(spark, skewed_dir)), skewed_dir, sql)
