"""Accounts, store balances and stockouts against SQL over the same tables, and their laws."""

import datetime as dt

from pyspark.sql import functions as F

from rentlens.operators import accounts, billing, stockouts
from rentlens.sources.tables import load_tables
from tests.oracle import assert_same


def test_statement_matches_sql_and_ends_at_the_balance(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    found = accounts.customer_account_statement(t)
    assert_same(found, sf_mid, accounts.CUSTOMER_ACCOUNT_STATEMENT_SQL)
    last = found.groupBy("customer_id").agg(
        F.max_by("balance", F.struct("entry_time", "kind", "ref_id")).alias("balance"))
    balances = {r.customer_id: r.balance for r in billing.customer_balance(t, dt.datetime(2030, 1, 1)).collect()}
    assert all(balances[r.customer_id] == r.balance for r in last.collect())


def test_balances_at_rentals_match_sql(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    assert_same(accounts.balance_at_each_rental(t), sf_mid, accounts.BALANCE_AT_EACH_RENTAL_SQL)


def test_balances_of_any_customers_and_times(spark, sf_small):
    t = load_tables(spark, sf_small)
    times = [dt.datetime(2021, 1, 1), dt.datetime(2022, 3, 9, 12), dt.datetime(2022, 7, 30), None]
    customers = [r.customer_id for r in t["patron"].select("customer_id").orderBy("customer_id").limit(20).collect()]
    requests = spark.createDataFrame([(c, at, "kept") for c in [*customers, -1] for at in times] * 2,
                                     "customer_id bigint, at timestamp_ntz, note string")
    found = accounts.balances_at(t, requests, "at").collect()
    assert len(found) == 2 * 3 * len(customers) and {r.note for r in found} == {"kept"}
    for at in times[:3]:
        expected = {r.customer_id: r.balance for r in billing.customer_balance(t, at).collect()}
        assert all(expected[r.customer_id] == r.balance for r in found if r.at == at)


def test_balances_hold_no_sum_for_every_moment_of_a_customer(spark, sf_small):
    plan = accounts.balance_at_each_rental(load_tables(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("customer_id" in keys for keys in grouped)


def test_open_charges_match_sql_and_the_balance(spark, sf_mid):
    t, as_of = load_tables(spark, sf_mid), dt.datetime(2022, 7, 31)
    found = accounts.open_charges(t, as_of)
    assert_same(found, sf_mid, accounts.OPEN_CHARGES_SQL)
    owed = {r.customer_id: r.owed for r in found.groupBy("customer_id").agg(F.sum("owed").alias("owed")).collect()}
    entries = accounts.account_entries(t).where(F.col("entry_time") <= F.lit("2022-07-31").cast("timestamp_ntz"))
    for r in entries.groupBy("customer_id").agg(F.sum("amount").alias("balance"), F.sum(
            F.when(F.col("kind") == "payment", -F.col("amount")).otherwise(0)).alias("paid")).collect():
        if r.paid >= 0:
            assert owed.get(r.customer_id, 0) == max(r.balance, 0)


def test_store_balances_match_sql_and_the_customer_balances(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    found = accounts.balance_at_month_end_by_store(t)
    assert_same(found, sf_mid, accounts.BALANCE_AT_MONTH_END_BY_STORE_SQL)
    total = lambda df: {r.month_end: r.total for r in df.groupBy("month_end").agg(F.sum("balance").alias("total")).collect()}
    assert total(found) == total(billing.monthly_customer_balances(t))


def test_stockouts_match_sql(spark, sf_mid):
    found = stockouts.film_stockout_report(load_tables(spark, sf_mid))
    assert_same(found, sf_mid, stockouts.FILM_STOCKOUT_REPORT_SQL)
    assert found.where("peak_out > copies").count() == 0


def test_stockout_of_two_copies(spark):
    day = lambda n, **more: dt.datetime(2022, 1, 1) + dt.timedelta(days=n, **more)
    rentals = [(1, day(0), 1, day(50)), (2, day(5), 1, day(6)), (3, day(10), 2, day(20)), (4, day(20), 2, day(21)),
               (5, day(300), 2, None), (6, day(3), 2, day(3)), (3, day(10), 2, day(20)), (7, day(-9), 2, day(1, microseconds=1))]
    t = {"rental": spark.createDataFrame(rentals, "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, return_date timestamp_ntz"),
         "inventory": spark.createDataFrame([(1, 9, 1), (2, 9, 1), (3, 8, 1)], "inventory_id bigint, film_id bigint, store_id bigint")}
    found = sorted(map(tuple, stockouts.film_stockout_report(t).collect()))
    assert found == [(8, 1, 1, 0, 0), (9, 1, 2, 2, 12 * 86400)]
