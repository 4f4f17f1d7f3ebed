import datetime as dt
from decimal import Decimal

import pytest

from rentlens.operators import billing, sketches, stock
from rentlens.sources.tables import load_tables
from tests.oracle import assert_same, duck

CASES = [
    (stock.inventory_in_stock, stock.INVENTORY_IN_STOCK_SQL),
    (stock.film_in_stock, stock.FILM_IN_STOCK_SQL),
    (stock.film_not_in_stock, stock.FILM_NOT_IN_STOCK_SQL),
    (stock.inventory_held_by_customer, stock.INVENTORY_HELD_BY_CUSTOMER_SQL),
    (stock.film_stock_by_store, stock.FILM_STOCK_BY_STORE_SQL),
    (lambda t: stock.overdue_open_rentals(t, dt.datetime(2022, 8, 1)), stock.OVERDUE_OPEN_RENTALS_SQL),
    (lambda t: billing.customer_balance(t, dt.datetime(2022, 5, 15, 12)), billing.CUSTOMER_BALANCE_SQL),
    (billing.monthly_customer_balances, billing.MONTHLY_CUSTOMER_BALANCES_SQL),
    (lambda t: billing.rewards_report(t, 5, Decimal("20.00"), dt.date(2022, 8, 15)), billing.REWARDS_REPORT_SQL),
    (billing.late_fees_per_rental, billing.LATE_FEES_PER_RENTAL_SQL),
    (billing.customer_rental_summary, billing.CUSTOMER_RENTAL_SUMMARY_SQL),
    (billing.rental_month_end, billing.RENTAL_MONTH_END_SQL),
]


@pytest.mark.parametrize("op,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_sql(spark, sf_mid, op, sql):
    assert_same(op(load_tables(spark, sf_mid)), sf_mid, sql)


def test_stock_split_partitions_inventory(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    on = {r.inventory_id for r in stock.film_in_stock(t).collect()}
    off = {r.inventory_id for r in stock.film_not_in_stock(t).collect()}
    every = {r.inventory_id for r in t["inventory"].collect()}
    assert not on & off and on | off == every
    one = t["inventory"].first()
    sub = stock.film_in_stock(t, one.film_id, one.store_id).collect()
    sub_off = stock.film_not_in_stock(t, one.film_id, one.store_id).collect()
    n = t["inventory"].where((t["inventory"].film_id == one.film_id)
                             & (t["inventory"].store_id == one.store_id)).count()
    assert len(sub) + len(sub_off) == n


def test_rewards_rejects_zero_minimum(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    with pytest.raises(ValueError):
        billing.rewards_report(t, 0, Decimal("5"), dt.date(2022, 8, 15))
    with pytest.raises(ValueError):
        billing.rewards_report(t, 1, None, dt.date(2022, 8, 15))


def test_balance_hand_case(spark):
    # Rate 2.99, duration 3, returned after 5 days 6 hours, two payments of 1.00.
    t = {
        "patron": spark.createDataFrame([(1,), (2,)], "customer_id bigint"),
        "rental": spark.createDataFrame(
            [(10, dt.datetime(2022, 1, 1), 100, 1, dt.datetime(2022, 1, 6, 6), 1),
             (10, dt.datetime(2022, 1, 1), 100, 1, dt.datetime(2022, 1, 6, 6), 1)],
            "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
            "return_date timestamp_ntz, staff_id bigint"),
        "inventory": spark.createDataFrame([(100, 7, 1)], "inventory_id bigint, film_id bigint, store_id bigint"),
        "film": spark.createDataFrame([(7, Decimal("2.99"), 3)],
                                      "film_id bigint, rental_rate decimal(4,2), rental_duration smallint"),
        "payment": spark.createDataFrame(
            [(1, 1, 1, 10, Decimal("1.00"), dt.datetime(2022, 1, 7)),
             (2, 1, 1, 10, Decimal("1.00"), dt.datetime(2022, 1, 8))],
            "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
            "amount decimal(5,2), payment_date timestamp_ntz"),
    }
    got = {r.customer_id: r.balance for r in billing.customer_balance(t, dt.datetime(2022, 2, 1)).collect()}
    assert got == {1: Decimal("2.99"), 2: Decimal("0.00")}


def test_month_end_handles_leap_years(spark):
    from rentlens.functions.dates import month_end
    df = spark.createDataFrame([(dt.datetime(2024, 2, 3),), (dt.datetime(2022, 12, 5),), (None,)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(month_end("ts")).collect()] == [
        dt.date(2024, 2, 29), dt.date(2022, 12, 31), None]


def test_distinct_renters_within_tolerance(spark, sf_mid):
    got = {r.category: r.renters for r in
           sketches.approx_distinct_renters_per_category(load_tables(spark, sf_mid)).collect()}
    _, exact = duck(sf_mid, sketches.EXACT_DISTINCT_RENTERS_SQL)
    assert set(got) == {c for c, _ in exact}
    for category, n in exact:
        tolerance = 10 if n < 100 else 0.1 * n
        assert abs(got[category] - n) <= tolerance


def test_quantiles_within_rank_error(spark, sf_mid):
    got = {r.category: (r.p50, r.p90) for r in
           sketches.rental_hours_quantiles_by_category(load_tables(spark, sf_mid)).collect()}
    _, rows = duck(sf_mid, sketches.KEPT_HOURS_SQL)
    by_cat = {}
    for c, k in rows:
        by_cat.setdefault(c, []).append(float(k))
    assert set(got) == set(by_cat)
    for c, values in by_cat.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9), got[c]):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-6]
            assert ranks, (c, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
