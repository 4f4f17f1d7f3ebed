"""Plan shape: no Cartesian products or row-at-a-time Python, pushed
filters and pruned columns, and the partial rank limit before the global
window."""

import pytest

from rentlens.operators import billing, reports, revenue, stock, views
from rentlens.plans import catalog
from rentlens.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


OPERATORS = [reports.films_per_category, reports.top_actors_by_rentals, reports.top_category_by_rental_hours,
             revenue.sales_by_film_category, revenue.sales_by_store, views.actor_info, views.film_list,
             stock.inventory_held_by_customer, billing.monthly_customer_balances,
             billing.customer_rental_summary]


@pytest.mark.parametrize("op", OPERATORS, ids=lambda f: f.__name__)
def test_no_cartesian_or_python(spark, sf_small, op):
    plan = _plan(op(load_tables(spark, sf_small)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_rank_filter_is_limited_per_partition(spark, sf_small):
    df = reports.top_actors_in_category(load_tables(spark, sf_small))
    df._jdf.queryExecution().executedPlan()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(reports.customer_activity_by_city(load_tables(spark, sf_small)))
    assert "ReadSchema: struct<address:struct<city:string>,active:int>" in plan


def test_dated_filter_reaches_the_scan(spark, sf_small):
    import datetime as dt
    plan = _plan(billing.rewards_report(load_tables(spark, sf_small), 1, 1, dt.date(2022, 8, 15)))
    assert "PushedFilters" in plan and "payment_date" in plan


def test_sql_catalog_functions(spark, sf_small):
    names = catalog.register_catalog(spark, sf_small)
    assert "film_in_stock" in names and "sales_by_store" in names
    t = load_tables(spark, sf_small)
    via_sql = spark.sql("SELECT * FROM film_in_stock(NULL, NULL)")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, stock.film_in_stock(t).collect()))
    one = t["inventory"].first()
    n_sql = spark.sql(f"SELECT count(*) FROM film_not_in_stock({one.film_id}, {one.store_id})").first()[0]
    assert n_sql == stock.film_not_in_stock(t, one.film_id, one.store_id).count()
    assert spark.sql("SELECT month_end(timestamp_ntz'2024-02-03 10:00:00')").first()[0].isoformat() == "2024-02-29"


def test_sql_functions_equal_the_operators(spark, sf_mid):
    import datetime as dt
    from rentlens.operators import billing
    catalog.register_catalog(spark, sf_mid)
    t = load_tables(spark, sf_mid)
    held = spark.sql("SELECT * FROM inventory_held_by_customer(NULL)")
    assert sorted(map(tuple, held.collect()), key=str) == \
        sorted(map(tuple, stock.inventory_held_by_customer(t).collect()), key=str)
    when = dt.datetime(2022, 5, 15, 12)
    via_sql = spark.sql("SELECT * FROM customer_balance(NULL, timestamp_ntz'2022-05-15 12:00:00')")
    assert sorted(map(tuple, via_sql.collect())) == \
        sorted(map(tuple, billing.customer_balance(t, when).collect()))
    one = spark.sql("SELECT * FROM customer_balance(1, timestamp_ntz'2022-05-15 12:00:00')").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in billing.customer_balance(t, when, 1).collect()]


def test_rewards_sql_function_equals_the_operator(spark, sf_mid):
    import datetime as dt
    from decimal import Decimal
    from rentlens.operators import billing
    catalog.register_catalog(spark, sf_mid)
    t = load_tables(spark, sf_mid)
    via_sql = spark.sql("SELECT * FROM rewards_report(5, 20.00, date'2022-08-15')")
    direct = billing.rewards_report(t, 5, Decimal("20.00"), dt.date(2022, 8, 15))
    assert sorted(map(str, via_sql.collect())) == sorted(map(str, direct.collect()))
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM rewards_report(0, 20.00, date'2022-08-15')").collect()
