import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rentlens.__main__ import main as cli_main
from rentlens.operators import housing, reports, revenue, views
from rentlens.operators.common import distinct_payments, distinct_rentals
from rentlens.plans.storage import refresh_sales_by_category
from rentlens.sources.tables import load_tables


def test_top_revenue_category_is_first_sales_row(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    first = revenue.sales_by_film_category(t).first()
    top = revenue.top_category_by_revenue(t).first()
    assert (top.name, top.price) == (first.category, first.total_sales)


def test_refreshed_table_equals_the_view_and_reruns_cleanly(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    view = sorted(map(tuple, revenue.sales_by_film_category(t).collect()))
    once = sorted(map(tuple, refresh_sales_by_category(spark, t, scratch).collect()))
    twice = sorted(map(tuple, refresh_sales_by_category(spark, t, scratch).collect()))
    assert view == once == twice


def test_store_sales_add_up_to_linked_payments(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    linked = (distinct_payments(t["payment"]).join(distinct_rentals(t["rental"]).select("rental_id", "inventory_id"),
                                                    "rental_id")
              .join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
              .join(t["store"].select("store_id", "manager_staff_id"), "store_id")
              .join(t["staff"].select(F.col("staff_id").alias("manager_staff_id")), "manager_staff_id")
              .agg(F.sum("amount")).first()[0])
    total = revenue.sales_by_store(t).agg(F.sum("total_sales")).first()[0]
    assert Decimal(total) == Decimal(linked)


def test_age_rankings_do_not_depend_on_the_date(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    for op in (housing.youngest_rooms, housing.widest_age_gap_rooms):
        a = [tuple(r) for r in op(t["students"], t["rooms"], dt.date(2024, 1, 1)).collect()]
        b = [tuple(r) for r in op(t["students"], t["rooms"], dt.date(2031, 12, 31)).collect()]
        assert a == b


def test_results_do_not_depend_on_input_partitioning(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    shuffled = {name: t[name].repartition(13, F.rand(7)) for name in t}
    for op in (views.film_list, views.actor_info, reports.top_category_by_rental_hours,
               revenue.category_revenue_by_month):
        assert sorted(map(tuple, op(t).collect()), key=str) == sorted(map(tuple, op(shuffled).collect()), key=str)


def test_command_line_lists_and_runs_jobs(spark, sf_small, scratch, capsys):
    assert cli_main(["list"]) == 0
    assert "sales_by_store" in capsys.readouterr().out
    assert cli_main(["films_per_category", sf_small, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == load_tables(spark, sf_small)["film_category"] \
        .select("category_name").distinct().count()
