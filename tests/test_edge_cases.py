"""Small hand-computed cases for the edge semantics of the reports."""

import datetime as dt
from decimal import Decimal


from rentlens.functions.text import group_concat
from rentlens.operators import billing, reports, revenue, stock, views

ADDR = ("struct<address_id:bigint,address:string,address2:string,district:string,city_id:bigint,"
        "city:string,country_id:bigint,country:string,postal_code:string,phone:string>")


def _addr(city):
    return (1, "1 Main St", None, "d", 1, city, 1, "Land", None, "555")


def _patron(spark, rows):
    return spark.createDataFrame(
        [(cid, 1, "F", "L", None, _addr(city), True, dt.date(2022, 1, 1), active, None)
         for cid, city, active in rows],
        f"customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
        f"address {ADDR}, activebool boolean, create_date date, active int, last_update timestamp_ntz")


def test_rank_ties_keep_every_actor(spark):
    counts = [5, 4, 4, 4, 3]
    film_category = spark.createDataFrame(
        [(f, 1, "Children", None) for f in range(1, 6)],
        "film_id bigint, category_id bigint, category_name string, last_update timestamp_ntz")
    film = spark.createDataFrame([(f,) for f in range(1, 6)], "film_id bigint")
    film_actor = spark.createDataFrame(
        [(a, f, None) for a, n in enumerate(counts, start=1) for f in range(1, n + 1)]
        + [(1, 1, None)], "actor_id bigint, film_id bigint, last_update timestamp_ntz")
    actor = spark.createDataFrame([(a, "A", f"N{a}", None) for a in range(1, 6)],
                                  "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz")
    t = {"film_category": film_category, "film": film, "film_actor": film_actor, "actor": actor}
    got = sorted((r.last_name, r.amount) for r in reports.top_actors_in_category(t).collect())
    assert got == [("N1", 5), ("N2", 4), ("N3", 4), ("N4", 4)]


def test_activity_null_flags_count_as_neither(spark):
    patron = _patron(spark, [(1, "A", 1), (2, "A", 0), (3, "A", None), (4, "B", None)])
    got = [tuple(r) for r in reports.customer_activity_by_city({"patron": patron}).collect()]
    assert got == [("B", None, None), ("A", 1, 1)]


def _rental_world(spark, cities, rentals):
    patron = _patron(spark, [(i + 1, c, 1) for i, c in enumerate(cities)])
    film = spark.createDataFrame([(1,), (2,)], "film_id bigint")
    inventory = spark.createDataFrame([(10, 1, 1), (20, 2, 1)], "inventory_id bigint, film_id bigint, store_id bigint")
    film_category = spark.createDataFrame([(1, 1, "X", None), (2, 2, "Y", None)],
                                          "film_id bigint, category_id bigint, category_name string, "
                                          "last_update timestamp_ntz")
    rental = spark.createDataFrame(rentals, "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
                                            "customer_id bigint, return_date timestamp_ntz, staff_id bigint")
    return {"patron": patron, "film": film, "inventory": inventory, "film_category": film_category,
            "rental": rental}


def test_hour_field_versus_elapsed_hours(spark):
    start = dt.datetime(2022, 1, 1)
    t = _rental_world(spark, ["Lake-1"], [
        (1, start, 10, 1, start + dt.timedelta(hours=49), 1),
        (2, start, 20, 1, start + dt.timedelta(hours=5), 1)])
    assert [tuple(r) for r in reports.top_category_by_rental_hours(t).collect()] == [("Y", 5)]
    assert [tuple(r) for r in reports.top_category_by_rental_hours(t, hours="elapsed").collect()] == [("X", 49)]


def test_no_matching_city_gives_no_rows(spark):
    start = dt.datetime(2022, 1, 1)
    t = _rental_world(spark, ["Alden"], [(1, start, 10, 1, start + dt.timedelta(hours=3), 1)])
    assert reports.top_category_by_rental_hours(t).count() == 0


def test_open_rentals_only_sum_to_null_and_win(spark):
    start = dt.datetime(2022, 1, 1)
    t = _rental_world(spark, ["Lake-a"], [
        (1, start, 10, 1, None, 1), (2, start, 20, 1, start + dt.timedelta(hours=30), 1)])
    assert [tuple(r) for r in reports.top_category_by_rental_hours(t).collect()] == [("X", None)]


def test_group_concat_skips_nulls_and_gives_null_when_empty(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, ""), (2, None)], "k int, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(group_concat("v").alias("s")).collect()}
    assert got == {1: ", a, b", 2: None}


def test_capitalized_cast_names(spark):
    t = {"film": spark.createDataFrame([(1, "T", None, Decimal("0.99"), 90, "G")],
                                       "film_id bigint, title string, description string, "
                                       "rental_rate decimal(4,2), length smallint, rating string"),
         "film_category": spark.createDataFrame([(1, 1, "Drama", None)],
                                                "film_id bigint, category_id bigint, category_name string, "
                                                "last_update timestamp_ntz"),
         "film_actor": spark.createDataFrame([(1, 1, None), (2, 1, None)],
                                             "actor_id bigint, film_id bigint, last_update timestamp_ntz"),
         "actor": spark.createDataFrame([(1, "MARY ANN", "SMITH", None), (2, "JOE", None, None)],
                                        "actor_id bigint, first_name string, last_name string, "
                                        "last_update timestamp_ntz")}
    assert [r.actors for r in views.film_list_capitalized(t).collect()] == ["Mary annSmith"]
    assert [r.actors for r in views.film_list(t).collect()] == ["MARY ANN SMITH"]


def test_actor_without_films_gets_null(spark):
    t = {"actor": spark.createDataFrame([(1, "A", "B", None)], "actor_id bigint, first_name string, "
                                        "last_name string, last_update timestamp_ntz"),
         "film_actor": spark.createDataFrame([], "actor_id bigint, film_id bigint, last_update timestamp_ntz"),
         "film": spark.createDataFrame([], "film_id bigint, title string"),
         "film_category": spark.createDataFrame([], "film_id bigint, category_id bigint, category_name string, "
                                                    "last_update timestamp_ntz")}
    assert [tuple(r) for r in views.actor_info(t).collect()] == [(1, "A", "B", None)]


def test_payment_counts_in_both_categories(spark):
    t = {"payment": spark.createDataFrame([(1, 1, 1, 7, Decimal("2.99"), dt.datetime(2022, 2, 1))] * 2,
                                          "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                                          "amount decimal(5,2), payment_date timestamp_ntz"),
         "rental": spark.createDataFrame([(7, 10)], "rental_id bigint, inventory_id bigint"),
         "inventory": spark.createDataFrame([(10, 1, 1)], "inventory_id bigint, film_id bigint, store_id bigint"),
         "film_category": spark.createDataFrame([(1, 1, "A", None), (1, 2, "B", None)],
                                                "film_id bigint, category_id bigint, category_name string, "
                                                "last_update timestamp_ntz")}
    got = sorted((r.category, r.total_sales) for r in revenue.sales_by_film_category(t).collect())
    assert got == [("A", Decimal("2.99")), ("B", Decimal("2.99"))]


def test_copy_states(spark):
    start = dt.datetime(2022, 1, 1)
    t = {"inventory": spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 1)],
                                            "inventory_id bigint, film_id bigint, store_id bigint"),
         "rental": spark.createDataFrame(
             [(1, start, 2, 5, start, 1), (2, start, 3, 6, None, 1), (3, start + dt.timedelta(1), 3, 7, None, 1),
              (4, start, 99, 8, None, 1)],
             "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
             "return_date timestamp_ntz, staff_id bigint")}
    assert sorted(map(tuple, stock.inventory_in_stock(t).collect())) == [(1, True), (2, True), (3, False)]
    assert sorted(map(tuple, stock.inventory_held_by_customer(t).collect())) == [(1, None), (2, None), (3, 7)]
    assert [tuple(r) for r in stock.inventory_in_stock(t, inventory_id=3).collect()] == [(3, False)]


def test_rewards_need_strictly_more_than_the_minimum(spark):
    may = dt.datetime(2022, 5, 10)
    payment = spark.createDataFrame(
        [(1, 1, 1, 1, Decimal("10.00"), may), (2, 1, 1, 1, Decimal("10.00"), may),
         (3, 2, 1, 1, Decimal("10.00"), may), (4, 2, 1, 1, Decimal("10.00"), may),
         (5, 2, 1, 1, Decimal("10.00"), dt.datetime(2022, 5, 31, 23, 59)),
         (6, 3, 1, 1, Decimal("50.00"), dt.datetime(2022, 6, 1))],
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
        "payment_date timestamp_ntz")
    t = {"payment": payment, "patron": _patron(spark, [(1, "A", 1), (2, "A", 1), (3, "A", 1)])}
    got = [r.customer_id for r in billing.rewards_report(t, 2, Decimal("5"), dt.date(2022, 8, 15)).collect()]
    assert got == [2]
