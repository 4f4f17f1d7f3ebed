import pytest

from rentlens.operators import reports, revenue, views
from rentlens.sources.tables import load_tables
from tests.oracle import assert_same

CASES = [
    (reports.films_per_category, reports.FILMS_PER_CATEGORY_SQL, True),
    (reports.top_actors_by_rentals, reports.TOP_ACTORS_BY_RENTALS_SQL, True),
    (reports.films_without_inventory, reports.FILMS_WITHOUT_INVENTORY_SQL, True),
    (reports.top_actors_in_category, reports.TOP_ACTORS_IN_CATEGORY_SQL, False),
    (reports.customer_activity_by_city, reports.CUSTOMER_ACTIVITY_BY_CITY_SQL, False),
    (reports.top_category_by_rental_hours, reports.TOP_CATEGORY_BY_RENTAL_HOURS_SQL, False),
    (lambda t: reports.top_category_by_rental_hours(t, hours="elapsed"),
     reports.TOP_CATEGORY_BY_ELAPSED_RENTAL_HOURS_SQL, False),
    (revenue.sales_by_film_category, revenue.SALES_BY_FILM_CATEGORY_SQL, True),
    (revenue.top_category_by_revenue, revenue.TOP_CATEGORY_BY_REVENUE_SQL, True),
    (revenue.category_revenue_by_month, revenue.CATEGORY_REVENUE_BY_MONTH_SQL, False),
    (revenue.store_monthly_revenue, revenue.STORE_MONTHLY_REVENUE_SQL, False),
    (revenue.sales_by_store, revenue.SALES_BY_STORE_SQL, True),
    (revenue.payment_customer_mismatches, revenue.PAYMENT_CUSTOMER_MISMATCHES_SQL, False),
    (revenue.unpaid_rentals, revenue.UNPAID_RENTALS_SQL, False),
    (views.actor_info, views.ACTOR_INFO_SQL, False),
    (views.film_list, views.FILM_LIST_SQL, False),
    (views.film_list_capitalized, views.FILM_LIST_CAPITALIZED_SQL, False),
    (views.film_titles_by_category, views.FILM_TITLES_BY_CATEGORY_SQL, False),
    (views.customer_list, views.CUSTOMER_LIST_SQL, False),
    (views.staff_list, views.STAFF_LIST_SQL, False),
]


@pytest.mark.parametrize("op,sql,ordered", CASES, ids=[c[1][:0] + str(i) for i, c in enumerate(CASES)])
def test_report_matches_sql(spark, sf_mid, op, sql, ordered):
    t = load_tables(spark, sf_mid)
    assert_same(op(t), sf_mid, sql, ordered=ordered)
