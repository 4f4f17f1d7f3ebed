"""Read-only reports over a folder of tables, one function per report.

Each function takes ``(spark, tables_dir)``; parameters that a report needs
are fixed to the documented defaults here and can be changed by calling the
operator directly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import (accounts, billing, housing, reports, revenue, sketches, stock, stockouts,
                                validation, views)
from rentlens.sources.tables import HOUSING_TABLES, RENTAL_TABLES, load_tables

# Parameters of the dated reports.
# Reminders go out for charges open at this time.
OPEN_CHARGES_AS_OF = dt.datetime(2022, 7, 31)
BALANCE_DATE = dt.datetime(2022, 5, 15, 12, 0, 0)
OVERDUE_AS_OF = dt.datetime(2022, 8, 1)
REWARDS_AS_OF = dt.date(2022, 8, 15)
REWARDS_MIN_PURCHASES = 5
REWARDS_MIN_AMOUNT = Decimal("20.00")


def _t(spark, tables_dir):
    return load_tables(spark, tables_dir)


def room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return housing.room_occupancy(t["students"], t["rooms"])


def youngest_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return housing.youngest_rooms(t["students"], t["rooms"], dt.date.today(), 5)


def widest_age_gap_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return housing.widest_age_gap_rooms(t["students"], t["rooms"], dt.date.today(), 5)


def mixed_sex_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return housing.mixed_sex_rooms(t["students"], t["rooms"])


def films_per_category(spark, tables_dir):
    return reports.films_per_category(_t(spark, tables_dir))


def top_actors_by_rentals(spark, tables_dir):
    return reports.top_actors_by_rentals(_t(spark, tables_dir), k=10)


def top_category_by_revenue(spark, tables_dir):
    return revenue.top_category_by_revenue(_t(spark, tables_dir), k=1)


def films_without_inventory(spark, tables_dir):
    return reports.films_without_inventory(_t(spark, tables_dir))


def top_actors_in_category(spark, tables_dir):
    return reports.top_actors_in_category(_t(spark, tables_dir), "Children", 3)


def customer_activity_by_city(spark, tables_dir):
    return reports.customer_activity_by_city(_t(spark, tables_dir))


def top_category_by_rental_hours(spark, tables_dir):
    return reports.top_category_by_rental_hours(_t(spark, tables_dir), hours="field")


def top_category_by_elapsed_rental_hours(spark, tables_dir):
    return reports.top_category_by_rental_hours(_t(spark, tables_dir), hours="elapsed")


def sales_by_film_category(spark, tables_dir):
    return revenue.sales_by_film_category(_t(spark, tables_dir))


def sales_by_store(spark, tables_dir):
    return revenue.sales_by_store(_t(spark, tables_dir))


def payment_customer_mismatches(spark, tables_dir):
    return revenue.payment_customer_mismatches(_t(spark, tables_dir))


def unpaid_rentals(spark, tables_dir):
    return revenue.unpaid_rentals(_t(spark, tables_dir))


def store_monthly_revenue(spark, tables_dir):
    return revenue.store_monthly_revenue(_t(spark, tables_dir))


def category_revenue_by_month(spark, tables_dir):
    return revenue.category_revenue_by_month(_t(spark, tables_dir))


def actor_info(spark, tables_dir):
    return views.actor_info(_t(spark, tables_dir))


def film_list(spark, tables_dir):
    return views.film_list(_t(spark, tables_dir))


def film_list_capitalized(spark, tables_dir):
    return views.film_list_capitalized(_t(spark, tables_dir))


def film_titles_by_category(spark, tables_dir):
    return views.film_titles_by_category(_t(spark, tables_dir))


def customer_list(spark, tables_dir):
    return views.customer_list(_t(spark, tables_dir))


def staff_list(spark, tables_dir):
    return views.staff_list(_t(spark, tables_dir))


def inventory_in_stock(spark, tables_dir):
    return stock.inventory_in_stock(_t(spark, tables_dir))


def film_in_stock(spark, tables_dir):
    return stock.film_in_stock(_t(spark, tables_dir))


def film_not_in_stock(spark, tables_dir):
    return stock.film_not_in_stock(_t(spark, tables_dir))


def inventory_held_by_customer(spark, tables_dir):
    return stock.inventory_held_by_customer(_t(spark, tables_dir))


def film_stock_by_store(spark, tables_dir):
    return stock.film_stock_by_store(_t(spark, tables_dir))


def overdue_open_rentals(spark, tables_dir):
    return stock.overdue_open_rentals(_t(spark, tables_dir), OVERDUE_AS_OF)


def customer_balance(spark, tables_dir):
    return billing.customer_balance(_t(spark, tables_dir), BALANCE_DATE)


def monthly_customer_balances(spark, tables_dir):
    return billing.monthly_customer_balances(_t(spark, tables_dir))


def rewards_report(spark, tables_dir):
    return billing.rewards_report(_t(spark, tables_dir), REWARDS_MIN_PURCHASES,
                                  REWARDS_MIN_AMOUNT, REWARDS_AS_OF)


def late_fees_per_rental(spark, tables_dir):
    return billing.late_fees_per_rental(_t(spark, tables_dir))


def customer_rental_summary(spark, tables_dir):
    return billing.customer_rental_summary(_t(spark, tables_dir))


def rental_month_end(spark, tables_dir):
    return billing.rental_month_end(_t(spark, tables_dir))


def approx_distinct_renters_per_category(spark, tables_dir):
    return sketches.approx_distinct_renters_per_category(_t(spark, tables_dir))


def rental_hours_quantiles_by_category(spark, tables_dir):
    return sketches.rental_hours_quantiles_by_category(_t(spark, tables_dir))


def duplicate_key_report(spark, tables_dir):
    return validation.duplicate_key_report(_t(spark, tables_dir))


def orphan_reference_report(spark, tables_dir):
    return validation.orphan_reference_report(_t(spark, tables_dir))


def column_rule_violations(spark, tables_dir):
    return validation.column_rule_violations(_t(spark, tables_dir))


def repeated_row_report(spark, tables_dir):
    return validation.repeated_row_report(_t(spark, tables_dir), HOUSING_TABLES + RENTAL_TABLES)


def conflicting_key_versions(spark, tables_dir):
    return validation.conflicting_key_versions(_t(spark, tables_dir))


def customer_account_statement(spark, tables_dir):
    return accounts.customer_account_statement(_t(spark, tables_dir))


def customer_balance_at_month_end_by_store(spark, tables_dir):
    return accounts.balance_at_month_end_by_store(_t(spark, tables_dir))


def film_stockout_report(spark, tables_dir):
    return stockouts.film_stockout_report(_t(spark, tables_dir))


def customer_balance_at_rental(spark, tables_dir):
    return accounts.balance_at_each_rental(_t(spark, tables_dir))


def open_charges_report(spark, tables_dir):
    return accounts.open_charges(_t(spark, tables_dir), OPEN_CHARGES_AS_OF)
