"""Register tables, views and table-valued functions for SQL users.

After :func:`register_catalog`, ``spark.sql`` can name every rental table,
every view (``actor_info``, ``film_list``, ``sales_by_store``, ...) and call
``film_in_stock(film, store)``, ``film_not_in_stock(film, store)`` and
``inventory_in_stock(copy)``, ``inventory_held_by_customer(copy)`` and
``customer_balance(customer, date)`` and ``rewards_report(purchases, amount,
date)`` and ``film_text_search(words)`` like the functions of a database schema.
With a folder of linked tables, ``category``, ``customer``, ``address``,
``city`` and ``country`` can be joined by their ids, too. The
functions are SQL functions, so Catalyst inlines them into the caller's
plan instead of calling out per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import accounts, reports, revenue, views
from rentlens.plans.linked_tables import read_linked_tables
from rentlens.plans.storage import stored_sales as read_stored_sales
from rentlens.schemas import ADDRESS
from rentlens.sources.tables import HOUSING_TABLES, RENTAL_TABLES, load_tables

VIEWS = {
    "actor_info": views.actor_info,
    "customer_balance_at_rental": accounts.balance_at_each_rental,
    "customer_list": views.customer_list,
    "film_list": views.film_list,
    "film_list_capitalized": views.film_list_capitalized,
    "sales_by_film_category": revenue.sales_by_film_category,
    "sales_by_store": revenue.sales_by_store,
    "staff_list": views.staff_list,
    "film_titles_by_category": views.film_titles_by_category,
    "films_per_category": reports.films_per_category,
}

# SQL table functions over the registered tables; a NULL argument means
# "any value".
FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(p_film_id BIGINT, p_store_id BIGINT)
       RETURNS TABLE (film_id BIGINT, store_id BIGINT, inventory_id BIGINT)
       RETURN SELECT i.film_id, i.store_id, i.inventory_id FROM inventory i
              WHERE (p_film_id IS NULL OR i.film_id = p_film_id)
                AND (p_store_id IS NULL OR i.store_id = p_store_id)
                AND NOT EXISTS (SELECT 1 FROM rental r
                                WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(p_film_id BIGINT, p_store_id BIGINT)
       RETURNS TABLE (film_id BIGINT, store_id BIGINT, inventory_id BIGINT)
       RETURN SELECT i.film_id, i.store_id, i.inventory_id FROM inventory i
              WHERE (p_film_id IS NULL OR i.film_id = p_film_id)
                AND (p_store_id IS NULL OR i.store_id = p_store_id)
                AND EXISTS (SELECT 1 FROM rental r
                            WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(p_inventory_id BIGINT)
       RETURNS TABLE (inventory_id BIGINT, in_stock BOOLEAN)
       RETURN SELECT i.inventory_id,
                     NOT EXISTS (SELECT 1 FROM rental r
                                 WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
              FROM inventory i
              WHERE p_inventory_id IS NULL OR i.inventory_id = p_inventory_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION month_end(ts TIMESTAMP_NTZ)
       RETURNS DATE RETURN last_day(to_date(ts))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(p_inventory_id BIGINT)
       RETURNS TABLE (inventory_id BIGINT, customer_id BIGINT)
       RETURN SELECT i.inventory_id, h.customer_id
              FROM inventory i
              LEFT JOIN (SELECT inventory_id,
                                max_by(customer_id, struct(rental_date, rental_id)) AS customer_id
                         FROM rental WHERE return_date IS NULL GROUP BY inventory_id) h
                ON h.inventory_id = i.inventory_id
              WHERE p_inventory_id IS NULL OR i.inventory_id = p_inventory_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION customer_balance(p_customer_id BIGINT,
                                                            p_effective_date TIMESTAMP_NTZ)
       RETURNS TABLE (customer_id BIGINT, balance DECIMAL(18,2))
       RETURN WITH r AS (
                SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date
                FROM rental
                WHERE rental_date <= p_effective_date
                  AND (p_customer_id IS NULL OR customer_id = p_customer_id)),
              charged AS (
                SELECT r.customer_id, sum(f.rental_rate) AS fees,
                       sum(CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(0,
                             timestampdiff(MICROSECOND, r.rental_date, r.return_date) DIV 86400000000
                             - f.rental_duration) END) AS late
                FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
                JOIN film f ON f.film_id = i.film_id
                GROUP BY r.customer_id),
              paid AS (
                SELECT customer_id, sum(amount) AS paid
                FROM (SELECT DISTINCT * FROM payment)
                WHERE payment_date <= p_effective_date
                  AND (p_customer_id IS NULL OR customer_id = p_customer_id)
                GROUP BY customer_id)
              SELECT p.customer_id,
                     CAST(coalesce(c.fees, 0) + coalesce(c.late, 0) - coalesce(pd.paid, 0)
                          AS DECIMAL(18,2)) AS balance
              FROM patron p
              LEFT JOIN charged c ON c.customer_id = p.customer_id
              LEFT JOIN paid pd ON pd.customer_id = p.customer_id
              WHERE p_customer_id IS NULL OR p.customer_id = p_customer_id""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION film_text_search(p_words STRING)
       RETURNS TABLE (film_id BIGINT, title STRING)
       RETURN SELECT film_id, title FROM film
              WHERE size(regexp_extract_all(p_words, r'[\p{L}\p{N}]+', 0)) > 0
                AND forall(regexp_extract_all(p_words, r'[\p{L}\p{N}]+', 0), word -> array_contains(transform(
                      regexp_extract_all(concat_ws(' ', title, description), r'[\p{L}\p{N}]+', 0), w -> lower(w)), lower(word)))""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION rewards_report(min_monthly_purchases INT,
                                                          min_dollar_amount_purchased DECIMAL(10,2),
                                                          as_of DATE)
       RETURNS TABLE (customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING,
                      email STRING, address {ADDRESS}, activebool BOOLEAN, create_date DATE,
                      active INT, last_update TIMESTAMP_NTZ)
       RETURN WITH qualifying AS (
                SELECT customer_id, count(*) AS n, sum(amount) AS total
                FROM (SELECT DISTINCT * FROM payment)
                WHERE payment_date >= CAST(trunc(add_months(as_of, -3), 'MM') AS TIMESTAMP_NTZ)
                  AND payment_date < CAST(add_months(trunc(add_months(as_of, -3), 'MM'), 1)
                                          AS TIMESTAMP_NTZ)
                GROUP BY customer_id)
              SELECT c.* FROM patron c
              LEFT SEMI JOIN qualifying q
                ON q.customer_id = c.customer_id AND q.n > min_monthly_purchases
                   AND q.total > min_dollar_amount_purchased
              WHERE (CASE WHEN coalesce(min_monthly_purchases, 0) = 0
                          THEN raise_error('minimum monthly purchases must be given and non-zero')
                          WHEN coalesce(min_dollar_amount_purchased, 0) = 0
                          THEN raise_error('minimum monthly amount must be given and non-zero')
                          ELSE TRUE END)""",
)


def register_catalog(spark: SparkSession, tables_dir: str, stored_sales: str | None = None,
                     linked_tables: str | None = None) -> list[str]:
    """Register tables, views and functions; returns the registered names.

    ``linked_tables`` is a folder that ``build_linked_tables`` wrote. Its tables then
    stand under their names, ``staff`` and ``store`` with an address_id in place of
    the address, and ``film_category`` without the category's name.

    ``rental_by_category`` serves the stored sales per category in the folder
    ``stored_sales``, as refreshed last; without one it is not registered.
    """
    t = load_tables(spark, tables_dir)
    names = []
    for name in RENTAL_TABLES + HOUSING_TABLES:
        t[name].createOrReplaceTempView(name)
        names.append(name)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
        names.append(name)
    if stored_sales is not None:
        read_stored_sales(spark, stored_sales).createOrReplaceTempView("rental_by_category")
        names.append("rental_by_category")
    for statement in FUNCTIONS:
        spark.sql(statement)
    names += ["film_in_stock", "film_not_in_stock", "inventory_in_stock", "month_end",
              "inventory_held_by_customer", "customer_balance", "film_text_search", "rewards_report"]
    if linked_tables is not None:
        linked = read_linked_tables(spark, linked_tables) | {"film_category": t["film_category"].drop("category_name")}
        for name, rows in linked.items():
            rows.createOrReplaceTempView(name)
        names += [name for name in linked if name not in names]
    return names


def sql_catalog_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the catalog and answer, through SQL alone, each copy's
    film, store and shelf state, as a SQL user would after registration."""
    register_catalog(spark, tables_dir)
    return spark.sql("""
        SELECT s.inventory_id, i.film_id, i.store_id, s.in_stock
        FROM inventory_in_stock(NULL) s JOIN inventory i USING (inventory_id)""")
