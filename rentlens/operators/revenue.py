"""Payment totals per category, store and month.

Payments are de-duplicated, linked to their rental's copy and summed per copy
and month first; the copy, film and category joins then run over that small
aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.common import (distinct_payments, distinct_rentals, film_categories,
                                       payments_per_copy, top_k)


def _per_film_month(t: Mapping[str, DataFrame]) -> DataFrame:
    per_copy = payments_per_copy(t["payment"], t["rental"])
    return (per_copy.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id", "month")
            .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments")))


def category_revenue_by_month(t: Mapping[str, DataFrame]) -> DataFrame:
    """Payments per category name and month of payment; a film in two
    categories counts in both. Columns: category, month, total."""
    return (_per_film_month(t)
            .join(film_categories(t["film_category"]), "film_id")
            .groupBy(F.col("category_name").alias("category"), "month")
            .agg(F.sum("total").cast("decimal(15,2)").alias("total")))


def sales_by_film_category(t: Mapping[str, DataFrame]) -> DataFrame:
    """Total payments per category name, largest first.
    Columns: category, total_sales."""
    per_copy = (payments_per_copy(t["payment"], t["rental"], by_month=False))
    per_film = (per_copy.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("total").alias("total")))
    return (per_film.join(film_categories(t["film_category"]), "film_id")
            .groupBy(F.col("category_name").alias("category"))
            .agg(F.sum("total").cast("decimal(15,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("category").asc()))


def top_category_by_revenue(t: Mapping[str, DataFrame], k: int = 1) -> DataFrame:
    """The ``k`` categories with the largest payment total (ties by name).
    Columns: name, price."""
    sales = sales_by_film_category(t).select(F.col("category").alias("name"),
                                             F.col("total_sales").alias("price"))
    return top_k(sales, k, F.col("price").desc(), F.col("name").asc())


def _per_store_month(t: Mapping[str, DataFrame]) -> DataFrame:
    per_copy = payments_per_copy(t["payment"], t["rental"])
    return (per_copy.join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", "month")
            .agg(F.sum("total").alias("total"), F.sum("payments").alias("payments")))


def store_monthly_revenue(t: Mapping[str, DataFrame]) -> DataFrame:
    """Payments per store owning the rented copy and month of payment.
    Columns: store_id, month, total, payments."""
    return _per_store_month(t).select(
        "store_id", "month", F.col("total").cast("decimal(15,2)").alias("total"),
        F.col("payments").cast("bigint").alias("payments"))


def sales_by_store(t: Mapping[str, DataFrame]) -> DataFrame:
    """Payments per store owning the copy, labelled ``city,country`` and by
    the manager's name; grouped by store id, ordered by country then city.
    Columns: store, manager, total_sales."""
    per_copy = payments_per_copy(t["payment"], t["rental"], by_month=False)
    per_store = (per_copy.join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
                 .groupBy("store_id").agg(F.sum("total").alias("total")))
    stores = t["store"].select("store_id", "manager_staff_id",
                               F.col("address.city").alias("city"),
                               F.col("address.country").alias("country"))
    managers = t["staff"].select(F.col("staff_id").alias("manager_staff_id"),
                                 F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"))
    return (per_store.join(stores, "store_id").join(managers, "manager_staff_id")
            .orderBy(F.col("country").asc_nulls_last(), F.col("city").asc_nulls_last(),
                     F.col("store_id"))
            .select(F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
                    "manager", F.col("total").cast("decimal(15,2)").alias("total_sales")))


_LINKED_PAYMENTS_SQL = """
  (select distinct * from payment) p
  join (select distinct * from rental) r on p.rental_id = r.rental_id
  join inventory i on r.inventory_id = i.inventory_id"""

SALES_BY_FILM_CATEGORY_SQL = f"""
select fc.category_name as category, cast(sum(p.amount) as decimal(15,2)) as total_sales
from {_LINKED_PAYMENTS_SQL}
join film_category fc on fc.film_id = i.film_id
group by fc.category_name
order by total_sales desc, category
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
select fc.category_name as name, cast(sum(p.amount) as decimal(15,2)) as price
from {_LINKED_PAYMENTS_SQL}
join film_category fc on fc.film_id = i.film_id
group by fc.category_name
order by price desc, name
limit 1
"""

CATEGORY_REVENUE_BY_MONTH_SQL = f"""
select fc.category_name as category, cast(date_trunc('month', p.payment_date) as date) as month,
       cast(sum(p.amount) as decimal(15,2)) as total
from {_LINKED_PAYMENTS_SQL}
join film_category fc on fc.film_id = i.film_id
group by 1, 2
"""

STORE_MONTHLY_REVENUE_SQL = f"""
select i.store_id, cast(date_trunc('month', p.payment_date) as date) as month,
       cast(sum(p.amount) as decimal(15,2)) as total, count(*) as payments
from {_LINKED_PAYMENTS_SQL}
group by 1, 2
"""

SALES_BY_STORE_SQL = f"""
select s.address.city || ',' || s.address.country as store,
       m.first_name || ' ' || m.last_name as manager,
       cast(sum(p.amount) as decimal(15,2)) as total_sales
from {_LINKED_PAYMENTS_SQL}
join store s on s.store_id = i.store_id
join staff m on m.staff_id = s.manager_staff_id
group by s.store_id, s.address.city, s.address.country, m.first_name, m.last_name
order by s.address.country, s.address.city, s.store_id
"""


def payment_customer_mismatches(t: Mapping[str, DataFrame]) -> DataFrame:
    """Payments whose customer is not the customer of the rental they pay.
    Columns: payment_id, rental_id, payment_customer_id, rental_customer_id."""
    rentals = distinct_rentals(t["rental"]).select(
        "rental_id", F.col("customer_id").alias("rental_customer_id"))
    return (distinct_payments(t["payment"])
            .select("payment_id", "rental_id", F.col("customer_id").alias("payment_customer_id"))
            .join(rentals, "rental_id")
            .where(F.col("payment_customer_id") != F.col("rental_customer_id"))
            .select("payment_id", "rental_id", "payment_customer_id", "rental_customer_id"))


def unpaid_rentals(t: Mapping[str, DataFrame]) -> DataFrame:
    """Rentals that no payment names. Columns: rental_id, customer_id, rental_date."""
    return (distinct_rentals(t["rental"]).select("rental_id", "customer_id", "rental_date")
            .join(t["payment"].select("rental_id"), "rental_id", "left_anti"))


PAYMENT_CUSTOMER_MISMATCHES_SQL = """
select p.payment_id, p.rental_id, p.customer_id as payment_customer_id, r.customer_id as rental_customer_id
from (select distinct * from payment) p join (select distinct * from rental) r on r.rental_id = p.rental_id
where p.customer_id <> r.customer_id
"""

UNPAID_RENTALS_SQL = """
select rental_id, customer_id, rental_date from (select distinct * from rental) r
where not exists (select 1 from payment p where p.rental_id = r.rental_id)
"""
