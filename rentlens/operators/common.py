"""Helpers shared by the operators.

Repeated rows are removed on the narrowest key that identifies a row, so the
shuffle hashes one column instead of the whole row, and facts are aggregated
before they meet a fan-out join (eager aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental: rows equal in ``rental_id`` are copies."""
    return rental.dropDuplicates(["rental_id"])


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment: rows equal in ``payment_id`` are copies."""
    return payment.dropDuplicates(["payment_id"])


def cast_pairs(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) cast pairs."""
    return film_actor.select("actor_id", "film_id").dropDuplicates()


def film_categories(film_category: DataFrame, film: DataFrame | None = None) -> DataFrame:
    """(film_id, category_name) pairs, limited to existing films if given."""
    pairs = film_category.select("film_id", "category_name").dropDuplicates()
    if film is not None:
        pairs = pairs.join(film.select("film_id"), "film_id", "left_semi")
    return pairs


def copy_films(inventory: DataFrame, film: DataFrame | None = None) -> DataFrame:
    """(inventory_id, film_id, store_id) for copies, optionally of existing films."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    if film is not None:
        copies = copies.join(film.select("film_id"), "film_id", "left_semi")
    return copies


def open_copies(rental: DataFrame) -> DataFrame:
    """Distinct ids of copies with a rental that has no return date."""
    return rental.where(F.col("return_date").isNull()).select("inventory_id").distinct()


def payments_by_rental(payment: DataFrame) -> DataFrame:
    """Distinct payments, ready to join to rentals.

    De-duplication runs first, as a map-side aggregate: however many copies
    a payment row has, each task forwards one, so no shuffle ever carries a
    whole group of copies to a single task.
    """
    return distinct_payments(payment)


def payments_per_copy(payment: DataFrame, rental: DataFrame, by_month: bool = True) -> DataFrame:
    """Payment totals and counts per inventory_id (and month of payment).

    Only this per-copy aggregate reaches the dimension joins, so the fan-out
    to film categories multiplies copies, not payments.
    """
    rentals = distinct_rentals(rental).select("rental_id", "inventory_id")
    keys = [F.col("inventory_id")]
    if by_month:
        keys.append(F.trunc(F.to_date("payment_date"), "MM").alias("month"))
    return (payments_by_rental(payment)
            .join(rentals, "rental_id")
            .groupBy(*keys)
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")))


def require_unique(df: DataFrame, key: list[str], what: str) -> None:
    """Raise if any key value occurs twice (checked before a write)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {key} is not unique, e.g. {dup[0].asDict()}")


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """First ``k`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    if k is None or k < 0:
        raise ValueError("k must be a non-negative integer")
    return df.orderBy(*order).limit(k)
