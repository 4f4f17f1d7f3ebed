"""Approximate answers from mergeable sketches.

Distinct renters are counted with HyperLogLog sketches built per copy and
merged per category, so the join that fans copies out to categories moves
one small sketch per copy instead of every rental.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.dates import kept_hours
from rentlens.operators.common import distinct_rentals, film_categories

# log2 of the HyperLogLog bucket count: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Relative rank accuracy of the quantile summaries: 1 / 10,000.
QUANTILE_ACCURACY = 10000


def _copy_categories(t: Mapping[str, DataFrame]) -> DataFrame:
    return (t["inventory"].select("inventory_id", "film_id")
            .join(film_categories(t["film_category"]), "film_id")
            .select("inventory_id", F.col("category_name").alias("category")))


def approx_distinct_renters_per_category(t: Mapping[str, DataFrame],
                                         lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers renting each category's films.
    Columns: category, renters."""
    per_copy = (t["rental"].groupBy("inventory_id")
                .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch")))
    return (per_copy.join(_copy_categories(t), "inventory_id")
            .groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("renters")))


def rental_hours_quantiles_by_category(t: Mapping[str, DataFrame],
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of hours kept per category.
    Columns: category, p50, p90."""
    kept = (distinct_rentals(t["rental"]).where(F.col("return_date").isNotNull())
            .select("inventory_id", kept_hours("rental_date", "return_date").alias("kept")))
    q = F.percentile_approx("kept", [0.5, 0.9], accuracy)
    return (kept.join(_copy_categories(t), "inventory_id")
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


EXACT_DISTINCT_RENTERS_SQL = """
select fc.category_name as category, cast(count(distinct r.customer_id) as double) as renters
from rental r join inventory i on i.inventory_id = r.inventory_id
join film_category fc on fc.film_id = i.film_id
group by fc.category_name
"""

KEPT_HOURS_SQL = """
select fc.category_name as category,
       (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0 as kept
from (select distinct * from rental where return_date is not null) r
join inventory i on i.inventory_id = r.inventory_id
join film_category fc on fc.film_id = i.film_id
"""
