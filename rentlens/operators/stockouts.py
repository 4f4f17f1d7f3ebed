"""How often all copies of a film were out at once, per store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import elapsed_micros, ntz
from rentlens.operators.common import distinct_rentals

PERIOD = (dt.date(2022, 1, 1), dt.date(2022, 8, 1))
DAY = 86400000000
#: Rentals are cut into pieces of this many days, so that no task holds a copy's whole history.
SLICE_DAYS = 28


def film_stockout_report(t: Mapping[str, DataFrame], period: tuple[dt.date, dt.date] = PERIOD) -> DataFrame:
    """Per film and store: copies held, the most of them out at once, and the
    seconds during which none was on the shelf.
    Columns: film_id, store_id, copies, peak_out, stockout_seconds."""
    start, stop = ntz(period[0]), (period[1] - period[0]).days * DAY
    taken = F.greatest(elapsed_micros(start, "rental_date"), F.lit(0))
    back = F.least(F.coalesce(elapsed_micros(start, "return_date"), F.lit(stop)), F.lit(stop))
    out = (distinct_rentals(t["rental"])
           .where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date")))
           .select("inventory_id", taken.alias("taken"), back.alias("back")).where("taken < back"))
    width = SLICE_DAYS * DAY
    first, last = (F.floor(c / width) for c in (F.col("taken"), F.col("back") - 1))
    out = out.withColumn("slice", F.explode(F.sequence(first, last))).select(
        "inventory_id", "slice", F.greatest("taken", F.col("slice") * width).alias("taken"),
        F.least("back", (F.col("slice") + 1) * width).alias("back"))

    # Overlapping rentals of a copy become one stretch: it starts where all earlier ones have ended.
    by_copy = Window.partitionBy("inventory_id", "slice").orderBy("taken", "back")
    reached = F.max("back").over(by_copy.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (out.withColumn("new", F.coalesce((F.col("taken") > reached).cast("int"), F.lit(1)))
                 .withColumn("stretch", F.sum("new").over(by_copy.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("inventory_id", "slice", "stretch").agg(F.min("taken").alias("taken"), F.max("back").alias("back")))

    held = t["inventory"].groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    changes = (stretches.join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id")
               .select("film_id", "store_id", "slice", F.inline(F.array(
                   F.struct(F.col("taken").alias("time"), F.lit(1).alias("change")),
                   F.struct(F.col("back").alias("time"), F.lit(-1).alias("change")))))
               .groupBy("film_id", "store_id", "slice", "time").agg(F.sum("change").alias("change")))
    by_film = Window.partitionBy("film_id", "store_id", "slice").orderBy("time")
    levels = changes.select(
        "film_id", "store_id", F.sum("change").over(by_film).alias("out"),
        (F.lead("time").over(by_film) - F.col("time")).alias("lasting"))
    lasting = levels.groupBy("film_id", "store_id", "out").agg(F.sum("lasting").alias("lasting"))
    found = held.join(lasting, ["film_id", "store_id"], "left").groupBy("film_id", "store_id", "copies").agg(
        F.max("out").alias("peak"), F.sum(F.when(F.col("out") == F.col("copies"), F.col("lasting"))).alias("micros"))
    return found.select("film_id", "store_id", "copies", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_out"),
                        F.floor(F.coalesce("micros", F.lit(0)) / 1000000).cast("bigint").alias("stockout_seconds"))


FILM_STOCKOUT_REPORT_SQL = """
with o as (select i.film_id, i.store_id, r.inventory_id,
                  greatest(epoch_us(r.rental_date), epoch_us(timestamp '2022-01-01')) as a,
                  least(coalesce(epoch_us(r.return_date), epoch_us(timestamp '2022-08-01')),
                        epoch_us(timestamp '2022-08-01')) as b
           from (select distinct * from rental) r join inventory i on i.inventory_id = r.inventory_id
           where r.return_date is null or r.return_date > r.rental_date),
v as (select * from o where a < b),
edges as (select film_id, store_id, a as moment from v union select film_id, store_id, b from v),
parts as (select *, lead(moment) over (partition by film_id, store_id order by moment) as until from edges),
levels as (select p.film_id, p.store_id, p.moment, p.until, count(distinct v.inventory_id) as out
           from parts p join v on v.film_id = p.film_id and v.store_id = p.store_id and v.a <= p.moment and v.b > p.moment
           group by all),
held as (select film_id, store_id, count(*) as copies from inventory group by all)
select h.film_id, h.store_id, h.copies, coalesce(max(l.out), 0) as peak_out,
       cast(coalesce(sum(l.until - l.moment) filter (where l.out = h.copies), 0) // 1000000 as bigint) as stockout_seconds
from held h left join levels l on l.film_id = h.film_id and l.store_id = h.store_id
group by h.film_id, h.store_id, h.copies
"""
