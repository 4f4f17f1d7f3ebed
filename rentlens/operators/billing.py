"""Money owed and paid: balances, late fees, rewards and customer summaries.

Charges and payments are aggregated per customer separately and only then
joined to ``patron``; payments are never joined to rentals before summing,
since ``payment.rental_id`` repeats and would multiply the fees.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import days_late, month_end, ntz
from rentlens.operators.common import distinct_payments, distinct_rentals

MONEY = "decimal(18,2)"


def _ts(value) -> F.Column:
    return ntz(value)


def rental_charges(t: Mapping[str, DataFrame], rentals: DataFrame) -> DataFrame:
    """Per rental: the film's rate as fee and the late fee (1.00 per whole
    day beyond the rental duration, only once returned)."""
    films = (t["inventory"].select("inventory_id", "film_id")
             .join(t["film"].select("film_id", "rental_rate", "rental_duration"), "film_id"))
    late = F.when(F.col("return_date").isNotNull(),
                  days_late("rental_date", "return_date", "rental_duration")).otherwise(F.lit(0))
    return rentals.join(films, "inventory_id").select(
        "rental_id", "customer_id", "rental_date",
        F.col("rental_rate").alias("fee"), late.alias("late_days"))


def customer_balance(t: Mapping[str, DataFrame], effective_date,
                     customer_id: int | None = None) -> DataFrame:
    """Each customer's balance at ``effective_date``: rental fees plus late
    fees minus payments, each counted at or before that time.
    Columns: customer_id, balance."""
    at = _ts(effective_date)
    rentals = distinct_rentals(t["rental"]).where(F.col("rental_date") <= at)
    payments = distinct_payments(t["payment"]).where(F.col("payment_date") <= at)
    customers = t["patron"].select("customer_id")
    if customer_id is not None:
        rentals = rentals.where(F.col("customer_id") == customer_id)
        payments = payments.where(F.col("customer_id") == customer_id)
        customers = customers.where(F.col("customer_id") == customer_id)
    charges = (rental_charges(t, rentals).groupBy("customer_id")
               .agg(F.sum("fee").alias("fees"), F.sum("late_days").alias("late_days")))
    paid = payments.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    balance = (F.coalesce(F.col("fees"), F.lit(0)) + F.coalesce(F.col("late_days"), F.lit(0))
               - F.coalesce(F.col("paid"), F.lit(0)))
    return (customers.join(charges, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", balance.cast(MONEY).alias("balance")))


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def monthly_customer_balances(t: Mapping[str, DataFrame],
                              first_month: dt.date = dt.date(2022, 1, 1),
                              last_month: dt.date = dt.date(2022, 7, 1)) -> DataFrame:
    """Every customer's balance at the end of each month in the range.

    Charges and payments are bucketed by month (earlier activity falls in
    the first month), then accumulated along each customer's months.
    Columns: customer_id, month_end, balance.
    """
    months = month_starts(first_month, last_month)
    start, stop = months[0], (months[-1].replace(day=28) + dt.timedelta(days=4)).replace(day=1)

    def bucket(ts: str) -> F.Column:
        return F.greatest(F.trunc(F.to_date(ts), "MM"), F.lit(start))

    rentals = distinct_rentals(t["rental"]).where(F.col("rental_date") < _ts(stop))
    charges = (rental_charges(t, rentals)
               .groupBy("customer_id", bucket("rental_date").alias("month"))
               .agg((F.sum("fee") + F.sum("late_days")).alias("charged")))
    paid = (distinct_payments(t["payment"]).where(F.col("payment_date") < _ts(stop))
            .groupBy("customer_id", bucket("payment_date").alias("month"))
            .agg(F.sum("amount").alias("paid")))
    grid = t["patron"].select("customer_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    change = F.coalesce(F.col("charged"), F.lit(0)) - F.coalesce(F.col("paid"), F.lit(0))
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (grid.join(charges, ["customer_id", "month"], "left")
            .join(paid, ["customer_id", "month"], "left")
            .select("customer_id", F.last_day("month").alias("month_end"),
                    F.sum(change).over(running).cast(MONEY).alias("balance")))


def rewards_report(t: Mapping[str, DataFrame], min_purchases: int, min_amount,
                   as_of: dt.date | None = None) -> DataFrame:
    """Customers whose payment count and total in the calendar month three
    months before ``as_of`` are both strictly above the minimums.
    Returns full ``patron`` rows."""
    if not min_purchases:
        raise ValueError("minimum monthly purchases must be given and non-zero")
    if not min_amount:
        raise ValueError("minimum monthly amount must be given and non-zero")
    as_of = as_of or dt.date.today()
    month = as_of.replace(day=1)
    for _ in range(3):
        month = (month - dt.timedelta(days=1)).replace(day=1)
    following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    start = dt.datetime.combine(month, dt.time())
    stop = dt.datetime.combine(following, dt.time())
    qualifying = (distinct_payments(t["payment"])
                  .where((F.col("payment_date") >= _ts(start)) & (F.col("payment_date") < _ts(stop)))
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                  .where((F.col("n") > F.lit(int(min_purchases)))
                         & (F.col("total") > F.lit(Decimal(str(min_amount))))))
    return t["patron"].join(qualifying.select("customer_id"), "customer_id", "left_semi")


def late_fees_per_rental(t: Mapping[str, DataFrame]) -> DataFrame:
    """Days kept beyond the film's rental duration and the fee owed, for
    every returned rental. Columns: rental_id, customer_id, days_late, late_fee."""
    returned = distinct_rentals(t["rental"]).where(F.col("return_date").isNotNull())
    charges = rental_charges(t, returned)
    return charges.select("rental_id", "customer_id", F.col("late_days").alias("days_late"),
                          (F.col("late_days") * F.lit(Decimal("1.00"))).cast(MONEY).alias("late_fee"))


def customer_rental_summary(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per customer: rentals, copies still held and payments made.
    Columns: customer_id, rentals, open, paid."""
    rentals = (distinct_rentals(t["rental"]).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.count(F.when(F.col("return_date").isNull(), F.lit(1))).alias("open")))
    paid = distinct_payments(t["payment"]).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return (t["patron"].select("customer_id")
            .join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("rentals"), F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce(F.col("open"), F.lit(0)).cast("bigint").alias("open"),
                    F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY).alias("paid")))


def rental_month_end(t: Mapping[str, DataFrame]) -> DataFrame:
    """Last day of the month of each rental's start and return.
    Columns: rental_id, month_end, return_month_end."""
    return distinct_rentals(t["rental"]).select(
        "rental_id", month_end("rental_date").alias("month_end"),
        month_end("return_date").alias("return_month_end"))


_CHARGES_SQL = """
  select r.customer_id, r.rental_date, f.rental_rate as fee,
         case when r.return_date is null then 0
              when epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000 > 0
              then floor((epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) / 86400000000)
              else 0 end as late_days
  from (select distinct * from rental) r
  join inventory i on i.inventory_id = r.inventory_id
  join film f on f.film_id = i.film_id"""

CUSTOMER_BALANCE_SQL = f"""
with c as ({_CHARGES_SQL}),
ch as (select customer_id, sum(fee) + sum(late_days) as charged from c
       where rental_date <= timestamp '2022-05-15 12:00:00' group by customer_id),
pa as (select customer_id, sum(amount) as paid from (select distinct * from payment)
       where payment_date <= timestamp '2022-05-15 12:00:00' group by customer_id)
select p.customer_id, cast(coalesce(ch.charged, 0) - coalesce(pa.paid, 0) as decimal(18,2)) as balance
from patron p left join ch on ch.customer_id = p.customer_id left join pa on pa.customer_id = p.customer_id
"""

MONTHLY_CUSTOMER_BALANCES_SQL = f"""
with c as ({_CHARGES_SQL}),
m as (select cast(unnest(generate_series(date '2022-02-01', date '2022-08-01', interval 1 month)) as date) as next_month),
ch as (select p.customer_id, m.next_month, sum(c.fee) + sum(c.late_days) as charged
       from patron p cross join m join c on c.customer_id = p.customer_id and c.rental_date < m.next_month
       group by 1, 2),
pa as (select p.customer_id, m.next_month, sum(x.amount) as paid
       from patron p cross join m join (select distinct * from payment) x
         on x.customer_id = p.customer_id and x.payment_date < m.next_month
       group by 1, 2)
select p.customer_id, cast(m.next_month - interval 1 day as date) as month_end,
       cast(coalesce(ch.charged, 0) - coalesce(pa.paid, 0) as decimal(18,2)) as balance
from patron p cross join m
left join ch on ch.customer_id = p.customer_id and ch.next_month = m.next_month
left join pa on pa.customer_id = p.customer_id and pa.next_month = m.next_month
"""

REWARDS_REPORT_SQL = """
select * from patron where customer_id in (
  select customer_id from (select distinct * from payment)
  where payment_date >= timestamp '2022-05-01' and payment_date < timestamp '2022-06-01'
  group by customer_id having count(*) > 5 and sum(amount) > 20.00)
"""

LATE_FEES_PER_RENTAL_SQL = """
with r as (select distinct * from rental where return_date is not null),
x as (select r.rental_id, r.customer_id,
             epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000 as excess
      from r join inventory i on i.inventory_id = r.inventory_id join film f on f.film_id = i.film_id)
select rental_id, customer_id,
       cast(case when excess > 0 then floor(excess / 86400000000) else 0 end as bigint) as days_late,
       cast(case when excess > 0 then floor(excess / 86400000000) else 0 end as decimal(18,2)) as late_fee
from x
"""

CUSTOMER_RENTAL_SUMMARY_SQL = """
with r as (select customer_id, count(*) as rentals, count(*) filter (where return_date is null) as open
           from (select distinct * from rental) group by customer_id),
pa as (select customer_id, sum(amount) as paid from (select distinct * from payment) group by customer_id)
select p.customer_id, coalesce(r.rentals, 0) as rentals, coalesce(r.open, 0) as open,
       cast(coalesce(pa.paid, 0) as decimal(18,2)) as paid
from patron p left join r on r.customer_id = p.customer_id left join pa on pa.customer_id = p.customer_id
"""

RENTAL_MONTH_END_SQL = """
select distinct rental_id, last_day(rental_date) as month_end, last_day(return_date) as return_month_end
from rental
"""
