"""Customer accounts entry by entry, and balances per home store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import days_late, elapsed_micros, ntz
from rentlens.operators.billing import MONEY, month_starts, rental_charges
from rentlens.operators.common import distinct_payments, distinct_rentals


def account_entries(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every fee, late fee and payment of known customers, payments being negative.
    Columns: customer_id, entry_time, kind, ref_id, amount."""
    films = (t["inventory"].select("inventory_id", "film_id")
             .join(t["film"].select("film_id", "rental_rate", "rental_duration"), "film_id"))
    late = days_late("rental_date", "return_date", "rental_duration")

    def entry(time: str, kind: str, amount: Column) -> Column:
        return F.struct(F.col(time).alias("entry_time"), F.lit(kind).alias("kind"), amount.cast(MONEY).alias("amount"))

    charges = distinct_rentals(t["rental"]).join(films, "inventory_id").select(
        "customer_id", F.col("rental_id").alias("ref_id"), F.inline(F.array_compact(F.array(
            entry("rental_date", "fee", F.col("rental_rate")),
            F.when(late > 0, entry("return_date", "late_fee", late))))))
    paid = distinct_payments(t["payment"]).select(
        "customer_id", F.col("payment_id").alias("ref_id"), F.col("payment_date").alias("entry_time"),
        F.lit("payment").alias("kind"), (-F.col("amount")).cast(MONEY).alias("amount"))
    return charges.unionByName(paid).join(t["patron"].select("customer_id"), "customer_id", "left_semi")


def _running_balance(entries: DataFrame, time: str, *order: str, customers: DataFrame | None = None) -> DataFrame:
    """entries with balance: the customer's amounts up to and including each, by time and the columns of order.

    Without order, entries of the same time count together. With customers, only theirs are returned.
    Amounts are summed within each day. The last entry of a day has its total, and the totals of the days
    before open the next one, so no task orders all entries of a customer or holds a sum for each of its own.
    """
    entries = entries.withColumn("day", F.to_date(time))
    by_time = Window.partitionBy("customer_id", "day").orderBy(time, *order)
    frame = by_time.rowsBetween if order else by_time.rangeBetween
    entries = entries.withColumns({
        "within_day": F.sum("amount").over(frame(Window.unboundedPreceding, Window.currentRow)),
        "ends_day": F.lead(F.lit(True)).over(by_time).isNull()})
    totals = entries.where("ends_day").select("customer_id", "day", "within_day")
    if customers is not None:
        totals = totals.join(customers, "customer_id", "left_semi")
    days_before = (Window.partitionBy("customer_id").orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, -1))
    opening = totals.select("customer_id", "day", F.coalesce(F.sum("within_day").over(days_before), F.lit(0)).alias("opening"))
    return (entries.join(opening, ["customer_id", "day"])
            .withColumn("balance", (F.col("opening") + F.col("within_day")).cast(MONEY))
            .drop("day", "within_day", "ends_day", "opening"))


def customer_account_statement(t: Mapping[str, DataFrame]) -> DataFrame:
    """Fees, late fees and payments of every customer in order of time.
    Columns: customer_id, entry_time, kind, ref_id, amount, balance."""
    return _running_balance(account_entries(t), "entry_time", "kind", "ref_id").select(
        "customer_id", "entry_time", "kind", "ref_id", "amount", "balance")


def balances_at(t: Mapping[str, DataFrame], requests: DataFrame, time: str) -> DataFrame:
    """The balance of many customers, each at a time of its own: requests with a column balance.

    requests has customer_id and the named time column. A balance is that of ``customer_balance``
    at that time: what is dated exactly then counts, and a rental's late fees count with the rental.
    Requests without a time or of unknown customers are left out.

    Requests join the entries as rows without an amount, so one running sum answers all of them.
    """
    charges = rental_charges(t, distinct_rentals(t["rental"])).select(
        "customer_id", F.col("rental_date").alias("time"), (F.col("fee") + F.col("late_days")).cast(MONEY).alias("amount"))
    paid = distinct_payments(t["payment"]).select(
        "customer_id", F.col("payment_date").alias("time"), (-F.col("amount")).cast(MONEY).alias("amount"))
    asked = requests.where(F.col(time).isNotNull()).select(
        "customer_id", F.col(time).alias("time"), F.lit(0).cast(MONEY).alias("amount"), F.struct("*").alias("request"))
    entries = charges.unionByName(paid).unionByName(asked, allowMissingColumns=True)
    others = [c for c in requests.columns if c not in ("customer_id", time)]
    return _running_balance(entries, "time", customers=t["patron"].select("customer_id")).where("request IS NOT NULL").select(
        *[F.col("request")[c].alias(c) for c in ("customer_id", time, *others)], "balance")


def balance_at_each_rental(t: Mapping[str, DataFrame]) -> DataFrame:
    """What each customer owed at the moment of each rental, that rental's fee included.
    Columns: rental_id, customer_id, rental_date, balance."""
    rentals = distinct_rentals(t["rental"]).select("rental_id", "customer_id", "rental_date")
    return balances_at(t, rentals, "rental_date").select("rental_id", "customer_id", "rental_date", "balance")


def open_charges(t: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Charges still owed at ``as_of`` after each customer's payments settled the oldest first.
    Columns: customer_id, kind, ref_id, amount, owed, days_open.

    Refunds lower what was paid; a customer whose refunds exceed the payments has settled nothing.
    """
    entries = account_entries(t).where(F.col("entry_time") <= ntz(as_of))
    paid = entries.where("kind = 'payment'").groupBy("customer_id").agg(F.greatest(-F.sum("amount"), F.lit(0)).alias("paid"))
    charges = _running_balance(entries.where("kind != 'payment'"), "entry_time", "kind", "ref_id")
    rest = F.least("amount", F.col("balance") - F.coalesce("paid", F.lit(0))).cast(MONEY)
    open_for = elapsed_micros("entry_time", ntz(as_of)) / F.lit(86_400_000_000)
    return charges.join(paid, "customer_id", "left").withColumn("owed", rest).where("owed > 0").select(
        "customer_id", "kind", "ref_id", "amount", "owed", F.floor(open_for).cast("bigint").alias("days_open"))


def balance_at_month_end_by_store(t: Mapping[str, DataFrame], first_month: dt.date = dt.date(2022, 1, 1),
                                  last_month: dt.date = dt.date(2022, 7, 1)) -> DataFrame:
    """Charges, payments and balances of each store's own customers, and the
    revenue of its copies, from the first record to each month's end.
    Columns: store_id, month_end, charges, paid, balance, revenue."""
    months = month_starts(first_month, last_month)
    stop = (months[-1].replace(day=28) + dt.timedelta(days=4)).replace(day=1)

    def month_of(time: str) -> Column:
        return F.greatest(F.trunc(F.to_date(time), "MM"), F.lit(months[0])).alias("month")

    # Summed per customer or copy before its store is attached.
    payments = distinct_payments(t["payment"]).where(F.col("payment_date") < ntz(stop))
    rentals = distinct_rentals(t["rental"])
    home = t["patron"].select("customer_id", "store_id")
    charged = (rental_charges(t, rentals.where(F.col("rental_date") < ntz(stop)))
               .groupBy("customer_id", month_of("rental_date")).agg(F.sum(F.col("fee") + F.col("late_days")).alias("sum"))
               .join(home, "customer_id").select("store_id", "month", F.lit("charges").alias("kind"), "sum"))
    paid = (payments.groupBy("customer_id", month_of("payment_date")).agg(F.sum("amount").alias("sum"))
            .join(home, "customer_id").select("store_id", "month", F.lit("paid").alias("kind"), "sum"))
    revenue = (payments.groupBy("rental_id", month_of("payment_date")).agg(F.sum("amount").alias("sum"))
               .join(rentals.select("rental_id", "inventory_id"), "rental_id")
               .groupBy("inventory_id", "month").agg(F.sum("sum").alias("sum"))
               .join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
               .select("store_id", "month", F.lit("revenue").alias("kind"), "sum"))
    changes = (charged.unionByName(paid).unionByName(revenue).groupBy("store_id", "month")
               .pivot("kind", ["charges", "paid", "revenue"]).agg(F.sum("sum")))
    stores = home.select("store_id").union(t["inventory"].select("store_id")).distinct()
    so_far = Window.partitionBy("store_id").orderBy("month")
    totals = {kind: F.coalesce(F.sum(kind).over(so_far), F.lit(0)).cast(MONEY) for kind in ("charges", "paid", "revenue")}
    return (stores.withColumn("month", F.explode(F.array(*map(F.lit, months))))
            .join(changes, ["store_id", "month"], "left").withColumns(totals)
            .select("store_id", F.last_day("month").alias("month_end"), "charges", "paid",
                    (F.col("charges") - F.col("paid")).cast(MONEY).alias("balance"), "revenue"))


_ENTRIES_SQL = """
with r as (select distinct * from rental),
x as (select r.*, f.rental_rate,
             (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 86400000000 - f.rental_duration as late
      from r join inventory i on i.inventory_id = r.inventory_id join film f on f.film_id = i.film_id),
p as (select distinct * from payment),
e as (select customer_id, rental_date as entry_time, 'fee' as kind, rental_id as ref_id,
             cast(rental_rate as decimal(18,2)) as amount from x
      union all select customer_id, return_date, 'late_fee', rental_id, cast(late as decimal(18,2)) from x where late > 0
      union all select customer_id, payment_date, 'payment', payment_id, cast(-amount as decimal(18,2)) from p)
"""

CUSTOMER_ACCOUNT_STATEMENT_SQL = _ENTRIES_SQL + """
select customer_id, entry_time, kind, ref_id, amount,
       cast(sum(amount) over (partition by customer_id order by entry_time, kind, ref_id) as decimal(18,2)) as balance
from e where customer_id in (select customer_id from patron)
"""

BALANCE_AT_EACH_RENTAL_SQL = """
with r as (select distinct * from rental),
e as (select r.customer_id, r.rental_date as moment, null as rental_id,
             f.rental_rate + coalesce(greatest(0, (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 86400000000
                                                  - f.rental_duration), 0) as amount
      from r join inventory i on i.inventory_id = r.inventory_id join film f on f.film_id = i.film_id
      union all select customer_id, payment_date, null, -amount from (select distinct * from payment)
      union all select customer_id, rental_date, rental_id, 0 from r),
b as (select *, sum(amount) over (partition by customer_id order by moment range between unbounded preceding and current row)
             as balance from e)
select rental_id, customer_id, moment as rental_date, cast(balance as decimal(18,2)) as balance
from b where rental_id is not null and customer_id in (select customer_id from patron)
"""

OPEN_CHARGES_SQL = _ENTRIES_SQL + """,
k as (select * from e where entry_time <= timestamp '2022-07-31' and customer_id in (select customer_id from patron)),
paid as (select customer_id, greatest(0, -sum(amount)) as paid from k where kind = 'payment' group by customer_id),
c as (select *, sum(amount) over (partition by customer_id order by entry_time, kind, ref_id) as so_far
      from k where kind <> 'payment'),
o as (select c.*, least(c.amount, c.so_far - coalesce(paid.paid, 0)) as owed from c left join paid using (customer_id))
select customer_id, kind, ref_id, amount, cast(owed as decimal(18,2)) as owed,
       (epoch_us(timestamp '2022-07-31') - epoch_us(entry_time)) // 86400000000 as days_open
from o where owed > 0
"""

BALANCE_AT_MONTH_END_BY_STORE_SQL = """
with r as (select distinct * from rental), p as (select distinct * from payment),
m as (select cast(unnest(generate_series(date '2022-02-01', date '2022-08-01', interval 1 month)) as date) as stop),
s as (select store_id from patron union select store_id from inventory),
x as (select c.store_id, r.rental_date,
             f.rental_rate + coalesce(greatest(0, (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 86400000000
                                                  - f.rental_duration), 0) as charge
      from r join inventory i on i.inventory_id = r.inventory_id join film f on f.film_id = i.film_id
      join patron c on c.customer_id = r.customer_id),
y as (select c.store_id, p.payment_date, p.amount from p join patron c on c.customer_id = p.customer_id),
z as (select i.store_id, p.payment_date, p.amount from p join r on r.rental_id = p.rental_id
      join inventory i on i.inventory_id = r.inventory_id),
w as (select s.store_id, m.stop,
             coalesce((select sum(charge) from x where x.store_id = s.store_id and x.rental_date < m.stop), 0) as charges,
             coalesce((select sum(amount) from y where y.store_id = s.store_id and y.payment_date < m.stop), 0) as paid,
             coalesce((select sum(amount) from z where z.store_id = s.store_id and z.payment_date < m.stop), 0) as revenue
      from s cross join m)
select store_id, cast(stop - interval 1 day as date) as month_end, cast(charges as decimal(18,2)) as charges,
       cast(paid as decimal(18,2)) as paid, cast(charges - paid as decimal(18,2)) as balance,
       cast(revenue as decimal(18,2)) as revenue
from w
"""
