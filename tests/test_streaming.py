import os

import pytest
from pyspark.sql import functions as F

from rentlens.operators import revenue, stock
from rentlens.sources import payments
from rentlens.sources.stored import StoredTable
from rentlens.sources.tables import load_tables
from rentlens.streaming import payments as payment_stream
from rentlens.streaming import revenue as revenue_stream
from rentlens.streaming import stock as stock_stream
from rentlens.streaming import students as student_stream
from rentlens.streaming.common import run_to_end


def _split(df, order, n, path):
    parts = df.repartitionByRange(n, order).withColumn("_p", F.spark_partition_id())
    parts.write.partitionBy("_p").parquet(f"{path}/all")
    return [f"{path}/all/_p={i}" for i in range(n)]


def _feed(spark, part, source, i):
    """Add one more file of rows to the stream's folder."""
    spark.read.parquet(part).coalesce(1).write.mode("append").parquet(source)


def test_stock_stream_resumes_without_double_counting(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    parts = _split(t["rental"], "rental_id", 4, scratch)
    source = f"{scratch}/source"
    for i in (0, 1):
        _feed(spark, parts[i], source, i)
    args = (spark, source, f"{scratch}/out", f"{scratch}/ckpt")
    run_to_end(stock_stream.start_stock_stream(*args))
    for i in (2, 3):
        _feed(spark, parts[i], source, i)
    run_to_end(stock_stream.start_stock_stream(*args))
    run_to_end(stock_stream.start_stock_stream(*args))
    got = stock_stream.shelf_state(spark, t["inventory"], f"{scratch}/out")
    expected = stock.inventory_in_stock(t)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_revenue_stream_matches_batch_and_ignores_repeats(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    parts = _split(t["payment"], "payment_id", 3, scratch)
    source = f"{scratch}/source"
    categories = revenue_stream.store_rental_categories(spark, t, f"{scratch}/map")
    args = (spark, source, categories, f"{scratch}/totals", f"{scratch}/ckpt")
    for i, part in enumerate(parts + parts[:1]):
        _feed(spark, part, source, i)
        run_to_end(revenue_stream.start_revenue_stream(*args))
    got = revenue_stream.StoredTable(spark, f"{scratch}/totals").read()
    expected = revenue.sales_by_film_category(t)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_payment_stream_routes_like_batch(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    parts = _split(t["payment"], "payment_id", 3, scratch)
    source = f"{scratch}/source"
    for i, part in enumerate(parts):
        _feed(spark, part, source, i)
    got = payment_stream.payment_stream_monthly_partition(spark, source, f"{scratch}/work")
    expected = payments.partition_payments_by_month(spark, t["payment"], f"{scratch}/b")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop after the output's commit, but before its own, would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_survive_a_stop_before_their_checkpoint_commits(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    categories = revenue_stream.store_rental_categories(spark, t, f"{scratch}/map")
    students = t["students"].select([F.col(c).cast("string") for c in t["students"].columns])
    streams = {
        "rental": (lambda d: stock_stream.start_stock_stream(spark, f"{d}/in", f"{d}/out", f"{d}/checkpoint", 1),
                   lambda d: stock_stream.shelf_state(spark, t["inventory"], f"{d}/out"), stock.inventory_in_stock(t)),
        "payment": (lambda d: revenue_stream.start_revenue_stream(spark, f"{d}/in", categories, f"{d}/out",
                                                                  f"{d}/checkpoint", 1),
                    lambda d: StoredTable(spark, f"{d}/out").read(), revenue.sales_by_film_category(t)),
        "routed": (lambda d: payment_stream.start_payment_routing(spark, f"{d}/in", f"{d}/out",
                                                                  f"{d}/checkpoint", 1),
                   lambda d: payments.stored_payments(spark, f"{d}/out"),
                   payments.route_by_month(t["payment"])[0]),
        "students": (lambda d: student_stream.start_student_ingest(spark, f"{d}/in", d, 1),
                     lambda d: StoredTable(spark, f"{d}/seen").read().drop("unreadable").distinct(),
                     t["students"].distinct()),
    }
    for name, (start, result, expected) in streams.items():
        folder, rows = f"{scratch}/{name}", students if name == "students" else t["payment" if name == "routed" else name]
        halves = rows.randomSplit([0.5, 0.5], seed=3)
        fmt = "json" if name == "students" else "parquet"
        halves[0].coalesce(1).write.format(fmt).save(f"{folder}/in")
        run_to_end(start(folder))
        _forget_last_commit(f"{folder}/checkpoint")
        run_to_end(start(folder))
        halves[1].coalesce(1).write.format(fmt).mode("append").save(f"{folder}/in")
        run_to_end(start(folder))
        assert _rows(result(folder)) == _rows(expected), name


def test_a_second_payment_stream_adds_to_the_same_table(spark, sf_small, scratch):
    payment = load_tables(spark, sf_small)["payment"]
    for i, half in enumerate(payment.randomSplit([0.5, 0.5], seed=1)):
        half.write.parquet(f"{scratch}/in{i}")
        run_to_end(payment_stream.start_payment_routing(
            spark, f"{scratch}/in{i}", f"{scratch}/table", f"{scratch}/checkpoint{i}"))
    stored = payments.stored_payments(spark, f"{scratch}/table")
    assert _rows(stored) == _rows(payments.route_by_month(payment)[0])


def test_totals_of_another_stream_are_not_replaced(spark, sf_small, scratch):
    t = load_tables(spark, sf_small)
    t["payment"].write.parquet(f"{scratch}/in")
    categories = revenue_stream.store_rental_categories(spark, t, f"{scratch}/map")
    start = lambda n: revenue_stream.start_revenue_stream(spark, f"{scratch}/in", categories, f"{scratch}/totals",
                                                          f"{scratch}/checkpoint{n}")
    run_to_end(start(1))
    with pytest.raises(Exception, match="another stream"):
        run_to_end(start(2))


def test_each_rejected_student_is_quarantined_once_with_reasons(spark, scratch):
    # Made-up records: three versions of one id, a room that is no number, and a good record.
    records = [("1", "2001-01-01", "a", "1"), ("1", "2001-01-01", "b", "1"), ("1", "2001-01-01", "c", "1"),
               ("2", "2001-01-01", "d", "seven"), ("3", "2001-01-01", "e", "1")]
    rooms = spark.createDataFrame([(1, "Room #1")], "id bigint, name string")
    for record in records:
        (spark.createDataFrame([record], "id string, birthday string, name string, room string")
         .withColumn("sex", F.lit("F")).write.mode("append").json(f"{scratch}/in"))
        admitted = student_stream.student_stream_ingest(spark, f"{scratch}/in", rooms, f"{scratch}/work")
    assert [r.id for r in admitted.collect()] == [3]
    rejected = StoredTable(spark, f"{scratch}/work/quarantine").read()
    assert sorted((r.id, r.name, tuple(r.reasons)) for r in rejected.collect()) == [
        (1, "a", ("duplicate id",)), (1, "b", ("duplicate id",)), (1, "c", ("duplicate id",)),
        (2, "d", ("unreadable room: seven",))]


def test_a_batch_reads_only_the_stored_months_it_touches(spark, sf_small, scratch):
    payment = load_tables(spark, sf_small)["payment"]
    payments.partition_payments_by_month(spark, payment, f"{scratch}/t")
    batch = payments.route_by_month(payment.where("month(payment_date) = 3"))[0]
    near = payments._stored_around(payments.stored_payments(spark, f"{scratch}/t"), batch)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1].split("]")[0]
    assert {r.month.month for r in near.select("month").distinct().collect()} == {3}
