"""Holders of copies from events in every order, over restarts."""

import datetime as dt
import random

import pytest

from rentlens.sources.stored import Change, StoredTables
from rentlens.streaming import holders
from rentlens.streaming.common import run_to_end
from rentlens.streaming.holders import EVENTS, copy_holders, start_holder_stream

DAY = lambda n: dt.datetime(2022, 1, n)
# Made-up rentals: id, copy, customer, start, return.
RENTALS = [(1, 1, 10, DAY(1), DAY(3)), (2, 1, 11, DAY(4), None), (3, 2, 10, DAY(2), DAY(1)), (4, 3, 12, DAY(5), None),
           (5, 3, 13, DAY(5), None), (6, 3, 14, DAY(9), DAY(11)), (7, 99, 10, DAY(1), None)]
HELD = [(1, 11, DAY(4)), (2, None, None), (3, 13, DAY(5)), (4, None, None)]


def test_order_repeats_and_restarts_change_nothing(spark, scratch, monkeypatch):
    events = [("rented", *row[:4]) for row in RENTALS] + [("returned", row[0], None, None, row[4]) for row in RENTALS if row[4]]
    random.Random(8).shuffle(events)
    inventory = spark.createDataFrame([(copy,) for copy in (1, 2, 3, 4)], "inventory_id bigint")
    args = (spark, f"{scratch}/events", f"{scratch}/store", f"{scratch}/checkpoint")
    publish, stopped = Change.publish, []

    def stop_once_before_and_once_after(change, label=None):
        if len(stopped) == 1:
            publish(change, label)
        if len(stopped) < 2:
            stopped.append(label)
            raise RuntimeError("stopped for the test")
        publish(change, label)

    monkeypatch.setattr(Change, "publish", stop_once_before_and_once_after)
    for part in (events[:5], events[5:], events[3:8]):
        spark.createDataFrame(part, EVENTS).coalesce(1).write.mode("append").parquet(args[1])
        while len(stopped) < 2:
            with pytest.raises(Exception, match="stopped for the test"):
                run_to_end(start_holder_stream(*args))
        run_to_end(start_holder_stream(*args))
    assert sorted(map(tuple, copy_holders(spark, inventory, args[2]).collect())) == HELD


def test_the_copies_of_a_batch_are_found_once(spark, scratch, monkeypatch):
    plans, choose = [], holders.in_buckets_of

    def seen(stored, copies, id_col):
        plans.append(copies._jdf.queryExecution().toString())
        return choose(stored, copies, id_col)

    monkeypatch.setattr(holders, "in_buckets_of", seen)
    tables = StoredTables(spark, scratch)
    # The last batch, made up like the others, has a return without its rental.
    for label, rows in (("a", [(1, 1, 10, DAY(1), False), (2, 2, 11, DAY(2), False)]), ("b", [(1, 1, 10, DAY(1), True)]),
                        ("c", [(3, None, None, None, True)])):
        holders._store_batch(tables, spark.createDataFrame(
            rows, "rental_id bigint, inventory_id bigint, customer_id bigint, since timestamp_ntz, returned boolean"), label)
    assert len(plans) == 3 and not any("FileScan" in plan for plan in plans)
    inventory = spark.createDataFrame([(1,), (2,)], "inventory_id bigint")
    assert sorted(map(tuple, copy_holders(spark, inventory, scratch).collect())) == [(1, None, None), (2, 11, DAY(2))]
