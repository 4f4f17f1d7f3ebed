"""Deliveries add to what is stored; stopped ones leave no trace."""

import datetime as dt
from decimal import Decimal

import pytest

from rentlens.plans import deliveries
from rentlens.sources.stored import StoredTables


def deliver(spark, folder, students, rooms):
    deliveries.add_housing_delivery(
        spark, spark.createDataFrame(students, "id bigint, birthday string, name string, room bigint, sex string"),
        spark.createDataFrame(rooms, "id bigint, name string"), folder)
    return {name: sorted(map(tuple, rows.select("id", "name", "delivery").collect()))
            for name, rows in deliveries.stored_housing(spark, folder).items()}


# Made-up students and rooms.
ANN, BOB, EVE = (1, "2001-02-03", "Ann", 10, "F"), (2, None, "Bob", 11, "M"), (1, "2001-02-03", "Eve", 10, "F")
FIRST, SECOND = (10, "Room #10"), (11, None)


def test_rows_wait_for_their_room_and_stored_ones_stay(spark, scratch):
    assert deliver(spark, scratch, [ANN, BOB], [FIRST]) == {"rooms": [(10, "Room #10", 1)], "students": [(1, "Ann", 1)]}
    stored = deliver(spark, scratch, [EVE], [SECOND, FIRST, (10, "Other")])
    assert stored == {"rooms": [(10, "Room #10", 1), (11, None, 2)], "students": [(1, "Ann", 1)]}
    stored = deliver(spark, scratch, [ANN, BOB], [FIRST])
    assert stored["students"] == [(1, "Ann", 1), (2, "Bob", 3)]
    assert deliver(spark, scratch, [ANN, BOB], [FIRST]) == stored
    rejected = deliveries.rejected_housing(spark, scratch)
    assert sorted((r.id, r.name, r.delivery, list(r.reasons)) for r in rejected["students"].collect()) == [
        (1, "Eve", 2, ["id is stored"]), (2, "Bob", 1, ["unknown room"])]
    assert [(r.name, r.delivery) for r in rejected["rooms"].collect()] == [("Other", 2)]


def test_stopped_changes_are_never_seen(spark, scratch):
    tables = StoredTables(spark, scratch)
    one, two = spark.range(1), spark.range(2)
    stopped = tables.begin()
    stopped.add("numbers", two)
    assert tables.read("numbers", "id bigint").count() == 0
    change = tables.begin()
    assert change.add("numbers", one).count() == 1 and change.place == 1
    change.publish("first")
    assert tables.read("numbers").count() == 1 and tables.took("first")
    with pytest.raises(FileExistsError):
        stopped.publish()
    change = tables.begin()
    change.add("numbers", two)
    change.replace("others", two)
    change.publish()
    assert (tables.read("numbers").count(), tables.read("others").count()) == (3, 2)
    change = tables.begin()
    change.replace("numbers", one.where("false"))
    change.publish()
    assert tables.read("numbers").count() == 0 and tables.read("others").count() == 2
    with pytest.raises(FileNotFoundError):
        tables.read("unknown")


def test_a_delivery_reads_only_its_own_folders(spark, scratch):
    from rentlens.sources.stored import bucket, in_buckets_of
    stored = spark.range(1000).withColumn("bucket", bucket("id"))
    stored.write.partitionBy("bucket").parquet(f"{scratch}/t")
    near = in_buckets_of(spark.read.parquet(f"{scratch}/t"), spark.range(5, 6), "id")
    assert near.where("id = 5").count() == 1 and near.select("bucket").distinct().count() == 1
    assert "PartitionFilters: [isnotnull(bucket" in near._jdf.queryExecution().toString()


def test_returns_replace_rentals_and_payments_wait(spark, scratch):
    from rentlens.schemas import DDL
    from rentlens.sources.payments import PAYMENT_SCHEMA
    start, end, paid = dt.datetime(2022, 1, 5), dt.datetime(2022, 2, 3), dt.datetime(2022, 1, 6)
    ids = lambda column, *values: spark.createDataFrame([(value,) for value in values], f"{column} bigint")
    t = {"inventory": ids("inventory_id", 1, 2), "patron": ids("customer_id", 5), "staff": ids("staff_id", 9)}
    # Made-up rentals; the second names a copy that does not exist, the third comes a month late.
    rental = lambda key, copy, back=None: (key, start, copy, 5, back, 9, start)
    months = [(dt.date(2022, 1, 1), [rental(1, 1), rental(2, 77)], [(1, 5, 9, 1, 100, paid), (2, 5, 9, 3, 100, paid), (3, 5, 8, 1, 100, paid)]),
              (dt.date(2022, 2, 1), [rental(1, 1, end), rental(2, 77, end), rental(3, 2, end)], [(4, 5, 9, 2, 100, end)])]
    for month, rentals, payments in [*months, months[1]]:
        deliveries.add_rental_delivery(
            spark, spark.createDataFrame(rentals, DDL["rental"]),
            spark.createDataFrame([(*row[:4], Decimal(row[4]), row[5]) for row in payments], PAYMENT_SCHEMA), t, month, scratch)
        stored = deliveries.stored_rentals(spark, scratch)
        found = (sorted((r.rental_id, r.return_date, r.added.month, r.changed and r.changed.month) for r in stored["rental"].collect()),
                 sorted((r.payment_id, r.added.month) for r in stored["payment"].collect()))
        assert found == (([(1, None, 1, None)], [(1, 1)]) if month.month == 1 else
                         ([(1, end, 1, 2), (3, end, 2, None)], [(1, 1), (2, 2)]))


def test_rentals_and_payments_share_one_reading_of_stored_rentals(spark, scratch, monkeypatch):
    from rentlens.schemas import DDL
    from rentlens.sources.payments import PAYMENT_SCHEMA
    start, paid = dt.datetime(2022, 1, 5), dt.datetime(2022, 2, 6)
    ids = lambda column, value: spark.createDataFrame([(value,)], f"{column} bigint")
    t = {"inventory": ids("inventory_id", 1), "patron": ids("customer_id", 5), "staff": ids("staff_id", 9)}
    # Made-up rows: the payments name a stored rental twice, none, and one that never comes.
    rentals = [(1, start, 1, 5, None, 9, start)]
    payments = [(key, 5, 9, rental, Decimal(100), paid) for key, rental in ((1, 1), (1, 1), (2, None), (3, 77))]
    read, opened = StoredTables.read, []
    monkeypatch.setattr(StoredTables, "read", lambda tables, name, schema=None: opened.append(name) or read(tables, name, schema))
    for month, some, paying in ((1, rentals, []), (2, [], payments), (3, rentals, payments)):
        opened.clear()
        deliveries.add_rental_delivery(spark, spark.createDataFrame(some, DDL["rental"]),
                                       spark.createDataFrame(paying, PAYMENT_SCHEMA), t, dt.date(2022, month, 1), scratch)
        assert sorted(opened) == ["payment", "payment_waiting", "rental", "rental_rejected"]
    stored = deliveries.stored_rentals(spark, scratch)
    assert [(r.rental_id, r.added.month, r.changed) for r in stored["rental"].collect()] == [(1, 1, None)]
    assert sorted((r.payment_id, r.added.month) for r in stored["payment"].collect()) == [(1, 2), (2, 2)]
    assert [r.payment_id for r in read(StoredTables(spark, scratch), "payment_waiting").collect()] == [3]


def test_rows_are_not_shuffled_for_a_few_broken_references(spark):
    from rentlens.operators.validation import check_rentals
    from rentlens.schemas import DDL
    start = dt.datetime(2022, 1, 5)
    ids = lambda column, value: spark.createDataFrame([(value,)], f"{column} bigint")
    t = {"inventory": ids("inventory_id", 1), "patron": ids("customer_id", 5), "staff": ids("staff_id", 9)}
    # Made-up rentals: two share an id, and one names an unknown copy.
    rows = spark.createDataFrame([(key, start, copy, 5, back, 9, start) for key, copy, back in (
        (1, 1, None), (2, 77, None), (3, 1, start), (3, 77, start), (None, 1, start))], DDL["rental"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = check_rentals(rows, t, distinct=True, ahead=True).rows
        assert "hashpartitioning" not in checked._jdf.queryExecution().toString()
        found, expected = (sorted((str(r.rental_id), r.inventory_id, list(r.reasons)) for r in some.collect())
                           for some in (checked, check_rentals(rows, t).rows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == expected and len(found) == 5 and any("unknown inventory_id" in reasons for *_, reasons in found)
