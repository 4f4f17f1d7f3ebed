import datetime as dt
import os
from decimal import Decimal

import pytest

from rentlens.sources import payments, records
from rentlens.sources.stored import StoredTable


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_student_records_from_array_object_and_lines(spark, scratch):
    _write(f"{scratch}/docs/a.json",
           '[{"id": "1", "birthday": "2001-02-03", "name": " Ann ", "room": "5", "sex": "f"},\n'
           ' {"id": "bad", "birthday": "2001-02-30", "room": "x"},\n'
           ' {"id": "1", "birthday": "2001-02-03", "name": " Ann ", "room": "5", "sex": "f"}]')
    _write(f"{scratch}/docs/b.json", '{"id": "2", "birthday": "", "name": null, "sex": "M"}')
    _write(f"{scratch}/lines/c.jsonl",
           '{"id": "3", "birthday": " 1999-12-31T08:30:00 "}\n{"id": "4", "birthday": "31/02/2001"}\n')
    raw = records.read_json_records(spark, records.string_schema(records.STUDENT_FIELDS),
                                    documents=f"{scratch}/docs", lines=f"{scratch}/lines")
    got = sorted((tuple(r) for r in records.normalize_student_records(raw).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [
        (1, dt.datetime(2001, 2, 3), " Ann ", 5, "f", []),
        (1, dt.datetime(2001, 2, 3), " Ann ", 5, "f", []),
        (2, None, None, None, "M", []),
        (3, dt.datetime(1999, 12, 31, 8, 30), None, None, None, []),
        (4, None, None, None, None, ["birthday"]),
        (None, None, None, None, None, ["id", "birthday", "room"]),
    ]


def test_room_records_flag_bad_ids(spark, scratch):
    _write(f"{scratch}/r.json", '[{"id": "7", "name": " room #7"}, {"id": "seven"}, {"name": "x"}]')
    raw = records.read_json_records(spark, records.string_schema(records.ROOM_FIELDS),
                                    documents=f"{scratch}/r.json")
    got = {tuple(r) for r in records.normalize_room_records(raw).collect()}
    assert got == {(7, " room #7", False), (None, None, True), (None, "x", False)}


def test_malformed_json_fails(spark, scratch):
    _write(f"{scratch}/bad.json", '[{"id": "1", ')
    with pytest.raises(Exception):
        records.read_json_records(spark, records.string_schema(records.ROOM_FIELDS),
                                  documents=f"{scratch}/bad.json").collect()


@pytest.mark.parametrize("layout", ["lines", "array"])
def test_json_report_keeps_nulls_and_text(spark, scratch, layout):
    df = spark.createDataFrame([(1, "Zoë  <&>"), (2, None), (3, " x ")], "a bigint, b string")
    records.write_json_report(df.repartition(2), f"{scratch}/out", ["id", "room"], layout)
    back = records.read_json_report(spark, f"{scratch}/out", "id bigint, room string", layout)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Zoë  <&>"), (2, None), (3, " x ")]
    if layout == "lines":
        text = "".join(open(os.path.join(f"{scratch}/out", f), encoding="utf-8").read()
                       for f in os.listdir(f"{scratch}/out") if f.startswith("part-"))
        assert '"room":null' in text


def test_unknown_json_layout_fails(spark, scratch):
    with pytest.raises(ValueError):
        records.write_json_report(spark.range(1), f"{scratch}/x", layout="yaml")


def test_xml_report_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "Zoë & <Co>"), (2, None), (3, " lead")], "a bigint, b string")
    records.write_xml_report(df, f"{scratch}/xml", ["id", "room"])
    back = records.read_xml_report(spark, f"{scratch}/xml", "id bigint, room string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Zoë & <Co>"), (2, None), (3, " lead")]


def test_stored_table_replace_and_append(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t", schema="x bigint")
    assert table.read().count() == 0
    table.replace(spark.range(3).withColumnRenamed("id", "x"))
    table.replace(spark.range(2).withColumnRenamed("id", "x"))
    assert sorted(r.x for r in table.read().collect()) == [0, 1]
    assert table.append(spark.createDataFrame([(10,)], "x bigint"), "b1")
    assert not table.append(spark.createDataFrame([(10,)], "x bigint"), "b1")
    again = StoredTable(spark, f"{scratch}/t", schema="x bigint")
    assert sorted(r.x for r in again.read().collect()) == [0, 1, 10]


def test_uncommitted_write_stays_invisible(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t", schema="x bigint")
    table.replace(spark.createDataFrame([(1,)], "x bigint"))
    # A write that stopped before it was published.
    table.tables.begin().add("rows", spark.createDataFrame([(99,)], "x bigint"))
    assert [r.x for r in StoredTable(spark, f"{scratch}/t", schema="x bigint").read().collect()] == [1]


def _payments(spark, rows):
    return spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, staff_id bigint, "
                                       "rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz")


def test_month_routing_bounds_and_read_pruning(spark, scratch):
    rows = [(1, 1, 1, 1, Decimal("1.00"), dt.datetime(2022, 7, 31, 23, 59, 59)),
            (2, 1, 1, 1, Decimal("1.00"), dt.datetime(2022, 8, 1, 0, 0, 0)),
            (3, 1, 1, 1, Decimal("-2.00"), dt.datetime(2022, 1, 1, 0, 0, 0)),
            (3, 1, 1, 1, Decimal("-2.00"), dt.datetime(2022, 1, 1, 0, 0, 0)),
            (4, 1, 1, 1, Decimal("0.00"), dt.datetime(2021, 12, 31, 23, 59, 59))]
    stored = payments.partition_payments_by_month(spark, _payments(spark, rows), f"{scratch}/p")
    assert sorted((r.payment_id, r.month) for r in stored.collect()) == [
        (1, dt.date(2022, 7, 1)), (3, dt.date(2022, 1, 1))]
    rejected = payments.rejected_payments(spark, f"{scratch}/p")
    assert sorted(r.payment_id for r in rejected.collect()) == [2, 4]
    again = payments.partition_payments_by_month(spark, _payments(spark, rows), f"{scratch}/p")
    assert again.count() == 2
    ranged = payments.read_payment_months(spark, f"{scratch}/p", dt.date(2022, 7, 1), dt.date(2022, 7, 1))
    assert [r.payment_id for r in ranged.collect()] == [1]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_batches_append_exactly_once(spark, scratch):
    one = _payments(spark, [(1, 1, 1, 1, Decimal("1.00"), dt.datetime(2022, 2, 1)),
                            (2, 1, 1, 1, Decimal("1.00"), dt.datetime(2022, 3, 1))])
    two = _payments(spark, [(2, 1, 1, 1, Decimal("1.00"), dt.datetime(2022, 3, 1)),
                            (3, 1, 1, 1, Decimal("1.00"), dt.datetime(2023, 3, 1))])
    for batch_id, batch in (("a", one), ("b", two), ("a", one), ("b", two)):
        payments.append_payment_batch(spark, batch, batch_id, f"{scratch}/p")
    stored = payments.stored_payments(spark, f"{scratch}/p")
    assert sorted(r.payment_id for r in stored.collect()) == [1, 2]
