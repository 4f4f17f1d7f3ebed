"""Sales that follow random changes equal those summed anew."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from rentlens.plans.sales_upkeep import apply_sales_changes, stored_sales
from rentlens.sources.stored import StoredTables

COLUMNS = {"payment": "payment_id bigint, rental_id bigint, amount decimal(5,2), removed boolean",
           "rental": "rental_id bigint, inventory_id bigint, removed boolean",
           "inventory": "inventory_id bigint, film_id bigint, removed boolean"}
CATEGORIES = [(film, film % 3, f"Category {film % 3}") for film in range(6)] + [(5, 9, "Rare"), (5, 9, "Rare")]


def summed(state):
    totals = defaultdict(Decimal)
    for rental, amount in state["payment"].values():
        film = state["inventory"].get(state["rental"].get(rental, (None,))[0], (None,))[0]
        for name in {name for own, _, name in CATEGORIES if own == film}:
            totals[name] += amount
    return dict(totals)


def random_changes(rng, state):
    """Made-up changes, half of them to ids that exist; state follows them."""
    changes = {table: [] for table in COLUMNS}
    for table, pointed in (("payment", 12), ("rental", 10), ("inventory", 7)):
        for row_id in rng.sample(range(25 if table == "payment" else pointed + 2), 8):
            row = (rng.randrange(pointed),) + ((Decimal(rng.randrange(-300, 900)) / 100,) if table == "payment" else ())
            removed = rng.random() < 0.3
            changes[table].append((row_id, *row, removed))
            state[table].pop(row_id, None) if removed else state[table].update({row_id: row})
    return changes


def test_totals_follow_any_changes(spark, scratch):
    rng, state, before = random.Random(1), {table: {} for table in COLUMNS}, {}
    categories = spark.createDataFrame(CATEGORIES, "film_id bigint, category_id bigint, category_name string")
    for _ in range(3):
        changes = {table: spark.createDataFrame(rows, COLUMNS[table]) for table, rows in random_changes(rng, state).items()}
        found = {r.category: (r.total_sales, r.previous) for r in apply_sales_changes(spark, changes, categories, scratch).collect()}
        now = summed(state)
        assert now and found == {name: (total, before.get(name)) for name, total in now.items()}
        before = now
    again = apply_sales_changes(spark, changes, categories, scratch).collect()
    assert {r.category: r.total_sales for r in again} == {r.category: r.previous for r in again} == now


def test_a_stopped_change_leaves_the_earlier_totals(spark, scratch, monkeypatch):
    categories = spark.createDataFrame(CATEGORIES, "film_id bigint, category_id bigint, category_name string")
    rows = {"payment": [(1, 1, Decimal("2.00"), False)], "rental": [(1, 1, False)], "inventory": [(1, 1, False)]}
    changes = {table: spark.createDataFrame(rows[table], COLUMNS[table]) for table in COLUMNS}
    earlier = apply_sales_changes(spark, changes, categories, scratch).collect()
    changes["payment"] = spark.createDataFrame([(2, 1, Decimal("5.00"), False)], COLUMNS["payment"])
    with monkeypatch.context() as stopping:
        stopping.setattr("rentlens.sources.stored.Change.publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_sales_changes(spark, changes, categories, scratch)
    assert stored_sales(spark, scratch).collect() == earlier and StoredTables(spark, scratch).state()["changes"] == 1
    row, = apply_sales_changes(spark, changes, categories, scratch).collect()
    assert (row.total_sales, row.previous) == (Decimal("7.00"), Decimal("2.00"))
