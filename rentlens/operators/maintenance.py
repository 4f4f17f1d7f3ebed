"""Table maintenance as snapshot jobs: defaults, key assignment, keyed
updates, key cascades and restricted deletes.

Parquet tables have no UPDATE, so every job returns the table's next
snapshot, which the caller writes to a new version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import ntz
from rentlens.operators.common import require_unique


def _default_value(text: str, type_name: str, now: dt.datetime) -> Column:
    if text == "now":
        return ntz(now).cast(type_name)
    if text == "today":
        return F.lit(now.date()).cast(type_name)
    return F.lit(text).cast(type_name)


def apply_defaults(df: DataFrame, defaults: Mapping[str, tuple[str, str]],
                   now: dt.datetime) -> DataFrame:
    """Add each column the rows omit, filled with its default.

    Only absent columns are filled: a present column keeps its values,
    NULLs included.
    """
    missing = {name: _default_value(text, type_name, now)
               for name, (text, type_name) in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_keys(new: DataFrame, key: str, order_by: list[Column], start_after: int) -> DataFrame:
    """Number ``new`` rows ``start_after + 1, + 2, ...`` in ``order_by`` order.

    The rows are range-partitioned by the sort and checkpointed once; each
    row's number is its partition's offset (a running total over one count
    per partition) plus its position inside the partition. No window runs
    over the rows themselves, so no single task sees them all.
    """
    ordered = (new.orderBy(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast side is bounded by the partition count.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    keyed = (F.lit(start_after).cast("bigint") + F.col("_offset")
             + (F.col("_pos") - F.col("_first")) + F.lit(1))
    return numbered.withColumn(key, keyed).drop("_part", "_pos", "_first", "_offset")


def apply_updates(df: DataFrame, changes: DataFrame, key: str, now: dt.datetime,
                  stamp: str = "last_update") -> tuple[DataFrame, DataFrame]:
    """Apply keyed changes and stamp ``stamp`` on every matched row.

    Returns ``(next_snapshot, unmatched_changes)``. Every matched row gets
    the new values and the stamp, even when nothing else changed; changes
    for unknown keys are returned separately, never inserted. Two changes
    for one key raise ``ValueError``.
    """
    require_unique(changes, [key], "changes")
    changed_cols = [c for c in changes.columns if c != key]
    marked = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed_cols],
                            F.lit(True).alias("_matched"))
    joined = df.join(marked, key, "left")
    out = []
    for c in df.columns:
        if c in changed_cols:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            out.append(F.when(F.col("_matched"), ntz(now))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    unmatched = changes.join(df.select(key), key, "left_anti")
    return joined.select(*out), unmatched


def remap_keys(df: DataFrame, column: str, key_map: DataFrame, now: dt.datetime,
               stamp: str | None = "last_update") -> DataFrame:
    """Rewrite ``column`` through ``key_map`` (old_id, new_id); rows whose
    value changed get ``stamp`` set to ``now``."""
    m = key_map.select(F.col("old_id").alias(column), F.col("new_id").alias("_new"))
    joined = df.join(m, column, "left")
    out = []
    for c in df.columns:
        if c == column:
            out.append(F.coalesce(F.col("_new"), F.col(c)).alias(c))
        elif stamp is not None and c == stamp:
            out.append(F.when(F.col("_new").isNotNull(), ntz(now))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def require_free_keys(parent: DataFrame, key: str, key_map: DataFrame) -> None:
    """Raise if renumbering ``parent`` through ``key_map`` would give two rows one key."""
    require_unique(key_map, ["new_id"], "key map")
    staying = parent.select(F.col(key).alias("new_id")).join(
        key_map.select(F.col("old_id").alias("new_id")), "new_id", "left_anti")
    renamed = key_map.join(parent.select(F.col(key).alias("old_id")), "old_id", "left_semi")
    taken = renamed.join(staying, "new_id", "left_semi").limit(1).collect()
    if taken:
        raise ValueError(f"key map: new key {taken[0].new_id} is already in use")


def blocked_keys(key_map: DataFrame, blockers: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Old keys of ``key_map`` that a non-cascading reference still names."""
    blocked = None
    for child, column in blockers:
        hit = key_map.join(child.select(F.col(column).alias("old_id")), "old_id", "left_semi")
        blocked = hit if blocked is None else blocked.unionByName(hit)
    return blocked.select("old_id").distinct() if blocked is not None else key_map.limit(0).select("old_id")


def cascade_key_update(parent: DataFrame, key: str, key_map: DataFrame,
                       children: Iterable[tuple[str, DataFrame, str]],
                       blockers: Iterable[tuple[DataFrame, str]],
                       now: dt.datetime) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Change parent keys and carry them into cascading children.

    ``children`` are ``(name, frame, column)`` references that cascade;
    ``blockers`` are references that do not, so any key they name is
    refused and left unchanged everywhere. Returns
    ``(next_parent, {name: next_child}, blocked_old_keys)``. A key map that
    would give two rows one key raises ``ValueError``.
    """
    require_unique(key_map, ["old_id"], "key map")
    blocked = blocked_keys(key_map, blockers)
    allowed = key_map.join(blocked, "old_id", "left_anti")
    require_free_keys(parent, key, allowed)
    next_parent = remap_keys(parent, key, allowed, now)
    next_children = {name: remap_keys(frame, column, allowed, now)
                     for name, frame, column in children}
    return next_parent, next_children, blocked


def restricted_delete(parent: DataFrame, key: str, requested: DataFrame,
                      referrers: Iterable[tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """Delete requested parent rows unless a child still refers to them.

    Returns ``(report, remaining)``: the report has one row per requested
    key with ``deleted`` false when blocked; ``remaining`` is the parent
    table without the deleted rows.
    """
    req = requested.select(key).distinct().join(parent.select(key), key, "left_semi")
    blocked = None
    for child, column in referrers:
        hit = req.join(child.select(F.col(column).alias(key)), key, "left_semi")
        blocked = hit if blocked is None else blocked.unionByName(hit)
    blocked = blocked.distinct().withColumn("_blocked", F.lit(True))
    report = req.join(blocked, key, "left").select(key, F.col("_blocked").isNull().alias("deleted"))
    deleted = report.where("deleted").select(key)
    return report, parent.join(deleted, key, "left_anti")
