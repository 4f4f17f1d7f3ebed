"""Data quality: keys, references, column rules, repeats, and validated
loads that admit good rows and quarantine the rest with reasons.

A database refuses a bad write; here whole tables are checked at once and
the violations come back as rows. Repeated rows are removed by a map-side
aggregate before any key is counted, and references are checked through the
small set of distinct unknown values, so hot keys and large groups of copies
never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.dates import birthday_is_bad, ntz
from rentlens.schemas import COLUMN_RULES, KEYS, PAYMENT_RANGE, REFERENCES, Key, Reference, Rule, first_column


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_text(columns: Iterable[str]) -> Column:
    """Key values joined with ``|``; timestamps print as
    ``YYYY-MM-DD HH:MM:SS`` with a fraction only when it is non-zero."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def duplicate_key_report(t: Mapping[str, DataFrame], keys: Iterable[Key] = KEYS) -> DataFrame:
    """Every key value held by two or more rows, repeated rows included.
    Columns: tbl, cols, key_value, n."""
    parts = []
    for key in keys:
        cols = list(key.columns)
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        parts.append(t[key.table].where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1)
                     .select(F.lit(key.table).alias("tbl"), F.lit(",".join(cols)).alias("cols"),
                             key_text(cols).alias("key_value"), "n"))
    return _union_all(parts)


def unknown_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that no parent row holds.

    The child is first reduced to its distinct values (a map-side
    aggregate, so a value held by a third of the rows costs one row per
    task), and only that set meets the parent. Column: value.
    """
    values = (child.where(F.col(column).isNotNull())
              .select(F.col(column).cast("bigint").alias("value")).distinct())
    parents = parent.select(F.col(parent_column).cast("bigint").alias("value"))
    return values.join(parents, "value", "left_anti")


def _references_of(child: DataFrame, table: str, references: list[Reference]) -> DataFrame:
    """Every non-NULL reference of every row, from one scan. Columns: row_id, col, value."""
    row_id = F.col(first_column(table)).cast("bigint").alias("row_id")
    named = F.array(*[F.struct(F.lit(r.column).alias("col"), F.col(r.column).cast("bigint").alias("value"))
                      for r in references])
    return child.select(row_id, F.inline(named)).where(F.col("value").isNotNull())


def orphan_reference_report(t: Mapping[str, DataFrame],
                            references: Iterable[Reference] = REFERENCES) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row.
    Columns: tbl, col, row_id, value.

    A child table is read once for the distinct values of all its references
    and once for the rows that hold an unknown one.
    """
    references = list(references)
    parts = []
    for table in dict.fromkeys(r.table for r in references):
        own = [r for r in references if r.table == table]
        rows = _references_of(t[table], table, own)
        known = _union_all(t[r.parent].select(F.lit(r.column).alias("col"),
                                              F.col(r.parent_column).cast("bigint").alias("value")) for r in own)
        unknown = rows.select("col", "value").distinct().join(known, ["col", "value"], "left_anti")
        parts.append(rows.join(unknown, ["col", "value"], "left_semi")
                     .select(F.lit(table).alias("tbl"), "col", "row_id", "value"))
    return _union_all(parts).distinct()


def rule_broken(rule: Rule) -> Column:
    """True where a value breaks the rule; NULL breaks only ``not_null`` and ``time_range``."""
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "max_length":
        return F.coalesce(F.char_length(c) > F.lit(rule.arg), F.lit(False))
    if rule.kind == "year_range":
        lo, hi = rule.arg
        return c.isNotNull() & ((c < lo) | (c > hi))
    if rule.kind == "time_range":
        first, stop = rule.arg
        return c.isNull() | (c < ntz(first)) | (c >= ntz(stop))
    if rule.kind == "enum":
        return c.isNotNull() & ~c.isin(*rule.arg)
    if rule.kind == "date_form":
        return birthday_is_bad(c)
    raise ValueError(f"unknown rule kind: {rule.kind}")


def column_rule_violations(t: Mapping[str, DataFrame],
                           rules: Iterable[Rule] = COLUMN_RULES) -> DataFrame:
    """Values breaking the declared column rules. Columns: tbl, row_id, col, rule."""
    rules = list(rules)
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        broken = F.array_compact(F.array(*[
            F.when(rule_broken(r), F.struct(F.lit(r.column).alias("col"), F.lit(r.kind).alias("rule")))
            for r in table_rules(table, rules)]))
        parts.append(t[table].select(F.lit(table).alias("tbl"),
                                     F.col(first_column(table)).cast("bigint").alias("row_id"), F.inline(broken)))
    return _union_all(parts).distinct()


def repeated_row_report(t: Mapping[str, DataFrame], tables: Iterable[str]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, NULLs equal) and repeats.
    Columns: tbl, rows, distinct_rows, repeated."""
    parts = []
    for name in tables:
        df = t[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        parts.append(per_row.agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("tbl"),
                             F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                             F.col("distinct_rows").cast("bigint"),
                             (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows"))
                             .cast("bigint").alias("repeated")))
    return _union_all(parts)


# Tables and id columns whose ids may arrive in conflicting versions.
VERSIONED_IDS = (("students", "id"), ("rental", "rental_id"), ("payment", "payment_id"))


def conflicting_key_versions(t: Mapping[str, DataFrame],
                             ids: Iterable[tuple[str, str]] = VERSIONED_IDS) -> DataFrame:
    """Ids held by two or more distinct rows. Columns: tbl, id, versions."""
    parts = []
    for table, col in ids:
        d = t[table].dropDuplicates()
        parts.append(d.groupBy(col).agg(F.count(F.lit(1)).alias("versions"))
                     .where(F.col("versions") > 1)
                     .select(F.lit(table).alias("tbl"), F.col(col).cast("bigint").alias("id"),
                             F.col("versions").cast("bigint")))
    return _union_all(parts)


#: Up to so many values are sent to all tasks.
FEW = 100_000


def find_first(parts: list[DataFrame]) -> list[DataFrame]:
    """The rows of each part, found in one job. A part of few rows is sent to what it is joined with,
    which then needs no shuffle."""
    found = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), [
        part.select(F.lit(i).alias("part"), *(F.col(c).alias(f"{c}_{i}") for c in part.columns))
        for i, part in enumerate(parts)]).checkpoint()
    counts = {row["part"]: row["count"] for row in found.groupBy("part").count().collect()}
    own = [found.where(F.col("part") == i).select(*(F.col(f"{c}_{i}").alias(c) for c in part.columns))
           for i, part in enumerate(parts)]
    return [F.broadcast(part) if counts.get(i, 0) <= FEW else part for i, part in enumerate(own)]


def _has_null(columns: list[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False))


def _repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The values, none of them NULL, that several rows hold."""
    return rows.where(~_has_null(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select(*columns)


def _held_more_than_once(rows: DataFrame, repeated: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether another row holds the same values; NULL when any is NULL.

    Only the values held more than once are joined back, so rows are not
    gathered by key. Rows with a NULL match nothing and are spread by their
    content.
    """
    columns = repeated.columns
    repeated = repeated.select(*columns, F.lit(0).cast("bigint").alias("_spread"), F.lit(True).alias(flag))
    spread = F.when(_has_null(columns), F.xxhash64(*rows.columns)).otherwise(F.lit(0))
    return rows.withColumn("_spread", spread).join(repeated, [*columns, "_spread"], "left").select(
        *rows.columns, flag)


def check_rows(rows: DataFrame, table: str, keys: Iterable[Key], rules: Iterable[Rule],
               references: Iterable[Reference], parents: Mapping[str, DataFrame],
               unreadable: str | None = None, distinct: bool = False, ahead: bool = False) -> DataFrame:
    """Distinct rows of ``table`` (``distinct``: they are already) with a ``reasons`` array of broken rules.

    A key is broken when another distinct row holds the same values; a
    reference when its non-NULL value names no row of the given parent.
    ``unreadable`` names a column listing the row's values that failed to
    convert; each becomes a reason, and the column is dropped. With ``ahead``, the
    values that break a key or reference are found first, so that rows are not shuffled for a few.
    """
    # Copies collapse map-side before any shuffle, so a row repeated a
    # billion times costs one row per task.
    d = rows if distinct else rows.dropDuplicates()
    checks: list[Column] = []
    keys, references = list(keys), [ref for ref in references if ref.parent in parents]
    broken = [_repeated(d, list(key.columns)) for key in keys] + [
        unknown_values(rows, ref.column, parents[ref.parent], ref.parent_column) for ref in references]
    if ahead:
        broken = find_first(broken)
    for key, repeated in zip(keys, broken):
        cols = list(key.columns)
        flag = f"_k_{len(checks)}"
        d = _held_more_than_once(d, repeated, flag)
        checks.append(F.when(F.col(flag), F.lit(f"duplicate {','.join(cols)}")))
        if key.primary:
            checks.append(F.when(_has_null(cols), F.lit(f"null {','.join(cols)}")))
    for rule in rules:
        checks.append(F.when(rule_broken(rule), F.lit(f"{rule.kind} {rule.column}")))
    for i, (ref, values) in enumerate(zip(references, broken[len(keys):])):
        marker = f"_p_{i}"
        unknown = values.select(F.col("value").alias(marker))
        d = d.join(unknown, d[ref.column].cast("bigint") == unknown[marker], "left")
        checks.append(F.when(F.col(marker).isNotNull(), F.lit(f"unknown {ref.column}")))
    extra = [c for c in d.columns if c.startswith("_k_") or c.startswith("_p_")]
    reasons = F.array_compact(F.array(*checks)).cast("array<string>")
    if unreadable is not None:
        extra.append(unreadable)
        reasons = F.concat(F.transform(unreadable, lambda value: F.concat(F.lit("unreadable "), value)), reasons)
    return d.withColumn("reasons", reasons).drop(*extra)


def decisions(checked: DataFrame, table: str) -> DataFrame:
    """One row per checked row. Columns: tbl, id, accepted, reasons."""
    return checked.select(F.lit(table).alias("tbl"),
                         F.col(first_column(table)).cast("bigint").alias("id"),
                         (F.size("reasons") == 0).alias("accepted"), "reasons")


def admitted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def table_rules(table: str, rules: Iterable[Rule] = COLUMN_RULES) -> list[Rule]:
    return [r for r in rules if r.table == table]


def table_keys(table: str, keys: Iterable[Key] = KEYS) -> list[Key]:
    return [k for k in keys if k.table == table]


def table_references(table: str, references: Iterable[Reference] = REFERENCES) -> list[Reference]:
    return [r for r in references if r.table == table]


@dataclass
class CheckedRows:
    """CheckedRows rows of one table, ready to write or report."""
    table: str
    rows: DataFrame

    @property
    def decisions(self) -> DataFrame:
        return decisions(self.rows, self.table)

    @property
    def admitted(self) -> DataFrame:
        return admitted(self.rows)

    @property
    def rejected(self) -> DataFrame:
        return rejected(self.rows)


def check_housing_rooms(rooms: DataFrame, unreadable: str | None = None) -> CheckedRows:
    return CheckedRows("rooms", check_rows(rooms, "rooms", table_keys("rooms"), table_rules("rooms"), [], {},
                                           unreadable))


def check_housing_students(students: DataFrame, admitted_rooms: DataFrame,
                           unreadable: str | None = None) -> CheckedRows:
    return CheckedRows("students", check_rows(students, "students", table_keys("students"),
                                              table_rules("students"), table_references("students"),
                                              {"rooms": admitted_rooms}, unreadable))


# Keys the rental load checks: payments are identified by payment_id alone.
RENTAL_LOAD_KEYS = (Key("rental", ("rental_id",)),
                    Key("rental", ("rental_date", "inventory_id", "customer_id"), primary=False),
                    Key("payment", ("payment_id",)))
# The payment table takes payments of January to July 2022.
RENTAL_LOAD_RULES = (Rule("payment", "payment_date", "time_range", PAYMENT_RANGE),)


def check_rentals(rental: DataFrame, parents: Mapping[str, DataFrame], **how: bool) -> CheckedRows:
    return CheckedRows("rental", check_rows(rental, "rental", table_keys("rental", RENTAL_LOAD_KEYS), [],
                                  table_references("rental"), parents, **how))


def check_payments(payment: DataFrame, parents: Mapping[str, DataFrame], **how: bool) -> CheckedRows:
    return CheckedRows("payment", check_rows(payment, "payment", table_keys("payment", RENTAL_LOAD_KEYS),
                                              table_rules("payment", RENTAL_LOAD_RULES),
                                              table_references("payment"), parents, **how))


_KEYS_SQL = [
    ("students", "id", "cast(id as varchar)"), ("rooms", "id", "cast(id as varchar)"),
    ("film", "film_id", "cast(film_id as varchar)"), ("actor", "actor_id", "cast(actor_id as varchar)"),
    ("film_actor", "actor_id,film_id", "cast(actor_id as varchar) || '|' || cast(film_id as varchar)"),
    ("film_category", "film_id,category_id", "cast(film_id as varchar) || '|' || cast(category_id as varchar)"),
    ("inventory", "inventory_id", "cast(inventory_id as varchar)"),
    ("rental", "rental_id", "cast(rental_id as varchar)"),
    ("rental", "rental_date,inventory_id,customer_id",
     "strftime(rental_date, '%Y-%m-%d %H:%M:%S') || '|' || cast(inventory_id as varchar) || '|' || cast(customer_id as varchar)"),
    ("payment", "payment_date,payment_id",
     "strftime(payment_date, '%Y-%m-%d %H:%M:%S') || '|' || cast(payment_id as varchar)"),
    ("patron", "customer_id", "cast(customer_id as varchar)"),
    ("staff", "staff_id", "cast(staff_id as varchar)"), ("store", "store_id", "cast(store_id as varchar)"),
    ("store", "manager_staff_id", "cast(manager_staff_id as varchar)"),
]

DUPLICATE_KEY_REPORT_SQL = "\nunion all\n".join(
    f"select '{tbl}' as tbl, '{cols}' as cols, {expr} as key_value, count(*) as n from {tbl} "
    f"where {' and '.join(c + ' is not null' for c in cols.split(','))} "
    f"group by {cols} having count(*) > 1"
    for tbl, cols, expr in _KEYS_SQL)

_REFS_SQL = [
    ("students", "id", "room", "rooms", "id"), ("film_actor", "actor_id", "actor_id", "actor", "actor_id"),
    ("film_actor", "actor_id", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film_id", "film", "film_id"),
    ("inventory", "inventory_id", "film_id", "film", "film_id"),
    ("inventory", "inventory_id", "store_id", "store", "store_id"),
    ("patron", "customer_id", "store_id", "store", "store_id"),
    ("staff", "staff_id", "store_id", "store", "store_id"),
    ("rental", "rental_id", "inventory_id", "inventory", "inventory_id"),
    ("rental", "rental_id", "customer_id", "patron", "customer_id"),
    ("payment", "payment_id", "customer_id", "patron", "customer_id"),
    ("rental", "rental_id", "staff_id", "staff", "staff_id"),
    ("payment", "payment_id", "staff_id", "staff", "staff_id"),
    ("payment", "payment_id", "rental_id", "rental", "rental_id"),
]

ORPHAN_REFERENCE_REPORT_SQL = "\nunion\n".join(
    f"select '{c}' as tbl, '{col}' as col, c.{rid} as row_id, c.{col} as value from {c} c "
    f"where c.{col} is not null and not exists (select 1 from {p} p where p.{pk} = c.{col})"
    for c, rid, col, p, pk in _REFS_SQL)

_VALID_DATE_SQL = (
    "(regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]{1,6})?)?)?') "
    "and try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d') is not null)")

COLUMN_RULE_VIOLATIONS_SQL = "\nunion\n".join(
    [f"select 'film' as tbl, film_id as row_id, '{c}' as col, 'not_null' as rule from film where {c} is null"
     for c in ("title", "language_id", "rental_duration", "rental_rate", "replacement_cost")]
    + [f"select 'patron', customer_id, '{c}', 'not_null' from patron where {c} is null"
       for c in ("store_id", "first_name", "last_name", "activebool", "create_date")]
    + [f"select 'staff', staff_id, '{c}', 'not_null' from staff where {c} is null"
       for c in ("first_name", "last_name", "username")]
    + ["select 'students', id, 'sex', 'max_length' from students where length(sex) > 1",
       "select 'rooms', id, 'name', 'max_length' from rooms where length(name) > 12",
       "select 'film', film_id, 'release_year', 'year_range' from film where release_year < 1901 or release_year > 2155",
       "select 'film', film_id, 'rating', 'enum' from film where rating not in ('G', 'PG', 'PG-13', 'R', 'NC-17')",
       f"select 'students', id, 'birthday', 'date_form' from students where birthday <> '' and not {_VALID_DATE_SQL}"])

REPEATED_ROW_REPORT_SQL = "\nunion all\n".join(
    f"select '{tbl}' as tbl, (select count(*) from {tbl}) as rows, "
    f"(select count(*) from (select distinct * from {tbl})) as distinct_rows, "
    f"(select count(*) from {tbl}) - (select count(*) from (select distinct * from {tbl})) as repeated"
    for tbl in ("students", "rooms", "film", "actor", "film_actor", "film_category", "inventory",
                "rental", "payment", "patron", "staff", "store"))

CONFLICTING_KEY_VERSIONS_SQL = "\nunion all\n".join(
    f"select '{tbl}' as tbl, {col} as id, count(*) as versions from (select distinct * from {tbl}) "
    f"group by {col} having count(*) > 1"
    for tbl, col in VERSIONED_IDS)

HOUSING_VALIDATED_LOAD_SQL = f"""
with r as (select distinct * from rooms),
rj as (select r.*, count(*) over (partition by id) as holders from r),
ra as (select id from rj where holders = 1 and coalesce(length(name) <= 12, true)),
s as (select distinct * from students),
sj as (select s.*, count(*) over (partition by id) as holders from s)
select 'rooms' as tbl, id, holders = 1 and coalesce(length(name) <= 12, true) as accepted from rj
union all
select 'students', id,
       holders = 1
       and not coalesce(birthday <> '' and not {_VALID_DATE_SQL}, false)
       and coalesce(length(sex) <= 1, true)
       and (room is null or room in (select id from ra)) from sj
"""

RENTAL_VALIDATED_LOAD_SQL = """
with r as (select distinct * from rental),
rj as (select r.*, count(*) over (partition by rental_id) as h1,
              count(*) over (partition by rental_date, inventory_id, customer_id) as h2 from r),
ra as (select * from rj where h1 = 1 and h2 = 1
         and inventory_id in (select inventory_id from inventory)
         and customer_id in (select customer_id from patron)
         and staff_id in (select staff_id from staff)),
p as (select distinct * from payment),
pj as (select p.*, count(*) over (partition by payment_id) as h from p)
select 'rental' as tbl, rental_id as id, rental_id in (select rental_id from ra) as accepted from rj
union all
select 'payment', payment_id,
       h = 1 and payment_date >= timestamp '2022-01-01' and payment_date < timestamp '2022-08-01'
       and customer_id in (select customer_id from patron)
       and staff_id in (select staff_id from staff)
       and rental_id in (select rental_id from ra) from pj
"""
