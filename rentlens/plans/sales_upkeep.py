"""Stored sales per film category that follow changes of payments, rentals and copies.

A payment counts for its rental, the rental for its copy, the copy for its film's categories. For
each of these steps the totals are stored, and a set of changes is carried through as signed rows:
what a changed row counted before is taken off, what it counts now is added. Rows lie in folders by a
hash of their id, and a change reads only those of its own ids; payments that did not change are not
summed again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.common import distinct_payments, distinct_rentals, film_categories
from rentlens.sources.stored import Change, StoredTables, bucket, in_buckets_of

#: Stored tables by their id, with what each row counts for. The newest version of an id holds.
LINKS = {"payment": ("payment_id", "rental_id"), "rental": ("rental_id", "inventory_id"),
         "inventory": ("inventory_id", "film_id")}
TOTALS = "total decimal(28,2), n bigint"
SALES = "category string, total_sales decimal(15,2), n bigint, previous decimal(15,2)"


def _columns(table: str) -> list[str]:
    return [*LINKS[table], *(["amount"] if table == "payment" else [])]


def _schema(table: str) -> str:
    types = ", ".join(f"{c} {'decimal(5,2)' if c == 'amount' else 'bigint'}" for c in _columns(table))
    return f"{types}, removed boolean, version int, bucket int"


def _store(change: Change, table: str, rows: DataFrame, id_col: str) -> None:
    change.add(table, rows.withColumn("bucket", bucket(id_col)).repartition("bucket"), ("bucket",))


def _total(rows: DataFrame, by: str) -> DataFrame:
    return rows.groupBy(by).agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("n").alias("n"))


def _stored_rows(tables: StoredTables, table: str, ids: DataFrame) -> DataFrame:
    """The rows stored now for some ids."""
    id_col, columns = LINKS[table][0], _columns(table)
    near = in_buckets_of(tables.read(table, _schema(table)), ids, id_col).join(ids.select(id_col).distinct(), id_col, "left_semi")
    newest = near.groupBy(id_col).agg(F.max_by(F.struct(*columns[1:], "removed"), "version").alias("row"))
    return newest.select(id_col, "row.*").where("NOT removed").select(columns)


def _signed(tables: StoredTables, table: str, changes: DataFrame) -> DataFrame:
    """What changed rows were, with sign -1, and what they are now, with sign 1."""
    now = changes.where("NOT removed").select(_columns(table))
    return _stored_rows(tables, table, changes).withColumn("sign", F.lit(-1)).unionByName(
        now.withColumn("sign", F.lit(1)))


def _carry(change: Change, table: str, differences: DataFrame, changes: DataFrame) -> DataFrame:
    """Differences of the totals that rows of a table count for, from those of the rows themselves.

    Differences go where their rows pointed before. Changed rows then take their new totals along."""
    id_col, target = LINKS[table]
    sums = f"{table}_totals"
    placed = differences.join(_stored_rows(change.tables, table, differences), id_col).select(target, "total", "n")
    stored = in_buckets_of(change.tables.read(sums, f"{id_col} bigint, {TOTALS}, bucket int"), changes, id_col)
    totals = _total(stored.drop("bucket").unionByName(differences).join(changes.select(id_col), id_col, "left_semi"), id_col)
    moved = _signed(change.tables, table, changes).join(totals, id_col).select(
        target, (F.col("sign") * F.col("total")).alias("total"), (F.col("sign") * F.col("n")).alias("n"))
    _store(change, sums, differences, id_col)
    return _total(placed.unionByName(moved), target).where("total != 0 OR n != 0").checkpoint()


def apply_sales_changes(spark: SparkSession, changes: Mapping[str, DataFrame], film_category: DataFrame,
                        store_dir: str) -> DataFrame:
    """Carry changes into the stored sales; returns them: category, total_sales and previous.

    changes has payments (payment_id, rental_id, amount), rentals (rental_id, inventory_id) and copies
    (inventory_id, film_id) under their tables' names, each with its new values and ``removed``, at most
    one row per id. previous is the total before, NULL if there was none. The same changes again, in
    whatever order, change no total. Categories without payments have no row.
    """
    tables = StoredTables(spark, store_dir)
    change = tables.begin()
    payments = _signed(tables, "payment", changes["payment"]).withColumns(
        {"total": F.col("sign") * F.col("amount"), "n": F.col("sign").cast("bigint")})
    per_rental = _total(payments, "rental_id").where("total != 0 OR n != 0").checkpoint()
    per_copy = _carry(change, "rental", per_rental, changes["rental"])
    per_film = _carry(change, "inventory", per_copy, changes["inventory"])
    for table in LINKS:
        _store(change, table, changes[table].select(*_columns(table), "removed").withColumn("version", F.lit(change.place)),
               LINKS[table][0])

    added = _total(per_film.join(film_categories(film_category), "film_id"), "category_name")
    before = tables.read("sales", SALES).select(F.col("category").alias("category_name"), F.col("total_sales").alias("previous"),
                                                F.col("n").alias("n_before"))
    zero = F.lit(0)
    change.replace("sales", before.join(added, "category_name", "full").select(
        F.col("category_name").alias("category"),
        (F.coalesce("previous", zero) + F.coalesce("total", zero)).cast("decimal(15,2)").alias("total_sales"),
        (F.coalesce("n_before", zero) + F.coalesce("n", zero)).alias("n"), "previous").where("n > 0"))
    change.publish()
    return stored_sales(spark, store_dir)


def store_sales(spark: SparkSession, t: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Start the stored sales: to an empty folder, all rows are changes."""
    rows = {"payment": distinct_payments(t["payment"]), "rental": distinct_rentals(t["rental"]), "inventory": t["inventory"]}
    return apply_sales_changes(spark, {name: df.select(*_columns(name), F.lit(False).alias("removed"))
                                       for name, df in rows.items()}, t["film_category"], store_dir)


def stored_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored sales per category."""
    return StoredTables(spark, store_dir).read("sales", SALES).drop("n")
