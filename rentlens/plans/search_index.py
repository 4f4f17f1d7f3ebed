"""A stored index of film terms with their positions: build it, keep it current, and search it.

Postings lie in folders by a hash of their term, and a search reads only those of its own terms.
A changed film's new postings are added; the earlier ones stop counting, and no others are touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.text import words
from rentlens.sources.stored import StoredTables, bucket, in_buckets_of

FILM_TEXTS = ("title", "description")
POSTINGS = "film_id bigint, term string, positions array<int>, version int, bucket int"
RENEWED = "film_id bigint, version int"


def _places(texts: DataFrame, id_col: str, columns: tuple[str, ...], lexicon: DataFrame) -> DataFrame:
    """Every term of every text with its word's number, from 1. Columns: id_col, term, place.

    A lexicon (word, term) gives the terms of its words; words whose term is NULL have none but keep
    their number. Other words are their own terms."""
    listed = texts.select(id_col, F.posexplode(words(F.concat_ws(" ", *columns))).alias("place", "word"))
    known = lexicon.select("word", "term", F.lit(True).alias("known"))
    return (listed.join(known, "word", "left")
            .select(id_col, F.when(F.col("known"), F.col("term")).otherwise(F.col("word")).alias("term"),
                    (F.col("place") + 1).alias("place")).where("term IS NOT NULL"))


def _postings(film: DataFrame, lexicon: DataFrame, version: int) -> DataFrame:
    return (_places(film, "film_id", FILM_TEXTS, lexicon).groupBy("film_id", "term")
            .agg(F.sort_array(F.collect_list("place")).alias("positions"))
            .select("film_id", "term", "positions", F.lit(version).alias("version"), bucket("term").alias("bucket"))
            .repartition("bucket"))


def build_search_index(spark: SparkSession, film: DataFrame, lexicon: DataFrame, index_dir: str) -> None:
    """Store the terms of all films, in place of any stored before."""
    change = StoredTables(spark, index_dir).begin()
    change.replace("postings", _postings(film, lexicon, change.place), ("bucket",))
    change.replace("renewed", spark.createDataFrame([], RENEWED))
    change.publish()


def renew_search_index(spark: SparkSession, changed: DataFrame, lexicon: DataFrame, index_dir: str) -> None:
    """Put the terms of changed films in place of their stored ones; only these films' texts are read."""
    change = StoredTables(spark, index_dir).begin()
    change.add("postings", _postings(changed, lexicon, change.place), ("bucket",))
    change.add("renewed", changed.select("film_id", F.lit(change.place).alias("version")))
    change.publish()


def postings_of(spark: SparkSession, terms: DataFrame, index_dir: str) -> DataFrame:
    """The current postings of some terms. Columns: film_id, term, positions."""
    tables = StoredTables(spark, index_dir)
    stored = in_buckets_of(tables.read("postings", POSTINGS), terms, "term").join(
        terms.select("term").distinct(), "term", "left_semi")
    renewed = tables.read("renewed", RENEWED).groupBy("film_id").agg(F.max("version").alias("since"))
    return stored.join(renewed, "film_id", "left").where("since IS NULL OR version = since").select(
        "film_id", "term", "positions")


def search_films(spark: SparkSession, searches: DataFrame, lexicon: DataFrame, index_dir: str) -> DataFrame:
    """The films that have every term of each search. Columns: search, film_id.

    A search without terms matches nothing."""
    texts = searches.select("search", F.col("search").alias("text")).dropDuplicates(["search"])
    wanted = _places(texts, "search", ("text",), lexicon).select("search", "term").distinct()
    needed = wanted.groupBy("search").agg(F.count(F.lit(1)).alias("needed"))
    found = postings_of(spark, wanted, index_dir).join(wanted, "term").groupBy("search", "film_id").agg(
        F.count(F.lit(1)).alias("found"))
    return found.join(needed, "search").where("found = needed").select("search", "film_id")


def search_phrases(spark: SparkSession, searches: DataFrame, lexicon: DataFrame, index_dir: str) -> DataFrame:
    """The films in which words stand as in a phrase, or near each other, from the stored positions.

    searches has a text and a distance. Distance 0 asks for the text's terms in its order and as far
    apart as in it; a word without a term stands for any word. A distance above 0 asks for the
    text's two terms at two positions at most that far apart, in either order; a text with another number
    of terms matches nothing. Columns: search, film_id, position (the first of any term in any match).
    """
    distinct = searches.select(F.struct("search", "distance").alias("asked")).distinct()
    wanted = _places(distinct.withColumn("text", F.col("asked.search")), "asked", ("text",), lexicon).checkpoint()
    whole = wanted.groupBy("asked").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    hits = (postings_of(spark, wanted, index_dir).join(wanted, "term").join(whole, "asked")
            .select("asked", "film_id", "n", "first", "place", F.explode("positions").alias("position")))
    phrases = (hits.where("asked.distance = 0")
               .groupBy("asked", "film_id", "n", "first", (F.col("position") - F.col("place")).alias("shift"))
               .agg(F.count(F.lit(1)).alias("found")).where("found = n")
               .select("asked", "film_id", (F.col("shift") + F.col("first")).alias("position")))
    # From the last position back, what was seen before a position is what follows it in the text.
    later = (Window.partitionBy("asked", "film_id").orderBy(F.desc("position"))
             .rowsBetween(Window.unboundedPreceding, -1))
    is_first = F.col("place") == F.col("first")
    near = (hits.where("asked.distance > 0 AND n = 2").groupBy("asked", "film_id", "position")
            .agg(F.max(is_first).alias("one"), F.max(~is_first).alias("other"))
            .withColumns({f"next_{name}": F.last(F.when(F.col(name), F.col("position")), ignorenulls=True).over(later)
                          for name in ("one", "other")})
            .where("(one AND next_other - position <= asked.distance) OR (other AND next_one - position <= asked.distance)")
            .select("asked", "film_id", "position"))
    return (phrases.unionByName(near).groupBy("asked", "film_id").agg(F.min("position").alias("position"))
            .select("asked.search", "film_id", "position"))
