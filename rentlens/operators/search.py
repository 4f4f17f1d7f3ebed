"""Full-text term vectors and word search over film titles and descriptions.

A term vector lists each word with its positions, as a search index would
store it. Words are maximal runs of Unicode letters and digits, lower-cased;
there is no stemming, so search matches whole words only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import words

# English stop words left out of term vectors (the usual English list).
ENGLISH_STOP_WORDS = frozenset("""
i me my myself we our ours ourselves you your yours yourself yourselves he him
his himself she her hers herself it its itself they them their theirs themselves
what which who whom this that these those am is are was were be been being have
has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above
below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor
not only own same so than too very s t can will just don should now
""".split())


def text_search_vector(df: DataFrame, id_col: str, text_cols: Iterable[str],
                       stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
                       lexemes: DataFrame | None = None) -> DataFrame:
    """Per row, the sorted list of ``(lexeme, positions)`` of its words.

    Positions are 1-based over all words of the concatenated texts, stop
    words included; stop words themselves are left out. ``lexemes`` may map
    words to the form to store them under (``word``, ``lexeme``); other words
    stay as they are. Columns: ``id_col``, fulltext.
    """
    text = F.concat_ws(" ", *[F.col(c) for c in text_cols])
    listed = df.select(id_col, words(text).alias("_words"))
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]).cast("array<string>")
    numbered = F.filter(
        F.transform("_words", lambda word, place: F.struct(word.alias("word"), (place + 1).alias("place"))),
        lambda entry: ~F.array_contains(stops, entry["word"]))
    kept = listed.select(id_col, numbered.alias("_kept"))
    if lexemes is not None:
        stored = (kept.select(id_col, F.inline("_kept"))
                  .join(lexemes.select("word", "lexeme"), "word", "left")
                  .groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct(
                      F.coalesce("lexeme", "word").alias("word"), "place"))).alias("_stored")))
        kept = kept.join(stored, id_col, "left").select(id_col, F.coalesce(
            "_stored", F.filter("_kept", lambda entry: F.lit(False))).alias("_kept"))

    def with_positions(lexeme: Column) -> Column:
        own = F.filter("_kept", lambda entry: entry["word"] == lexeme)
        return F.struct(lexeme.alias("lexeme"), F.transform(own, lambda entry: entry["place"]).alias("positions"))

    distinct = F.array_sort(F.array_distinct(F.transform("_kept", lambda entry: entry["word"])))
    return kept.select(id_col, F.transform(distinct, with_positions).alias("fulltext"))


def _matching(df: DataFrame, id_col: str, own_words: Column, terms: Iterable[str], mode: str) -> DataFrame:
    """Rows whose words hold all (or any) of the terms, decided row by row."""
    if mode not in ("all", "any"):
        raise ValueError(f"unknown search mode: {mode}")
    # Terms are lower-cased by the same function as the words.
    wanted = F.array_distinct(F.array(*[F.lower(F.lit(t)) for t in terms]).cast("array<string>"))
    least = F.greatest(F.size(wanted), F.lit(1)) if mode == "all" else F.lit(1)
    matched = F.size(F.array_intersect(own_words, wanted))
    return df.select(id_col, matched.cast("bigint").alias("matched")).where(F.col("matched") >= least)


def text_search(df: DataFrame, id_col: str, text_cols: Iterable[str], terms: Iterable[str],
                mode: str = "all") -> DataFrame:
    """Rows whose texts contain all (or any) of ``terms`` as whole words.
    Columns: ``id_col``, matched (distinct terms found)."""
    text = F.concat_ws(" ", *[F.col(c) for c in text_cols])
    return _matching(df, id_col, words(text), terms, mode)


def search_vectors(vectors: DataFrame, id_col: str, terms: Iterable[str], mode: str = "all") -> DataFrame:
    """As :func:`text_search`, over stored term vectors, without reading the texts again."""
    return _matching(vectors, id_col, F.transform("fulltext", lambda entry: entry["lexeme"]), terms, mode)


FILM_TEXT_SEARCH_SQL_TEMPLATE = """
with w as (
  select distinct film_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, description)),
                                                    '[\\p{{L}}\\p{{N}}]+')) as word
  from film)
select film_id, count(distinct word) as matched from w
where word in ({terms}) group by film_id {having}
"""


def film_text_search_sql(terms: list[str], mode: str = "all") -> str:
    quoted = ", ".join("'" + t.lower().replace("'", "''") + "'" for t in terms)
    having = f"having count(distinct word) = {len(set(t.lower() for t in terms))}" if mode == "all" else ""
    return FILM_TEXT_SEARCH_SQL_TEMPLATE.format(terms=quoted, having=having)
