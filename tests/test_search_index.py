"""Searches of the stored index against a scan of the texts."""

import random

import pytest

from rentlens.plans.search_index import build_search_index, postings_of, renew_search_index, search_films, search_phrases

LEXICON = {"boats": "boat", "the": None}


def terms(text):
    """Each term with its word's number."""
    return [(place, LEXICON.get(word, word)) for place, word in enumerate(text.lower().split(), 1)
            if LEXICON.get(word, word) is not None]


def first_match(text, search, distance):
    found, wanted = terms(text), terms(search)
    if distance:
        starts = [min(p, q) for p, a in found for q, b in found
                  if len(wanted) == 2 and (a, b) == (wanted[0][1], wanted[1][1]) and 0 < abs(p - q) <= distance]
    else:
        starts = [shift + wanted[0][0] for shift in range(-len(search), 60)
                  if wanted and all((place + shift, term) in found for place, term in wanted)]
    return min(starts, default=None)


@pytest.fixture(scope="module")
def films():
    rng = random.Random(6)
    return {film: " ".join(rng.choice("boat Boats the sea old red".split()) for _ in range(rng.randint(0, 14)))
            for film in range(60)}


def test_searches_follow_changed_films(spark, scratch, films):
    lexicon = spark.createDataFrame(list(LEXICON.items()), "word string, term string")
    table = lambda texts: spark.createDataFrame([(film, text, None) for film, text in texts.items()],
                                                "film_id bigint, title string, description string")
    build_search_index(spark, table(films), lexicon, scratch)
    changed = {film: "sea " + films[film][:9] for film in range(0, 60, 4)} | {3: ""}
    renew_search_index(spark, table(changed), lexicon, scratch)
    renew_search_index(spark, table({8: "old sea"}), lexicon, scratch)
    films = films | changed | {8: "old sea"}

    searches = [("boats", 0), ("old boat", 0), ("old the sea", 0), ("the old", 0), ("the", 0), ("sea sea", 0),
                ("old sea", 3), ("Boat boats", 2), ("red", 4), ("red old sea", 2)]
    asked = spark.createDataFrame(searches, "search string, distance int")
    found = {(r.search, r.film_id): r.position for r in search_phrases(spark, asked, lexicon, scratch).collect()}
    assert found == {(search, film): first for search, distance in searches for film, text in films.items()
                     for first in [first_match(text, search, distance)] if first}

    every = {(r.search, r.film_id) for r in search_films(spark, asked, lexicon, scratch).collect()}
    assert every == {(search, film) for search, _ in searches for film, text in films.items()
                     if terms(search) and {t for _, t in terms(search)} <= {t for _, t in terms(text)}}


def test_a_search_reads_only_its_terms_folders(spark, scratch, films):
    build_search_index(spark, spark.createDataFrame([(1, "a b c d e f g h", None)], "film_id bigint, title string, description string"),
                       spark.createDataFrame([], "word string, term string"), scratch)
    found = postings_of(spark, spark.createDataFrame([("c",)], "term string"), scratch)
    assert [tuple(row) for row in found.collect()] == [(1, "c", [3])]
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters" in plan and "(bucket#" in plan.split("PartitionFilters")[1]
