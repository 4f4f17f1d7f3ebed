"""Spark expressions and operators against plain-Python versions."""

import datetime as dt
import random
import re

from rentlens.functions.dates import parse_birthday
from rentlens.operators.search import ENGLISH_STOP_WORDS, text_search_vector
from rentlens.sources.tables import load_tables

WORD = re.compile(r"[^\W_]+", re.UNICODE)
DATE_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?)?$")


def python_birthday(text):
    if text is None:
        return None
    m = DATE_TIME.match(text.strip())
    if not m or not m.group(1).isascii():
        return None
    year, month, day, hh, mm, ss, frac = m.groups()
    try:
        return dt.datetime(int(year), int(month), int(day), int(hh or 0), int(mm or 0), int(ss or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def _samples(n=400, seed=3):
    rng = random.Random(seed)
    out = ["", " ", "unknown", "31/02/2001", "2001-02-30", "2024-02-29", "2023-02-29", "20O3-05-01",
           " 1999-12-31 ", "1999-12-31T23:59:59", "1999-12-31T24:00:00", "1999-12-31T08:30",
           "1999-12-31T08:30:15.25", "1999-12-31T", "1999-12-31 08:30:00", "0000-01-01", None]
    for _ in range(n):
        y, m, d = rng.randint(1890, 2030), rng.randint(0, 13), rng.randint(0, 32)
        text = f"{y:04d}-{m:02d}-{d:02d}"
        if rng.random() < 0.3:
            text += f"T{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        if rng.random() < 0.2:
            text = " " * rng.randint(1, 2) + text + " " * rng.randint(0, 2)
        out.append(text)
    return out


def test_birthday_parser_matches_python(spark):
    texts = _samples()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.b for r in df.select("i", parse_birthday("t").alias("b")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_birthday(t), (t, got[i])


def python_vector(title, description):
    text = " ".join(x for x in (title, description) if x is not None).lower()
    positions = {}
    for pos, word in enumerate(WORD.findall(text), start=1):
        if word not in ENGLISH_STOP_WORDS:
            positions.setdefault(word, []).append(pos)
    return sorted(positions.items())


def test_term_vectors_match_python_over_the_whole_table(spark, sf_mid):
    film = load_tables(spark, sf_mid)["film"]
    got = {r.film_id: [(e.lexeme, list(e.positions)) for e in r.fulltext]
           for r in text_search_vector(film, "film_id", ["title", "description"]).collect()}
    rows = film.select("film_id", "title", "description").collect()
    assert len(got) == len(rows)
    for r in rows:
        assert got[r.film_id] == python_vector(r.title, r.description), r.film_id
