"""Queries over the linked tables equal the reports over flat ones."""

from rentlens.operators import reports
from rentlens.plans.sql_reports import run_sql_script, split_script
from rentlens.sources.tables import load_tables

SCRIPT = """
-- films per category; most first
SELECT name, count(category_id) AS amount FROM category JOIN film_category USING (category_id) GROUP BY name;
SELECT city, sum(active) AS active, count(active) - sum(active) AS not_active
FROM city JOIN address USING (city_id) JOIN customer USING (address_id) GROUP BY city;
SELECT count(*) AS n FROM film_text_search('BOAT; boat') WHERE title <> ';'
"""


def test_separators_in_quotes_and_comments():
    assert split_script("select ';', \";\" -- one; more\n; ;/* ; */ select '\\';' as `a;b`;\n") == [
        "select ';', \";\"", "select '\\';' as `a;b`"]
    assert split_script("-- nothing;") == []


def test_script_equals_the_flat_reports(spark, sf_small, scratch):
    with open(f"{scratch}/own.sql", "w") as file:
        file.write(SCRIPT)
    t = load_tables(spark, sf_small)
    rows = lambda df: sorted(map(str, (tuple(row) for row in df.collect())))
    for fmt in ("json", "xml"):
        films, customers, found = run_sql_script(spark, sf_small, f"{scratch}/own.sql", f"{scratch}/{fmt}", fmt)
        assert rows(films) == rows(reports.films_per_category(t))
        assert rows(customers) == rows(reports.customer_activity_by_city(t).select("city", "active", "not_active"))
        assert found.first().n == t["film"].where("concat_ws(' ', title, description) RLIKE '(?i)\\\\bboat\\\\b'").count()
