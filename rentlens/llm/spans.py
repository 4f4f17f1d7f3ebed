"""Find pattern matches with their positions in texts, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPANS = "array<struct<start:int,end:int,found:string,before:string>>"
CONTEXT_CHARS = 40
BLOCK = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _totals_before(sizes: Column) -> Column:
    """For each of an array's numbers, the sum of those before it.

    Sums of blocks come first, so that long arrays don't take quadratic time."""
    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0), lambda sum_, number: sum_ + number)

    def block(place: Column) -> Column:
        return F.slice(sizes, place * BLOCK + 1, F.lit(BLOCK))

    places = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))

    def with_sums(sums: Column) -> Column:
        return F.flatten(F.transform(places, lambda place: _let(total(F.slice(sums, F.lit(1), place)), lambda before: _let(
            block(place), lambda own: F.transform(own, lambda _, i: before + total(F.slice(own, F.lit(1), i)))))))

    return _let(F.transform(places, lambda place: total(block(place))), with_sums)


def find_all(text: Column, pattern: str, worth_trying: Column | None = None) -> Column:
    """The leftmost non-overlapping matches of a Java pattern that matches no empty text.

    Each match has start and end in characters (end exclusive), the text found, and up to 40
    characters between the match before it and itself. worth_trying may name a cheap condition
    without which there can be no match.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def size(part: Column) -> Column:
        return F.length(part["between"]) + F.coalesce(F.length(part["found"]), F.lit(0))

    def placed(parts: Column, before: Column) -> Column:
        return F.transform(parts, lambda part, i: F.struct(
            (F.get(before, i) + F.length(part["between"])).alias("start"), (F.get(before, i) + size(part)).alias("end"),
            part["found"].alias("found"), F.right(part["between"], F.lit(CONTEXT_CHARS)).alias("before")))

    spans = _let(parts, lambda parts: _let(F.transform(parts, size), lambda sizes: _let(
        _totals_before(sizes), lambda before: placed(parts, before))))
    found = F.filter(spans, lambda span: span["found"].isNotNull())
    condition = text.rlike(pattern) if worth_trying is None else worth_trying & text.rlike(pattern)
    return F.when(condition, found).otherwise(F.array().cast(SPANS))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid Luhn check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return (F.length(digits) > 0) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def passes_mod_97(account: Column) -> Column:
    """Whether an international account number (letters and digits only) has valid check digits."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substr(turned, place, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return (F.length(account) > 4) & (
        F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), add) == 1)


def in_order(spans_by_kind: dict[str, Column]) -> Column:
    """All spans of several kinds in one array, by start and then in the order of the kinds."""
    def tagged(place: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda span: F.struct(
            span["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
            span["end"].alias("end"), span["found"].alias("found"), span["before"].alias("before")))

    kinds = [tagged(place, kind, spans) for place, (kind, spans) in enumerate(spans_by_kind.items())]
    return F.array_sort(F.concat(*kinds))
