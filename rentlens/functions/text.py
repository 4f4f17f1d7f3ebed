"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_concat(value: str, distinct: bool = False, order_by: str | None = None) -> Column:
    """Aggregate that joins strings with ``', '`` in ascending order.

    ``value`` and ``order_by`` are column names. NULLs are skipped, empty
    strings kept, and a group with no values gives NULL (not an empty string).
    """
    v = f"`{value}`"
    order = f"`{order_by}`" if order_by else v
    keyword = "DISTINCT " if distinct else ""
    return F.expr(f"listagg({keyword}{v}, ', ') WITHIN GROUP (ORDER BY {order} ASC)")


def capitalized_name(first, last) -> Column:
    """First letter of each part upper-cased, the rest lower-cased, with no
    space between the parts: ``MARY ANN``, ``SMITH`` gives ``Mary annSmith``."""
    def cap(c: Column) -> Column:
        return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
    return F.concat(cap(_col(first)), cap(_col(last)))


# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text) -> Column:
    """Lower-cased words of a text as an array (empty for NULL).

    Words are found first: lower-casing can add characters that are no letters."""
    found = F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))
