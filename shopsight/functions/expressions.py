"""Column expressions with the exact semantics the marts rely on.

Day counts: an elapsed day is a whole 24-hour period between two timestamps
without time zone.  ``days_truncated`` rounds toward zero (-36 hours is -1) and
``days_floored`` rounds down (-36 hours is -2).  Both subtract the timestamps
and reduce the resulting day-time interval, so neither depends on the session
time zone or on daylight-saving gaps, unlike ``datediff`` (which counts
midnights) or ``timestamp_diff``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand written for a stock unit whose brand is unknown.
NO_BRAND = "<<NO_BRAND>>"

# Country spellings merged into one English name; every other value is kept as it is.
COUNTRY_ALIASES = {"España": "Spain", "Deutschland": "Germany"}

# Item statuses that do not count as a purchase.  A NULL status does not count either.
INVALID_STATUSES = ("Cancelled", "Returned")

_SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_truncated(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero, as int."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


def days_floored(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as int."""
    seconds = (_col(end) - _col(start)).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int")


def round_half_away(c: str | Column) -> Column:
    """Round to the nearest integer, halves away from zero (2.5 -> 3, -2.5 -> -3), as int."""
    return F.round(_col(c), 0).cast("int")


def normalize_country(c: str | Column) -> Column:
    """Map the known alternative spellings of a country to one name."""
    col = _col(c)
    expr = col
    for alias, name in COUNTRY_ALIASES.items():
        expr = F.when(col == F.lit(alias), F.lit(name)).otherwise(expr)
    return expr


def filled_brand(brand: str | Column) -> Column:
    return F.coalesce(_col(brand), F.lit(NO_BRAND))


def filled_product_name(
    name: str | Column, brand: Column, department: str | Column, category: str | Column
) -> Column:
    """Product name, or 'brand - department - category' with NULL parts left empty."""
    sep = F.lit(" - ")
    built = F.concat(
        F.coalesce(brand, F.lit("")),
        sep,
        F.coalesce(_col(department), F.lit("")),
        sep,
        F.coalesce(_col(category), F.lit("")),
    )
    return F.coalesce(_col(name), built)


def is_valid_status(status: str | Column) -> Column:
    """True for an item that counts as a purchase: status present and not cancelled or returned.

    NULL status gives false, never NULL (FALSE AND NULL is FALSE), so the predicate can
    be negated safely; written this way it is pushed down to the Parquet scan.
    """
    col = _col(status)
    return col.isNotNull() & ~col.isin(*INVALID_STATUSES)

