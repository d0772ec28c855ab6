"""Conversions between dates and the ``yyyymmdd`` date IDs stored in the fact table.

Stored IDs are not validated, so values such as 0 and 30 February occur. These functions never raise on invalid IDs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(date_column: str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer."""
    return F.expr(
        f"year(`{date_column}`) * 10000 + month(`{date_column}`) * 100 + day(`{date_column}`)"
    )


def is_leap_year(date_column: str) -> Column:
    """Check whether the date falls in a Gregorian leap year."""
    return F.expr(f"dayofyear(make_date(year(`{date_column}`), 12, 31)) = 366")


def year_of(id_column: str) -> Column:
    """Extract the ``yyyy`` part of a date ID."""
    return F.expr(f"int(`{id_column}` DIV 10000)")


def month_of(id_column: str) -> Column:
    """Extract the ``mm`` part of a date ID."""
    return F.expr(f"int(`{id_column}` DIV 100 % 100)")


def parse_date_id(id_column: str) -> Column:
    """Convert a date ID to a date, or null if it is invalid or outside the years 1000 to 9999."""
    midnight = [F.lit(0)] * 3
    timestamp = F.try_make_timestamp_ntz(
        year_of(id_column), month_of(id_column), F.col(id_column) % 100, *midnight
    )
    return F.when(F.col(id_column).between(10000101, 99991231), timestamp.cast("date"))


def is_valid_date_id(id_column: str) -> Column:
    """Check whether the ID is a valid date in the years 1000 to 9999."""
    return parse_date_id(id_column).isNotNull()


def is_before_year(id_column: str, year: int) -> Column:
    """Check whether the date ID, valid or not, is less than the ID for 1 January of ``year``."""
    return F.col(id_column) < year * 10000 + 101
