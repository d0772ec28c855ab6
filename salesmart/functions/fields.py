"""Validate raw string columns against a table schema and cast them to the declared types.

Spark's casts are too lenient for a warehouse: they accept ``1e3`` as a decimal and ``2025-7`` as a date. Each value
must therefore match the pattern for its type before it is cast. Expressions are built as SQL strings because building
them for a whole table through individual Column API calls is noticeably slow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType, LongType

from salesmart.model import TEXT, Field, Table

MISSING = "missing"
INVALID = "unfit"

# Accepted source format for each type. Leading and trailing spaces are ignored.
_TYPE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]+",
    LongType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+(?:\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType: r"(?i:true|t|yes|y|1|false|f|no|n|0)",
}


def _is_missing_sql(name: str) -> str:
    return f"(`{name}` IS NULL OR `{name}` = '')"


def _try_cast_sql(field: Field) -> str:
    if field.type == TEXT:
        return f"if(`{field.name}` = '', NULL, `{field.name}`)"
    return f"try_cast(trim(`{field.name}`) AS {field.type.simpleString()})"


def _is_valid_sql(field: Field) -> str:
    if field.type == TEXT:
        return (
            f"(length(rtrim(`{field.name}`)) <= {field.max_length})"
            if field.max_length
            else "true"
        )
    return rf"(`{field.name}` RLIKE r'\A *{_TYPE_PATTERNS[type(field.type)]} *\z' AND {_try_cast_sql(field)} IS NOT NULL)"


def is_missing(name: str) -> Column:
    """Check whether the value is null or empty. Whitespace-only strings do not count as missing."""
    return F.expr(_is_missing_sql(name))


def is_invalid(field: Field) -> Column:
    """Check whether the value is present but too long, incorrectly formatted, or out of range after rounding."""
    return F.expr(f"NOT ({_is_missing_sql(field.name)} OR {_is_valid_sql(field)})")


def cast_or_null(field: Field) -> Column:
    """Cast the value to the field's type, returning null if it is missing or invalid."""
    return F.expr(
        f"if({_is_valid_sql(field)}, {_try_cast_sql(field)}, NULL) AS `{field.name}`"
    )


def _is_well_formed_sql(table: Table) -> str:
    return " AND ".join(
        (
            f"`{field.name}` != '' AND {_is_valid_sql(field)}"
            if field.required
            else f"({_is_missing_sql(field.name)} OR {_is_valid_sql(field)})"
        )
        for field in table.fields
    )


def is_well_formed(table: Table) -> Column:
    """Return true if a raw row has all required fields and no invalid values, otherwise false or null."""
    return F.expr(_is_well_formed_sql(table))


def is_malformed(table: Table) -> Column:
    """Return true where :func:`is_well_formed` is false or null. The result is never null."""
    return F.expr(f"({_is_well_formed_sql(table)}) IS NOT TRUE")


def fault(table: Table) -> Column:
    """Return a malformed row's rejection reason: ``missing`` if it lacks a required field, otherwise ``unfit``."""
    required_cols = ", ".join(f"`{name}`" for name in table.required_columns)
    return F.expr(f"if('' NOT IN ({required_cols}), '{INVALID}', '{MISSING}')")


def cast_columns(table: Table) -> list[Column]:
    """Cast a well-formed row's columns to their declared types. Extra decimal places round half away from zero."""
    return [
        F.expr(f"{_try_cast_sql(field)} AS `{field.name}`") for field in table.fields
    ]
