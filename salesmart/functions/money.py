"""Exact arithmetic on sales and profit.

Amounts stay decimal throughout. Totals use precision 38, enough to sum trillions of rows at the maximum amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.model import PROFIT, SALES

# Represents any count or total exactly, for results that store different measures in one column.
AMOUNT_TYPE = DecimalType(38, 16)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sales_total(sales: Column | str = "sales") -> Column:
    """Return the exact sum of sales as ``decimal(38,4)``, or null for empty input."""
    return F.sum(_to_column(sales).cast(f"decimal(38,{SALES.scale})"))


def profit_total(profit: Column | str = "profit") -> Column:
    """Return the exact sum of profit as ``decimal(38,16)``, or null for empty input."""
    return F.sum(_to_column(profit).cast(f"decimal(38,{PROFIT.scale})"))


def money_totals(
    sales: Column | str = "sales", profit: Column | str = "profit"
) -> list[Column]:
    """Return the ``total_sales`` and ``total_profit`` aggregate expressions."""
    return [
        sales_total(sales).alias("total_sales"),
        profit_total(profit).alias("total_profit"),
    ]


def exact_mean(
    total: Column | str, count: Column | str, result_type: DecimalType = PROFIT
) -> Column:
    """Return ``total / count`` rounded half away from zero to 16 decimal places, or null if the count is 0.

    ``avg`` would round to 20 places first, and double rounding can change the last digit.
    """
    return F.try_divide(
        _to_column(total).cast(AMOUNT_TYPE), _to_column(count).cast("bigint")
    ).cast(result_type)


def exact_difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Subtract two amounts, preserving all 16 decimal places.

    At precision 38, Spark would reduce the scale by one to make room for a carry digit.
    """
    operand_type = DecimalType(AMOUNT_TYPE.precision - 1, AMOUNT_TYPE.scale)
    return _to_column(minuend).cast(operand_type) - _to_column(subtrahend).cast(
        operand_type
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is null or 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(_to_column(value), F.lit(0))
