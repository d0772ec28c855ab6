"""Correct sales and profit amounts that are inconsistent with other lines for the same product.

A line should satisfy ``sales = list price * quantity * (1 - discount)`` and ``profit = sales - cost``. Staging has no
prices or costs, so both are inferred from each product's valid lines. An amount is corrected only if it is impossible
or an extreme outlier, and only if enough lines support the correction. Negative profit alone is never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.model import PROFIT, SALES
from salesmart.operators.joins import join_lookup
from salesmart.operators.profiling import most_frequent
from salesmart.storage.scratch import materialize

# Sales can only be validated when quantity and discount are in range.
_IS_PRICEABLE = "quantity > 0 AND discount >= 0 AND discount < 1"
_UNIT_AMOUNT_TYPE = "decimal(12,4)"


def infer_price_list(
    lines: DataFrame, min_lines: int = 3, max_factor: int = 5
) -> DataFrame:
    """Infer each product's most frequent ``list_price`` and the mean ``unit_cost`` of the valid lines at that price.

    A product is included only if at least ``min_lines`` lines, and more than half of its valid lines, imply that price.
    """
    unit_amounts = lines.filter(f"{_IS_PRICEABLE} AND sales > 0").selectExpr(
        "product_id",
        "cast(try_divide(sales, quantity * (1 - discount)) AS decimal(10,2)) AS list_price",
        f"cast(try_divide(sales - profit, quantity) AS {_UNIT_AMOUNT_TYPE}) AS unit_cost",
    )
    valid_cost = F.when(
        F.col("unit_cost").between(0, F.col("list_price") * max_factor),
        F.col("unit_cost"),
    )
    prices = unit_amounts.groupBy("product_id", "list_price").agg(
        F.count("*").alias("lines"),
        F.avg(valid_cost).cast(_UNIT_AMOUNT_TYPE).alias("unit_cost"),
    )
    return (
        prices.withColumn("entry", F.struct("list_price", "unit_cost", "lines"))
        .groupBy("product_id")
        .agg(
            most_frequent("entry", "lines").alias("usual"),
            F.sum("lines").alias("sound_lines"),
        )
        .filter(
            (F.col("usual.lines") >= min_lines)
            & (F.col("usual.lines") * 2 > F.col("sound_lines"))
        )
        .select("product_id", "usual.list_price", "usual.unit_cost")
    )


def _correct_amount(column_name: str, recomputed: Column) -> Column:
    """Return ``recomputed`` where the amount's rule column is set, otherwise the original value."""
    return F.when(F.isnull(f"{column_name}_rule"), F.col(column_name)).otherwise(
        recomputed
    )


def correct_financials(
    lines: DataFrame, min_lines: int = 3, max_factor: int = 5
) -> DataFrame:
    """Return all lines with corrected ``sales`` and ``profit``, the original amounts, and the rule applied to each.

    ``sales_rule`` is ``not_positive`` if sales are zero or negative, or ``off_list_price`` if they differ from the
    amount implied by the list price by a factor of at least ``max_factor``; sales are then recomputed from that price.
    ``profit_rule`` is ``negative_cost`` if profit exceeds the (corrected) sales, or ``excessive_cost`` if it implies a
    unit cost above ``max_factor`` times the list price; profit is then recomputed from the inferred unit cost.
    """
    prices = materialize(infer_price_list(lines, min_lines, max_factor))
    expected = F.when(
        F.expr(_IS_PRICEABLE), F.expr("list_price * quantity * (1 - discount)")
    ).try_cast(SALES)
    priced = join_lookup(
        lines, prices, "product_id", "left", spread_by="row_id"
    ).withColumns(
        {
            "original_sales": F.col("sales"),
            "original_profit": F.col("profit"),
            "expected": F.nullifzero(expected),
        }
    )

    sales = F.col("sales")
    expected = F.col("expected")
    sales_rule = (
        F.when(expected.isNull(), None)
        .when(sales <= 0, "not_positive")
        .when(
            (sales >= expected * max_factor) | (sales * max_factor <= expected),
            "off_list_price",
        )
    )
    repriced = priced.withColumn("sales_rule", sales_rule).withColumn(
        "sales", _correct_amount("sales", expected)
    )

    cost = sales - F.col("profit")
    expected_profit = (sales - F.col("unit_cost") * F.col("quantity")).try_cast(PROFIT)
    is_correctable = expected.isNotNull() & expected_profit.isNotNull()
    max_cost = F.col("list_price") * F.col("quantity") * max_factor
    profit_rule = F.when(
        (F.col("profit") > sales) & is_correctable, "negative_cost"
    ).when((cost > max_cost) & is_correctable, "excessive_cost")
    corrected = repriced.withColumn("profit_rule", profit_rule).withColumn(
        "profit", _correct_amount("profit", expected_profit)
    )
    return corrected.select(
        *lines.columns, "original_sales", "original_profit", "sales_rule", "profit_rule"
    )
