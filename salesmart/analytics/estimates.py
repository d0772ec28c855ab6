"""Approximate dashboard metrics using mergeable sketches, which avoid shuffling the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.products import get_profits_with_attribute
from salesmart.operators.quantiles import cumulate, approx_percentiles
from salesmart.warehouse.reports import rollup_level, join_cities

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_orders(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per state, then merge the sketches for country and grand totals."""
    state_sketches = (
        join_cities(facts, locations)
        .groupBy("country", "state")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("order_id"), _HLL_LG_CONFIG_K).alias("orders"),
            F.hll_sketch_agg("cust_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    return (
        state_sketches.rollup("country", "state")
        .agg(
            rollup_level("country", "state").alias("level"),
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .select(
            "level",
            "country",
            "state",
            "line_count",
            "approx_orders",
            "approx_customers",
        )
    )


def profit_percentiles(
    facts: DataFrame, products: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate line profit percentiles per category, with a rank error of at most 0.05 percentage points."""
    lines = get_profits_with_attribute(facts, products, "category")
    estimates = approx_percentiles(
        lines, "sales_id", ["category"], "profit", percentiles
    )
    return estimates.toDF("category", "percentile", "line_count", "approx_profit")


def heavy_keys(
    facts: DataFrame, columns: Sequence[str], min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find heavy hitters: non-null values of each key column that occur in at least ``min_support`` of all rows.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per column, with no false negatives. A second
    scan counts each candidate and groups all other values into a single null bucket.
    """
    candidates = facts.freqItems(list(columns), float(min_support / 2)).first()
    candidate_cols = [
        F.when(
            F.col(name).isin([key for key in keys if key is not None]), F.col(name)
        ).alias(name)
        for name, keys in zip(columns, candidates)
    ]
    grouped = facts.unpivot([], candidate_cols, "column_name", "key_value").groupBy(
        "column_name", "key_value"
    )
    return (
        cumulate(
            grouped.agg(F.count("*").alias("rows")), ["column_name"], ["key_value"]
        )
        .filter(
            f"key_value IS NOT NULL AND rows * {min_support.denominator} >= group_rows * {min_support.numerator}"
        )
        .selectExpr("column_name", "key_value", "rows AS approx_lines")
    )
