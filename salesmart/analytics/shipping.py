"""Shipping lead time analytics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date_id, year_of
from salesmart.functions.money import ratio
from salesmart.operators.quantiles import cumulate, value_at_quantile


def lead_times(facts: DataFrame, shipping_modes: DataFrame) -> DataFrame:
    """Compute mean, median, p90 and maximum days from order to shipment, by shipping mode and order year.

    Lines with an invalid date or a ship date before the order date are excluded. Lead times are whole days, so exact
    percentiles can be computed from a small histogram without sorting the fact rows.
    """
    group_cols = ["shipping_mode", "year"]
    lead_days = F.datediff(
        parse_date_id("ship_date_id"), parse_date_id("order_date_id")
    )
    histogram = (
        facts.groupBy(
            "ship_id", year_of("order_date_id").alias("year"), lead_days.alias("days")
        )
        .agg(F.count("*").alias("rows"))
        .filter("days >= 0")
        .join(shipping_modes, "ship_id")
    )
    return (
        cumulate(histogram, group_cols, ["days"])
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("line_count"),
            ratio(F.sum(F.col("days") * F.col("rows")), F.sum("rows")).alias(
                "avg_days"
            ),
            value_at_quantile("days", Fraction(1, 2)).alias("median_days"),
            value_at_quantile("days", Fraction(9, 10)).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )
