"""Predict the profit of an order line.

A discount lowers the price but not the cost, so the model learns the ratio of cost to undiscounted price. Each
product's mean ratio is shrunk towards its subcategory's, which is in turn shrunk towards the global mean; smaller
samples are shrunk more. Training is a single aggregation, and the model is a table the size of the product dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import zero_if_null
from salesmart.operators.joins import join_lookups
from salesmart.storage.scratch import materialize
from salesmart.warehouse.star import join_dimensions

# Weight of the prior, as a pseudo-count of order lines.
PRIOR_LINES = 2

# Lines with a cost ratio outside this range are treated as data errors and excluded from training.
VALID_COST_RATIO_RANGE = (0.0, 1.5)


def _undiscounted_sales() -> Column:
    return F.expr(
        "double(sales) / (1 - if(discount >= 0 AND discount < 1, double(discount), 0))"
    )


def _shrink_to_prior(prior: Column | float, stats_col: str) -> Column:
    total, line_count = (
        zero_if_null(f"{stats_col}.{name}") for name in ("total", "lines")
    )
    return (total + prior * PRIOR_LINES) / (line_count + PRIOR_LINES)


def train(
    facts: DataFrame,
    products: DataFrame,
    valid_range: Sequence[float] = VALID_COST_RATIO_RANGE,
) -> DataFrame:
    """Estimate ``cost_share`` for each ``prod_id``, plus a fallback row with a null key for unknown products."""
    observed_ratio = F.try_divide(
        F.expr("double(sales) - double(cast(profit AS decimal(10,4)))"),
        _undiscounted_sales(),
    )
    stats_by_key = (
        facts.select("prod_id", observed_ratio.alias("share"))
        .filter(F.col("share").between(*valid_range))
        .groupBy("prod_id")
        .agg(F.sum("share").alias("total"), F.count("*").alias("lines"))
    )
    levels = ["sub_category", "product_id"]
    product_stats = materialize(
        products.select("prod_id", *levels).join(stats_by_key, "prod_id", "left")
    )
    stats_agg = F.struct(F.sum("total").alias("total"), F.sum("lines").alias("lines"))
    global_ratio = (
        product_stats.agg(stats_agg.alias("everything"))
        .select(_shrink_to_prior(1.0, "everything"))
        .first()[0]
    )

    stats_by_level = {
        level: product_stats.groupBy(level).agg(stats_agg.alias(f"of_{level}"))
        for level in levels
    }
    smoothed_ratio = _shrink_to_prior(
        _shrink_to_prior(global_ratio, "of_sub_category"), "of_product_id"
    )
    model = join_lookups(
        product_stats, stats_by_level, "left", spread_by="prod_id"
    ).select("prod_id", smoothed_ratio.alias("cost_share"))
    return model.union(
        facts.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), F.lit(global_ratio)
        )
    )


def predict(facts: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_profit`` column to the facts, computed without using their actual profit."""
    fallback_ratio = model.filter("prod_id IS NULL").first().cost_share
    cost = _undiscounted_sales() * F.coalesce("cost_share", F.lit(fallback_ratio))
    return join_dimensions(facts, model, how="left").select(
        *facts.columns, (F.col("sales").cast("double") - cost).alias("predicted_profit")
    )
