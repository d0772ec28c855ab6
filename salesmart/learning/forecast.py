"""Forecast a year of monthly sales per category as a yearly trend multiplied by a seasonal index.

All categories are fitted at once, using aggregates and windows over their monthly totals. Levels and indices use
medians to stay robust to one-off spikes, such as a batch that was loaded multiple times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import zero_if_null, ratio

# Exponential decay factor: each year's weight relative to the following year.
YEARLY_DECAY = 0.8

# Prior weights, in order lines. A category's seasonal index and the global index are weighted equally when the month's
# median line count equals the category prior weight. The global index is shrunk towards 1 in the same way.
CATEGORY_SEASONALITY_PRIOR_LINES = 2000
GLOBAL_SEASONALITY_PRIOR_LINES = 50

# Ridge penalty, in squared years. Shrinks the slope towards 0 so that a short history does not produce a steep trend.
SLOPE_DAMPING = 0.1


def _shrink_to_prior(estimate_col: str, prior: Column, prior_weight: int) -> Column:
    line_count = zero_if_null(f"{estimate_col}_lines")
    return (F.coalesce(estimate_col, prior) * line_count + prior * prior_weight) / (
        line_count + prior_weight
    )


def _approx_median(value: Column | str) -> Column:
    """Approximate the median by averaging the two middle values from a bounded-size sketch."""
    middle_values = F.percentile_approx(value, [0.4999, 0.5001])
    return (middle_values[0] + middle_values[1]) / 2


def _compute_seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute each category's twelve seasonal indices: typical monthly sales relative to the year's median month."""
    median_sales = F.median("sales").over(Window.partitionBy("category", "year"))
    indexed = history.withColumn("index", ratio("sales", median_sales))
    category_indices = indexed.groupBy("category", "month").agg(
        _approx_median("index").alias("own"),
        _approx_median("line_count").alias("own_lines"),
    )
    global_indices = indexed.groupBy("month").agg(
        _approx_median("index").alias("shared"),
        F.sum("line_count").alias("shared_lines"),
    )
    category_months = (
        history.select("category")
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    seasonal_index = _shrink_to_prior(
        "own",
        _shrink_to_prior("shared", F.lit(1.0), GLOBAL_SEASONALITY_PRIOR_LINES),
        CATEGORY_SEASONALITY_PRIOR_LINES,
    )
    return (
        category_months.join(category_indices, ["category", "month"], "left")
        .join(global_indices, "month", "left")
        .select("category", "month", seasonal_index.alias("season"))
    )


def _forecast_levels(
    history: DataFrame, seasonal_indices: DataFrame, year: int
) -> DataFrame:
    """Forecast each category's median deseasonalized monthly sales in ``year`` by weighted regression on the year."""
    yearly_levels = (
        history.join(seasonal_indices, ["category", "month"])
        .groupBy("category", (F.col("year") - year).cast("double").alias("x"))
        .agg(
            _approx_median(ratio("sales", "season")).alias("y"),
            F.count("*").alias("months"),
        )
    )
    x, y = F.col("x"), F.col("y")
    weight = F.col("months") * F.pow(F.lit(YEARLY_DECAY), -x)

    def mean(value: Column) -> Column:
        return ratio(F.sum(value * weight), F.sum(weight))

    slope = (mean(x * y) - mean(x) * mean(y)) / (
        mean(x * x) - mean(x) * mean(x) + SLOPE_DAMPING
    )
    return yearly_levels.groupBy("category").agg(
        (mean(y) - slope * mean(x)).alias("level")
    )


def forecast_year(monthly_sales: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual sales per category for each month of ``year``, fitting on earlier years only."""
    history = monthly_sales.filter(F.col("year") < year).withColumn(
        "sales", F.expr("greatest(double(total_sales), 0)")
    )
    actuals = monthly_sales.filter(F.col("year") == year)
    seasonal_indices = _compute_seasonal_indices(history)
    return (
        seasonal_indices.join(
            _forecast_levels(history, seasonal_indices, year), "category"
        )
        .join(actuals, ["category", "month"], "left")
        .select(
            "category",
            "month",
            zero_if_null("total_sales").alias("actual_sales"),
            F.greatest(F.col("level") * F.col("season"), F.lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )
