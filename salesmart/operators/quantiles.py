"""Discrete (non-interpolated) quantiles per group, for groups of any size.

The input rows are never sorted. The first pass builds a quantile sketch per group to approximate the target ranks. The
second pass counts values near those ranks individually and everything else in coarse bins. Quantiles are then computed
from that histogram, which is a small fraction of the table's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import is_small, join_lookup
from salesmart.operators.numbering import running_total
from salesmart.storage.scratch import materialize

# The rank error of Spark's quantile sketch is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000

# A histogram that is too large for one window per group is processed in slices of 16,384 bins.
_SLICE_BITS = 14


def cumulate(
    histogram: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the cumulative ``rows_through`` and total ``group_rows`` to a ``rows`` histogram with few bins per group."""
    window = Window.partitionBy(*group_by)
    return histogram.withColumns(
        {
            "rows_through": F.sum("rows").over(window.orderBy(*order_by)),
            "group_rows": F.sum("rows").over(window),
        }
    )


def _cumulate_by_range_partition(
    histogram: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`cumulate`, for any number of bins. A global range sort spreads large groups across tasks."""
    ranked = running_total(histogram, [*group_by, *order_by], "rows")
    sliced = ranked.withColumn("slice", F.shiftright("position", _SLICE_BITS))
    window = Window.partitionBy(*group_by)
    group_stats = sliced.groupBy(*group_by, "slice").agg(
        F.min(F.min(F.col("running_total") - F.col("rows")))
        .over(window)
        .alias("rows_before"),
        F.sum(F.sum("rows")).over(window).alias("group_rows"),
    )
    cumulative_count = F.col("running_total") - F.col("rows_before")
    return sliced.join(group_stats, [*group_by, "slice"]).withColumn(
        "rows_through", cumulative_count
    )


def value_at_quantile(value_column: str, quantile: Fraction) -> Column:
    """Return an aggregate expression for a cumulative histogram's value at rank ``ceil(group_rows * quantile)``."""
    reaches_rank = (
        F.col("rows_through") * quantile.denominator
        >= F.col("group_rows") * quantile.numerator
    )
    return F.min_by(value_column, F.when(reaches_rank, F.col("rows_through")))


def _build_adaptive_histogram(
    df: DataFrame,
    key_column: str,
    group_by: Sequence[str],
    value_column: str,
    intervals: Sequence[tuple[float, float]],
) -> DataFrame:
    """Count each group's non-null values in bins keyed by ``stretch`` and ``value``, which preserve value order.

    Each interval is a pair of quantiles. Between their estimates, every distinct value has its own bin. Each range
    outside the intervals is collapsed into one bin with a null ``value``.
    """
    values = df.dropna(subset=value_column).select(
        key_column, *group_by, F.col(value_column).alias("value")
    )
    values = values.withColumn("rough", F.col("value").cast("double"))
    sketch = F.percentile_approx(
        "rough", [q for interval in intervals for q in interval], SKETCH_ACCURACY
    )
    estimates = materialize(values.groupBy(*group_by).agg(sketch.alias("edges")))

    num_entered_expr = " + ".join(
        f"int(edges[{2 * i}] <= rough)" for i in range(len(intervals))
    )
    num_exited_expr = " + ".join(
        f"int(edges[{2 * i + 1}] < rough)" for i in range(len(intervals))
    )
    return (
        join_lookup(values, estimates, group_by, "inner", spread_by=key_column)
        .selectExpr(
            *group_by,
            "value",
            f"{num_entered_expr} AS spans_entered",
            f"{num_exited_expr} AS spans_left",
        )
        .groupBy(
            *group_by,
            F.expr("spans_entered + spans_left AS stretch"),
            F.expr("if(spans_entered > spans_left, value, NULL) AS value"),
        )
        .agg(F.count("*").alias("rows"))
    )


def exact_quantiles(
    df: DataFrame,
    key_column: str,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute one column per named quantile ``q`` for each group: the value at ascending rank ``ceil(n * q)``.

    ``key_column`` distinguishes rows within a group. Values within twice the sketch's error of each target rank are
    counted individually, so the sketch affects only the histogram's size, never the result.
    """
    margin = 2 / SKETCH_ACCURACY
    intervals = [
        (max(q - margin, 0.0), min(q + margin, 1.0)) for q in quantiles.values()
    ]
    histogram = materialize(
        _build_adaptive_histogram(df, key_column, group_by, value_column, intervals)
    )
    add_cumulative_counts = (
        cumulate if is_small(histogram) else _cumulate_by_range_partition
    )
    sketch_error = F.raise_error("The quantile sketch exceeded its error bound.")
    return (
        add_cumulative_counts(histogram, group_by, ["stretch", "value"])
        .groupBy(*group_by)
        .agg(
            *(
                F.coalesce(value_at_quantile("value", q), sketch_error).alias(name)
                for name, q in quantiles.items()
            )
        )
    )


def approx_percentiles(
    df: DataFrame,
    key_column: str,
    group_by: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return ``group_rows`` and a ``value`` within the sketch's rank error for each group and ``percentile``.

    The sketch operates on doubles. Only the original values that match its estimates are counted individually, and the
    one nearest the target rank is returned. ``key_column`` distinguishes rows within a group.
    """
    intervals = [(percentile / 100, percentile / 100) for percentile in percentiles]
    histogram = cumulate(
        _build_adaptive_histogram(df, key_column, group_by, value_column, intervals),
        group_by,
        ["stretch", "value"],
    )
    target_rank = F.ceil(F.col("group_rows") * F.col("percentile") / 100)
    first_rank = F.col("rows_through") - F.col("rows") + 1
    last_rank = F.col("rows_through")
    distance = F.greatest(first_rank - target_rank, target_rank - last_rank, F.lit(0))
    return (
        histogram.dropna(subset="value")
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .groupBy(*group_by, "percentile", "group_rows")
        .agg(F.min_by("value", F.struct(distance, "value")).alias("value"))
    )
