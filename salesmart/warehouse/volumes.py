"""Detect anomalies in daily fact counts that suggest a missed or duplicated load.

Control totals cannot detect this, because they still reconcile when a file is lost before staging. Each day is instead
compared with the same weekday in the surrounding weeks, which accounts for both weekly and seasonal patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date_id
from salesmart.storage.scratch import materialize


def daily_volumes(
    facts: DataFrame, weeks: int = 4, factor: float = 1.5, min_lines: int = 20
) -> DataFrame:
    """Return the ``line_count``, baseline (``usual_lines``) and anomaly status (``verdict``) per ``order_date``.

    The result covers every day with facts, plus every day between the first and last days with at least ``min_lines``.
    A day's neighbours are the nearest days with facts on the same weekday, up to ``weeks`` on each side, regardless of
    gaps. ``usual_lines`` is the lower median of their counts.

    The lowest and highest neighbours may be outliers themselves, so the thresholds exclude them. A day is ``low`` or
    ``high`` if it falls outside the remaining range by a ratio greater than ``factor``, and otherwise ``usual``. It is
    ``unjudged`` if it has fewer than three neighbours, if its baseline is below ``min_lines``, or if its weekday has
    facts in less than a third of the weeks.
    """
    counts_by_date_id = facts.groupBy("order_date_id").agg(F.count("*").alias("lines"))
    daily_counts = materialize(
        counts_by_date_id.select(
            parse_date_id("order_date_id").alias("order_date"), "lines"
        ).dropna()
    )
    date_range = daily_counts.filter(F.col("lines") >= min_lines).selectExpr(
        "sequence(min(order_date), max(order_date)) AS span"
    )
    all_days = daily_counts.join(
        date_range.select(F.explode("span").alias("order_date")), "order_date", "full"
    )

    # These windows hold one row per day, so their size depends on the date range, not the number of facts.
    weekday_window = Window.partitionBy(F.dayofweek("order_date"))
    neighbour_exprs = (
        f"lag(lines, {offset}) IGNORE NULLS OVER (PARTITION BY dayofweek(order_date) ORDER BY order_date {direction})"
        for direction in ("ASC", "DESC")
        for offset in range(1, weeks + 1)
    )
    baseline_df = all_days.select(
        "order_date",
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        F.expr(
            f"sort_array(array_compact(array({', '.join(neighbour_exprs)}))) AS neighbours"
        ),
        (
            F.count("lines").over(weekday_window) * 3
            >= F.count("*").over(weekday_window)
        ).alias("trades"),
    ).selectExpr(
        "*",
        "coalesce(get(neighbours, int((size(neighbours) - 1) DIV 2)), 0) AS usual_lines",
    )
    status_sql = f"""CASE
        WHEN NOT trades OR size(neighbours) < 3 OR usual_lines < {min_lines} THEN 'unjudged'
        WHEN line_count * {factor} < element_at(neighbours, 2) THEN 'low'
        WHEN line_count > element_at(neighbours, -2) * {factor} THEN 'high'
        ELSE 'usual' END"""
    return baseline_df.selectExpr(
        "order_date", "line_count", "usual_lines", f"{status_sql} AS verdict"
    )
