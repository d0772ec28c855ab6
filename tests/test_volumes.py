"""Tests for detecting missing and duplicate loads, using injected volume anomalies."""

import math
import random
from datetime import date, timedelta

from salesmart.warehouse.volumes import daily_volumes
from tests.compare import collect_sorted_rows


def compute_daily_volumes(spark, line_counts):
    rows = [(int(f"{day:%Y%m%d}"), count) for day, count in line_counts.items()] + [
        (20240230, 500)
    ]
    facts_df = spark.createDataFrame(rows, "order_date_id int, n int").selectExpr(
        "*", "explode(array_repeat(0, n))"
    )
    return daily_volumes(facts_df)


def days(count):
    return [date(2024, 1, 1) + timedelta(offset) for offset in range(count)]


def test_detects_missing_and_duplicate_loads_despite_weekly_seasonality(spark):
    line_counts = {day: 150 if day.weekday() == 5 else 30 for day in days(84)}
    volumes_df = compute_daily_volumes(
        spark,
        line_counts
        | {date(2024, 2, 6): 0, date(2024, 2, 10): 30, date(2024, 2, 29): 60},
    )
    assert [row[0] for row in collect_sorted_rows(volumes_df)] == days(84)
    assert collect_sorted_rows(volumes_df.filter("verdict != 'usual'")) == [
        (date(2024, 2, 6), 0, 30, "low"),
        (date(2024, 2, 10), 30, 150, "low"),
        (date(2024, 2, 29), 60, 30, "high"),
    ]


def test_flags_every_day_of_long_outage_as_low(spark):
    outage_days = days(140)[50:85]
    volumes_df = compute_daily_volumes(
        spark, {day: 100 for day in days(140) if day not in outage_days}
    )
    assert collect_sorted_rows(volumes_df.filter("verdict != 'usual'")) == [
        (day, 0, 100, "low") for day in outage_days
    ]


def test_seasonality_closed_days_and_outlier_dates_cause_no_false_positives(spark):
    rng = random.Random(1)
    weekday_baselines = [100, 90, 95, 110, 140, 220, 0]
    seasonality = {
        month: 2 if month == 12 else 1 + 0.3 * math.sin(month / 2)
        for month in range(1, 13)
    }
    line_counts = {
        day: round(
            weekday_baselines[day.weekday()]
            * seasonality[day.month]
            * rng.uniform(0.88, 1.12)
        )
        for day in days(699)
    }
    volumes_df = compute_daily_volumes(
        spark,
        line_counts
        | {date(9999, 1, 1): 1, date(2024, 12, 8): 300, date(2024, 12, 15): 300},
    )
    assert volumes_df.count() == len(line_counts) + 1
    assert [
        row[0]
        for row in collect_sorted_rows(volumes_df.filter("verdict IN ('low', 'high')"))
    ] == [date(9999, 1, 1)]
