"""Tests for money, date and casting expressions against values computed by hand or in Python."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import date_id, parse_date_id, is_leap_year
from salesmart.functions.fields import is_invalid, cast_or_null
from salesmart.functions.money import exact_difference, exact_mean, money_totals, ratio
from salesmart.model import STG_ORDERS, STG_RETURNS


def test_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    # Double rounding: 49,999,999 / 100,000,000 would become 0.5 if first rounded to four extra decimal places.
    cases = [
        (49_999_999, 10**8),
        (-49_999_999, 10**8),
        (1, 2),
        (-1, 2),
        (10**33 - 1, 10**13),
        (0, 5),
    ]
    cases += [
        (rng.randrange(-(10**20), 10**20), rng.randrange(1, 10**9)) for _ in range(200)
    ]
    df = spark.createDataFrame(
        [(Decimal(f"{unscaled}E-16"), n) for unscaled, n in cases],
        "total decimal(38,16), n long",
    )
    for (unscaled, n), (mean,) in zip(
        cases, df.select(exact_mean("total", "n")).collect()
    ):
        rounded = int(abs(Fraction(unscaled, n)) + Fraction(1, 2))
        assert Fraction(mean) * 10**16 == (rounded if unscaled > 0 else -rounded)


def test_division_by_zero_returns_null(spark):
    assert tuple(
        spark.range(1).select(exact_mean(F.lit(1), "id"), ratio(F.lit(1), "id")).first()
    ) == (None, None)


def test_totals_and_differences_preserve_decimal_scale(spark):
    amounts_df = spark.range(1000).selectExpr(
        "99999.9999 AS sales", "99999.9999999999999999 AS profit"
    )
    totals_df = amounts_df.agg(*money_totals()).select(
        "*", exact_difference("total_profit", F.lit(Decimal("1E-16")))
    )
    assert list(map(str, totals_df.first())) == [
        "99999999.9000",
        "99999999.9999999999999000",
        "99999999.9999999999998999",
    ]


def test_date_ids(spark):
    expected = {
        20240229: date(2024, 2, 29),
        20000229: date(2000, 2, 29),
        10000101: date(1000, 1, 1),
    }
    expected |= dict.fromkeys(
        [
            0,
            -20240101,
            19000229,
            20230229,
            20240431,
            20241301,
            20240100,
            9991231,
            2**31 - 1,
        ]
    )
    df = spark.createDataFrame([(key,) for key in expected], "id int").withColumn(
        "day", parse_date_id("id")
    )
    assert dict(df.collect()) == expected
    round_trip_df = df.dropna().select(date_id("day"), is_leap_year("day"))
    assert dict(round_trip_df.collect()) == {
        20240229: True,
        20000229: True,
        10000101: False,
    }


# The invalid values below are synthetic.
@pytest.mark.parametrize(
    ("field", "fitting", "unfit"),
    [
        (
            STG_ORDERS.field("quantity"),
            {"7": 7, " +007 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "2.5", "2.0", "1e1", "two", " ", "\t7", "7\n", "٧"],
        ),
        (
            STG_ORDERS.field("sales"),
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "99999.99994": Decimal("99999.9999"),
            },
            ["99999.99995", "1e3", ".5", "5.", "1,204.50", "$1", "NaN", "--1"],
        ),
        (
            STG_ORDERS.field("order_date"),
            {
                " 2024-02-29": date(2024, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "9999-12-31": date(9999, 12, 31),
            },
            [
                "2025-02-29",
                "2025-7-1",
                "2025-07",
                "0000-01-01",
                "2025-07-01 00:00",
                "01.07.2025",
            ],
        ),
        (
            STG_ORDERS.field("region"),
            {text: text for text in ("Uplands", "Uplands   ", " ", "\U0001f600" * 7)},
            ["Uplands!", " Uplands", "Uplands\t"],
        ),
        (
            STG_RETURNS.field("returned"),
            {"YES": True, " t ": True, "0": False, "No": False},
            ["ye", "on", "2", "1\t"],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_casts_and_validates_raw_strings(spark, field, fitting, unfit):
    df = spark.createDataFrame(
        [(text,) for text in [*fitting, *unfit, "", None]], f"{field.name} string"
    )
    rows = df.select("*", cast_or_null(field), is_invalid(field)).collect()
    actual = {text: (value, invalid) for text, value, invalid in rows}
    expected = {
        text: (value, False) for text, value in fitting.items()
    } | dict.fromkeys(unfit, (None, True))
    assert actual == expected | {"": (None, False), None: (None, False)}
