"""Tests for sales and profit correction, using injected errors."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.model import STG_ORDERS
from salesmart.plans.staging import correct_line_financials
from salesmart.plans.star import warehouse_full_load
from salesmart.storage.store import Store
from salesmart.warehouse.financials import correct_financials
from tests.compare import collect_sorted_rows
from tests.rows import line, write_tables

# Five valid lines establish a list price of 100 and a unit cost of 80.
VALID_LINES = [line(row_id) for row_id in range(1, 6)]
SUSPECT_LINES = [
    line(11, sales=Decimal(0), quantity=2, discount=Decimal("0.1"), profit=Decimal(20)),
    line(12, sales=Decimal(10_000)),
    line(13, profit=Decimal(2000)),
    line(14, profit=Decimal(-9000)),
    line(15, sales=Decimal(25), discount=Decimal("0.75"), profit=Decimal(-55)),
    line(16, sales=Decimal(-100), quantity=-1, profit=Decimal(-20)),
    line(17, sales=Decimal(0), discount=Decimal(1), profit=Decimal(-80)),
    line(18, sales=Decimal(0), product_id="Rare"),
    line(19, sales=Decimal(0), quantity=2**31 - 1),
]


def test_corrects_only_invalid_amounts_with_enough_reference_data(spark, tmp_path):
    result_df = correct_line_financials(
        spark, write_tables(tmp_path, stg_orders=VALID_LINES + SUSPECT_LINES)
    )
    assert collect_sorted_rows(
        result_df.select("row_id", "sales", "sales_rule", "profit", "profit_rule")
    ) == [
        *((row_id, 100, None, 20, None) for row_id in range(1, 6)),
        (11, 180, "not_positive", 20, None),
        (12, 100, "off_list_price", 20, None),
        (13, 100, None, 20, "negative_cost"),
        (14, 100, None, 20, "excessive_cost"),
        (15, 25, None, -55, None),
        (16, -100, None, -20, None),
        (17, 0, None, -80, None),
        (18, 0, None, 20, None),
        (19, 0, None, 20, None),
    ]


def test_full_load_corrects_financials_when_enabled(spark, tmp_path):
    data_dir = write_tables(tmp_path, stg_orders=VALID_LINES + SUSPECT_LINES[1:4])
    loaded_df = warehouse_full_load(spark, data_dir, correct_financials=True)
    assert collect_sorted_rows(loaded_df.select("sales", "profit")) == [(100, 20)] * 8


def test_recovers_zeroed_sales_and_preserves_valid_sales(spark, sample):
    staged_df = Store(spark, sample).read(STG_ORDERS)
    valid_df = staged_df.filter(
        "sales > 0 AND quantity > 0 AND discount BETWEEN 0 AND 0.9"
    )
    corrupted_df = valid_df.withColumns(
        {"truth": F.col("sales"), "sales": F.expr("if(row_id % 20 = 0, 0.0, sales)")}
    )
    corrected_rows = correct_financials(corrupted_df).collect()
    recovered = [
        row.sales == row.truth for row in corrected_rows if row.row_id % 20 == 0
    ]
    assert sum(recovered) >= 0.98 * len(recovered) > 0
    assert all(row.sales == row.truth for row in corrected_rows if row.row_id % 20)


def test_preserves_all_rows_for_edge_case_and_empty_inputs(spark, awkward, empty):
    for data_dir in awkward, empty:
        original_df = (
            Store(spark, data_dir).read(STG_ORDERS).select("row_id", "sales", "profit")
        )
        corrected_df = correct_line_financials(spark, data_dir).dropna(
            subset=["sales", "profit"]
        )
        assert collect_sorted_rows(
            corrected_df.select("row_id", "original_sales", "original_profit")
        ) == collect_sorted_rows(original_df)
