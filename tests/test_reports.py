"""Tests comparing reports and audits on five synthetic order lines with hand-calculated results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from salesmart.model import CALENDAR_DIM, CUSTOMER_DIM
from salesmart.model import GEO_DIM, SALES_FACT
from salesmart.plans import audit, reports
from salesmart.plans.star import warehouse_full_load
from salesmart.storage.store import Store
from salesmart.warehouse.geography_refresh import COVERED_ORDERS
from tests.compare import (
    JOBS,
    assert_matches_sql,
    get_expected_sql,
    collect_sorted_rows,
)
from tests.rows import make_fact, make_dataframe, make_dataframe, line, write_tables


def make_sale_line(row_id, order_id, sales, profit, discount="0", **overrides):
    measures = {
        "sales": Decimal(sales),
        "profit": Decimal(profit),
        "discount": Decimal(discount),
    }
    return line(row_id, order_id=order_id, **measures, **overrides)


PHONE_PRODUCT = {
    "product_id": "P-2",
    "category": "Technology",
    "subcategory": "Phones",
    "product_name": "Phone",
}
TRADE_CUSTOMER = {"customer_id": "C-2", "customer_name": "Kim", "segment": "Trade"}
LINES = [
    make_sale_line(1, "O-1", "100", "20", order_date=date(2021, 1, 3)),
    make_sale_line(2, "O-1", "50.5", "-5", "0.2", **PHONE_PRODUCT),
    make_sale_line(3, "O-2", "200", "40", ship_mode="Same Day", state="West"),
    make_sale_line(
        4,
        "O-3",
        "90",
        "10",
        "0.1",
        ship_mode="Air",
        postal_code="01104",
        **TRADE_CUSTOMER,
    ),
    make_sale_line(
        5,
        "O-4",
        "30",
        "3",
        "0.05",
        city="Burlington",
        postal_code=None,
        **TRADE_CUSTOMER,
        **PHONE_PRODUCT,
    ),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Stage and load the five order lines, then add a third customer with no orders."""
    folder = write_tables(tmp_path_factory.mktemp("by_hand"), stg_orders=LINES)
    warehouse_full_load(spark, folder, folder)
    with Store(spark, folder).transaction() as txn:
        txn.append(
            CUSTOMER_DIM, make_dataframe(spark, CUSTOMER_DIM, [(3, "C-3", "Lee")])
        )
    return folder


ONE_THIRD = Decimal("0.3333333333333333")
EXPECTED_REPORT_ROWS = {
    "customers_summary": [
        (1, "C-1", "Ash", "Springfield", "East", "Norland", 1, 150.5, 15),
        (1, "C-1", "Ash", "Springfield", "West", "Norland", 1, 200, 40),
        (2, "C-2", "Kim", "Burlington", "East", "Norland", 1, 30, 3),
        (2, "C-2", "Kim", "Springfield", "East", "Norland", 1, 90, 10),
        (3, "C-3", "Lee", None, None, None, 0, None, None),
    ],
    "sales_by_category": [
        ("Furniture", 3, 390, 70, 23 + ONE_THIRD),
        ("Technology", 2, 80.5, -2, -1),
    ],
    "sales_by_geography": [
        ("Norland", "East", "Burlington", 1, 30, 3, 3),
        ("Norland", "East", "Springfield", 2, 240.5, 25, 8 + ONE_THIRD),
        ("Norland", "West", "Springfield", 1, 200, 40, 40),
    ],
    "category_share": [("Furniture", 2, 50), ("Technology", 2, 50)],
    "dimension_duplicates": [
        ("geo_dim", "Norland-Springfield-East", 2),
        ("product_dim", "P-1", 2),
        ("product_dim", "P-2", 2),
    ],
    "fact_totals": [("dw.sales_fact", 5, 470.5, 68, Decimal("13.6"))],
    "customers_summary_totals": [(5, 4, 470.5, 68)],
    "shipping_report_totals": [(3, 470.5, 5)],
    "city_report_totals": [(3, Decimal("17.1111111111111111"), 68)],
    "negative_profit_count": [(1,)],
    "discount_range": [(0, Decimal("0.2"), Decimal("0.07"))],
    "order_date_range": [(date(2021, 1, 3), date(2024, 3, 1), 1153)],
}


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_report_matches_expected_rows(spark, warehouse, name):
    assert (
        collect_sorted_rows(JOBS[name](spark, warehouse)) == EXPECTED_REPORT_ROWS[name]
    )


def test_calendar_uses_iso_weeks(spark, warehouse):
    days = collect_sorted_rows(Store(spark, warehouse).read(CALENDAR_DIM))
    assert days[0] == (20210103, 2021, 1, 1, 53, date(2021, 1, 3), "Sunday", False)
    assert days[-1] == (20240304, 2024, 1, 3, 10, date(2024, 3, 4), "Monday", True)


def test_clean_load_passes_reconciliation(spark, warehouse):
    assert all(
        row.matches for row in audit.reconcile_reports(spark, warehouse).collect()
    )
    assert {
        row.outcome for row in audit.reconcile_orders(spark, warehouse).collect()
    } == {"match"}


def export_and_read_lines(spark, folder, name):
    (export_folder,) = Store(spark, folder).folders(f"{name}_csv")
    (path,) = Path(export_folder.removeprefix("file:")).glob("*.csv")
    return path.read_text().splitlines()


def test_small_reports_are_exported_as_one_ordered_file(
    spark, warehouse, as_if_large, tmp_path
):
    reports.sales_by_shipping_mode(spark, warehouse, tmp_path)
    reports.top_cities_by_avg_profit(spark, warehouse, tmp_path, k=2)
    assert export_and_read_lines(spark, tmp_path, "sales_by_shipping_mode") == [
        "shipping_mode,total_sales,total_orders",
        "Same Day,200.0000,1",
        "Ground,180.5000,3",
        "Air,90.0000,1",
    ]
    assert export_and_read_lines(spark, tmp_path, "top_cities_by_avg_profit") == [
        "city,state,country,avg_profit,total_profit",
        "Springfield,West,Norland,40.0000000000000000,40.0000000000000000",
        "Springfield,East,Norland,8.3333333333333333,25.0000000000000000",
    ]


def test_reports_replace_their_temp_views(spark, warehouse, empty):
    reports.sales_by_category(spark, empty)
    reports.sales_by_category(spark, warehouse)
    assert (
        collect_sorted_rows(spark.sql("SELECT * FROM v_sales_by_category"))
        == EXPECTED_REPORT_ROWS["sales_by_category"]
    )


def test_audit_persists_every_check_result(spark, awkward, tmp_path):
    audit.data_quality_audit(spark, awkward, tmp_path)
    store = Store(spark, tmp_path)
    checks = [
        name.removeprefix("audit_")
        for name in store.names()
        if name != "audit_findings"
    ]
    assert len(checks) == 12
    for name in checks:
        assert_matches_sql(store.read(f"audit_{name}"), get_expected_sql(name), awkward)


def test_geography_refresh_is_idempotent(spark, awkward, tmp_path):
    initial_rows = collect_sorted_rows(
        reports.refresh_geography_report(spark, awkward, tmp_path)
    )
    assert (
        collect_sorted_rows(reports.refresh_geography_report(spark, awkward, tmp_path))
        == initial_rows
    )


def test_geography_refresh_matches_full_recompute_after_source_changes(spark, tmp_path):
    geo_row = (1, "Norland", "Springfield", "East", "01103")
    folder = write_tables(
        tmp_path,
        sales_fact=[make_fact(1), make_fact(2, geo_id=9)],
        geo_dim=[geo_row],
        stg_orders=[line(1)],
    )

    def write_and_refresh(table=None, rows=(), write_mode="append"):
        if table:
            with Store(spark, folder).transaction() as txn:
                getattr(txn, write_mode)(table, make_dataframe(spark, table, rows))
        refreshed_rows = collect_sorted_rows(
            reports.refresh_geography_report(spark, folder, tmp_path / "report")
        )
        assert refreshed_rows == collect_sorted_rows(
            reports.refresh_geography_report(spark, folder)
        )
        return len(Store(spark, tmp_path / "report").folders(COVERED_ORDERS)) > 1

    was_incremental = [
        write_and_refresh(),
        write_and_refresh(SALES_FACT, [make_fact(3), make_fact(4, order_id="O-1")]),
        write_and_refresh(SALES_FACT, [make_fact(5, order_id="F-1")]),
        write_and_refresh(GEO_DIM, [(9, *geo_row[1:])]),
        write_and_refresh(SALES_FACT, [make_fact(6)], "replace"),
    ]
    assert was_incremental == [False, True, False, False, False]
