"""Jobs that compute the standard reports and publish them as views or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import (
    CUSTOMER_DIM,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    STG_ORDERS,
    STG_PEOPLE,
)
from salesmart.storage.catalog import Layer
from salesmart.storage.scratch import checkpoint
from salesmart.storage.store import Store
from salesmart.warehouse import geography_refresh, publishing, reports, views


def _register_star_tables(source: Store, output_dir: str, dw: str | None) -> Layer:
    return publishing.publish_in_place(
        source, publishing.VIEW_SOURCE_TABLES, Store(source.spark, output_dir), dw
    )


def _create_temp_view(view_name: str, report_df: DataFrame) -> DataFrame:
    report_df.createOrReplaceTempView(view_name)
    return report_df.sparkSession.table(view_name)


def _export_csv_report(
    report_name: str, report_df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Export a small, sorted report, checkpointed so that the export and the result share one fact table scan."""
    checkpointed_df = checkpoint(report_df)
    with Store(report_df.sparkSession, output_dir).transaction() as txn:
        publishing.export_report(report_name, checkpointed_df, txn, single_file=True)
    return checkpointed_df


def customers_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Aggregate distinct orders, sales and profit by customer and city.

    A customer's facts with no matching location are grouped under a null city. A customer with no purchases gets one
    null-city row with 0 orders. Replaces the temp view ``customers_summary`` and, if ``output_dir`` is set, the catalog
    view of the same name.
    """
    view_name = "customers_summary"
    source = Store(spark, data_dir)
    if output_dir:
        publishing.publish_views(
            _register_star_tables(source, output_dir, dw),
            {view_name: views.CUSTOMERS_SUMMARY},
        )
    return _create_temp_view(
        view_name,
        reports.customers_summary(*source.read_all(SALES_FACT, CUSTOMER_DIM, GEO_DIM)),
    )


def customers_summary_with_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stg: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Return the customer report enriched with a ``segment`` column from staging.

    The star schema has no per-customer segment, so it comes from the customer's latest staged order line, or is null
    if there is none. Replaces the temp view ``customers_summary_with_segment`` and, if ``output_dir`` is set, the
    catalog view of the same name.
    """
    view_name = publishing.SEGMENT_REPORT_VIEW
    source = Store(spark, data_dir)
    if output_dir:
        staging_layer = publishing.publish_in_place(
            source, [STG_ORDERS], Store(spark, output_dir), stg
        )
        publishing.publish_segment_report(
            staging_layer, _register_star_tables(source, output_dir, dw)
        )
    input_dfs = source.read_all(SALES_FACT, CUSTOMER_DIM, GEO_DIM, STG_ORDERS)
    return _create_temp_view(
        view_name, reports.customers_summary_with_segment(*input_dfs)
    )


def sales_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Aggregate distinct orders, sales, profit and average profit per order line by product category.

    An order is counted once in each of its categories, and facts with no matching product are excluded. Replaces the
    temp view ``v_sales_by_category`` and, if ``output_dir`` is set, the catalog view of the same name.
    """
    view_name = "v_sales_by_category"
    source = Store(spark, data_dir)
    if output_dir:
        publishing.publish_views(
            _register_star_tables(source, output_dir, dw),
            {view_name: views.SALES_BY_CATEGORY},
        )
    return _create_temp_view(
        view_name, reports.sales_by_category(*source.read_all(SALES_FACT, PRODUCT_DIM))
    )


def sales_by_geography(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Aggregate distinct orders, sales, profit and average profit per order line by city.

    All postal codes of a city are combined, and facts with no matching location are excluded. Replaces the temp view
    ``v_sales_by_geography`` and, if ``output_dir`` is set, the catalog view of the same name.
    """
    view_name = "v_sales_by_geography"
    source = Store(spark, data_dir)
    if output_dir:
        publishing.publish_views(
            _register_star_tables(source, output_dir, dw),
            {view_name: views.SALES_BY_GEOGRAPHY},
        )
    return _create_temp_view(
        view_name, reports.sales_by_geography(*source.read_all(SALES_FACT, GEO_DIM))
    )


def sales_by_shipping_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank shipping modes by sales and export the ranking as a single CSV file.

    In this report, ``total_orders`` counts order lines. Unused modes and facts with no matching mode are excluded.
    """
    input_dfs = Store(spark, data_dir).read_all(SALES_FACT, SHIPPING_DIM)
    return _export_csv_report(
        "sales_by_shipping_mode", reports.sales_by_shipping_mode(*input_dfs), output_dir
    )


def top_cities_by_avg_profit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cities by average profit per order line and export them as a single CSV file.

    There is no minimum line count, so interpret ``avg_profit`` alongside ``total_profit``. Ties are broken by name.
    """
    input_dfs = Store(spark, data_dir).read_all(SALES_FACT, GEO_DIM)
    return _export_csv_report(
        "top_cities_by_avg_profit", reports.get_top_cities(*input_dfs, k), output_dir
    )


def bottom_cities_by_avg_profit(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the bottom ``k`` cities by average profit per order line, in ascending order.

    There is no minimum line count, so interpret ``avg_profit`` alongside ``total_profit``. Ties are broken by name.
    """
    return reports.get_bottom_cities_by_avg_profit(
        *Store(spark, data_dir).read_all(SALES_FACT, GEO_DIM), k
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, distinct orders, sales and profit at each ``level``: city, state, country and all.

    An order that spans several cities is counted once in each row, so ``order_count`` is the only measure that is not
    additive across levels.
    """
    return reports.build_geography_rollup(
        *Store(spark, data_dir).read_all(SALES_FACT, GEO_DIM)
    )


def profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales region's order count, sales, profit, margin and ``managers``.

    Regions are not loaded into the star schema, so this reads the staged order lines without cleaning them.
    """
    return reports.summarize_profit_by_region(
        *Store(spark, data_dir).read_all(STG_ORDERS, STG_PEOPLE)
    )


def refresh_geography_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the materialized per-city report with newly staged orders, avoiding a full recompute.

    The fact aggregates are persisted, and later runs read only newly appended facts. Staged orders not yet in the star
    schema are merged in, so the result always matches a full recompute and repeated loads are idempotent.
    Returns each city with its ``outcome``: inserted (staged lines only), unchanged (facts only) or updated.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        geography_refresh.refresh_fact_report(source, txn)
        return geography_refresh.merge_orders(source.read(STG_ORDERS), txn).drop(
            "line_count"
        )
