"""Jobs that publish the warehouse as catalog tables, views, CSV exports and clustered tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import profit_total, sales_total
from salesmart.model import CUSTOMER_DIM, GEO_DIM, SALES_FACT, WAREHOUSE_TABLES, Table
from salesmart.operators.relational import union_all
from salesmart.session import map_concurrently
from salesmart.storage import layout
from salesmart.storage.catalog import require_read_only_query
from salesmart.storage.csv_export import ROWS_PER_FILE, read_csv
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Store
from salesmart.warehouse import publishing, reports
from salesmart.warehouse.star import read_warehouse_table

SEGMENT_TOTALS = """
    SELECT segment, count(DISTINCT cust_id) AS customer_count, count(*) AS row_count, sum(total_orders) AS total_orders,
           sum(total_sales) AS total_sales, sum(total_profit) AS total_profit
    FROM customers_summary_with_segment GROUP BY segment
"""


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stg: str | None = None,
    dw: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Write all nine tables and register them, with their comments, in the staging and warehouse namespaces.

    An empty calendar dimension is created if the source has none. ``reset`` first drops everything in both namespaces.
    Returns one row per column, describing it from the catalog metadata and the written files.
    """
    source = Store(spark, data_dir)
    target = Store(spark, output_dir)
    with target.transaction() as txn:
        map_concurrently(
            spark,
            WAREHOUSE_TABLES,
            lambda table: txn.replace(table, read_warehouse_table(source, table)),
        )
    layers = publishing.publish_tables(target, stg, dw, reset)
    return union_all(layers[table.layer].describe(table) for table in WAREHOUSE_TABLES)


def publish_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Publish the customer, category and geography reports as catalog views with comments.

    The star schema tables are registered in place without copying data, so later loads into either ``data_dir`` or
    ``output_dir`` are visible immediately. Returns each view's row count and totals, queried through the view.
    """
    layer = publishing.publish_in_place(
        Store(spark, data_dir),
        publishing.VIEW_SOURCE_TABLES,
        Store(spark, output_dir),
        dw,
    )
    publishing.publish_views(layer)
    return publishing.compute_view_totals(layer)


def query_warehouse(
    spark: SparkSession, data_dir: str, statement: str = SEGMENT_TOTALS
) -> DataFrame:
    """Run a SELECT statement against the current warehouse. The default query aggregates customers by segment.

    The statement can reference the tables (``stg_orders``, ``sales_fact`` and so on), the four published views and
    ``customers_summary_with_segment``. They are registered as temp views, so no catalog is needed and nothing is
    written.
    """
    require_read_only_query(spark, statement)
    publishing.create_temp_views(Store(spark, data_dir), statement)
    return spark.sql(statement)


def export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the customer report as UTF-8 CSV files, sorted by sales in descending order.

    Each run overwrites ``<output_dir>/customers_summary_csv/``. Every file has a header, and the sort order is
    preserved across files in filename order. ``single_file`` raises ValueError if the report exceeds ``ROWS_PER_FILE``
    rows. Returns the exported records, read back as strings and numbered by ``position``.
    """
    summary_df = reports.customers_summary(
        *Store(spark, data_dir).read_all(SALES_FACT, CUSTOMER_DIM, GEO_DIM)
    )
    if single_file and (summary_df := materialize(summary_df)).count() > ROWS_PER_FILE:
        raise ValueError(
            f"The report has more than {ROWS_PER_FILE:,} rows, too many for a single file."
        )
    report_df = publishing.sort_customers_by_sales(summary_df)
    with Store(spark, output_dir).transaction() as txn:
        export_dir = publishing.export_report(
            "customers_summary", report_df, txn, single_file
        )
    return read_csv(spark, export_dir, report_df.columns)


def write_clustered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: Table = SALES_FACT,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Rewrite a table clustered by its common filter columns to enable file skipping.

    By default, the fact table is clustered by order date. Returns one row per clustering key value in the written
    data: its row count, its sales and profit totals if applicable, and the first and last files that contain it.
    """
    by = by or table.cluster_by or table.columns[:1]
    source_df = Store(spark, data_dir).read(table)
    with Store(spark, output_dir).transaction() as txn:
        table_dir = txn.new_folder(table, source_df.schema)
        clustered_df = layout.write_clustered(
            source_df, table_dir, by, table.primary_key, table.searched_by
        )
    money_aggs = (
        {"total_sales": sales_total(), "total_profit": profit_total()}
        if "sales" in table.columns
        else {}
    )
    return layout.describe_layout(
        clustered_df, by, line_count=F.count("*"), **money_aggs
    )
