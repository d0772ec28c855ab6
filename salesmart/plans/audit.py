"""Data quality and reconciliation jobs for staging and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import (
    CUSTOMER_DIM,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    STG_ORDERS,
    STG_RETURNS,
)
from salesmart.storage.store import Store
from salesmart.warehouse import audit, drift, reconciliation, reports, volumes
from salesmart.warehouse.star import StarSchema


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all audit checks concurrently and summarize them as fourteen findings.

    Each check's result is stored as ``audit_<check>``. The findings cover differences between staging and the fact
    table, duplicate dimension keys, orphaned fact rows, amounts missing from each report, and negative-profit lines.
    A finding of 0 is ``clear``. Findings never fail the job, and the audited tables are not modified.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        return audit.run_audit(source.read(STG_ORDERS), StarSchema.read(source), txn)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in staging, the fact table and the three large dimensions, as a quick check for incomplete loads."""
    source = Store(spark, data_dir)
    return audit.table_row_counts(
        {table: source.read(table) for table in audit.COUNTED_TABLES}
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product dimension rows per category, largest first, to reveal unexpected or skewed categories.

    A product has several rows, so these are not distinct product counts.
    """
    return audit.category_distribution(Store(spark, data_dir).read(PRODUCT_DIM))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage of product dimension rows, rounded to one decimal place."""
    return audit.category_share(Store(spark, data_dir).read(PRODUCT_DIM))


def dimension_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer ids, product ids and cities that appear in multiple dimension rows.

    The ``customer_id`` column holds all three key types, with cities as country-city-state. Some duplicates are
    expected, as products repeat per segment and cities per postal code; ``check_unique`` tests declared constraints.
    """
    source = Store(spark, data_dir)
    return audit.dimension_duplicates(
        {table: source.read(table) for table in (CUSTOMER_DIM, PRODUCT_DIM, GEO_DIM)}
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with a null or unmatched foreign key per dimension; reports on that dimension omit them."""
    return audit.orphan_counts(StarSchema.read(Store(spark, data_dir)))


def staging_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of staging control totals: line count, sales, profit, mean profit and order date range."""
    return audit.staging_totals(Store(spark, data_dir).read(STG_ORDERS))


def fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of fact table control totals for reconciliation with staging and the reports."""
    return audit.fact_totals(Store(spark, data_dir).read(SALES_FACT))


def customers_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer report's grand totals, which match ``fact_totals`` if every fact row has a known customer.

    ``total_customers`` counts the report's (customer, city) rows, not distinct customers.
    """
    tables = Store(spark, data_dir).read_all(SALES_FACT, CUSTOMER_DIM, GEO_DIM)
    return audit.customers_summary_totals(reports.customers_summary(*tables))


def shipping_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping report's grand totals, which match ``fact_totals`` if every fact row has a known mode."""
    tables = Store(spark, data_dir).read_all(SALES_FACT, SHIPPING_DIM)
    return audit.shipping_report_totals(reports.sales_by_shipping_mode(*tables))


def city_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit across cities, which matches ``fact_totals`` if every fact row has a known location.

    ``overall_avg_profit`` is the unweighted mean of the city means, and so differs from the mean per line.
    """
    return audit.city_report_totals(
        reports.compute_city_profits(
            *Store(spark, data_dir).read_all(SALES_FACT, GEO_DIM)
        )
    )


def negative_profit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with negative profit; a spike suggests incorrect prices or costs."""
    return audit.negative_profit_count(Store(spark, data_dir).read(SALES_FACT))


def discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean discount in the fact table; values outside [0, 1] are invalid."""
    return audit.discount_range(Store(spark, data_dir).read(SALES_FACT))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest staged order dates and the days between them, to reveal mistyped years."""
    return audit.order_date_range(Store(spark, data_dir).read(STG_ORDERS))


def check_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous fact row counts per order date, which can indicate a missed or duplicate load.

    Returns each trading day's ``line_count``, a ``usual_lines`` baseline from the same weekday in the nearest weeks
    with data, and a ``verdict``: low or high if the count is outside their typical range by more than a factor of 1.5,
    unjudged if there is insufficient data, and usual otherwise.
    """
    return volumes.daily_volumes(Store(spark, data_dir).read(SALES_FACT))


def check_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between staging and the stored fact rows, to detect source changes before loading.

    Returns one row per attribute, such as category or discount: counts of values found only in staging or only in the
    star schema, the ``drift`` from 0 (identical distributions) to 1 (disjoint), and the value whose share changed most.
    """
    source = Store(spark, data_dir)
    return drift.compute_load_drift(source.read(STG_ORDERS), StarSchema.read(source))


def check_return_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with invalid return flags, since no constraints are enforced on the returns table.

    The ``problem`` is unknown_order if the order is in neither staging nor the fact table, or else contradicting if it
    is flagged both true and false. An empty result means all flags are valid.
    """
    return reconciliation.find_invalid_return_flags(
        *Store(spark, data_dir).read_all(STG_RETURNS, STG_ORDERS, SALES_FACT)
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging totals before and after the cleaning applied by a full load, without writing anything.

    Returns both values of line count, sales, profit and mean profit, with the difference and percentage difference.
    """
    staging_df = Store(spark, data_dir).read(STG_ORDERS)
    return reconciliation.reconcile_layers(
        staging_df, reconciliation.get_loadable_lines(staging_df)
    )


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the customer, shipping and city report totals exactly match the fact table.

    Returns five comparisons. Mismatches come from fact rows with no matching key in the report's dimension.
    """
    tables = Store(spark, data_dir).read_all(
        SALES_FACT, CUSTOMER_DIM, SHIPPING_DIM, GEO_DIM
    )
    return reconciliation.reconcile_reports(*tables)


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table per order to locate discrepancies in their totals.

    Returns each order's line count in both layers, the sales and profit differences (staging minus fact), and an
    ``outcome``: match, mismatch, staging_only or fact_only.
    """
    return reconciliation.reconcile_orders(
        *Store(spark, data_dir).read_all(STG_ORDERS, SALES_FACT)
    )
