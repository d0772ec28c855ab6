"""Reconcile staging, the fact table and the reports using exact decimal totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import (
    AMOUNT_TYPE,
    exact_difference,
    profit_total,
    ratio,
    sales_total,
)
from salesmart.model import SALES_FACT, STG_ORDERS
from salesmart.operators.constraints import key_usage
from salesmart.operators.joins import join_lookup
from salesmart.warehouse import audit
from salesmart.warehouse.cleaning import rejection_reason

_CONTROL_TOTALS = {
    name: name
    for name in ("total_records", "total_sales", "total_profit", "avg_profit")
}

# Each check is (report, join key to the fact table, metric that must match).
_RECONCILIATION_CHECKS = (
    ("customers", "cust_id", "total_sales"),
    ("customers", "cust_id", "total_profit"),
    ("shipping", "ship_id", "total_sales"),
    ("shipping", "ship_id", "total_records"),
    ("cities", "geo_id", "total_profit"),
)


def _unpivot_metrics(totals: DataFrame, value_column: str, **metrics: str) -> DataFrame:
    """Unpivot a single-row result into ``metric`` and ``value_column``. ``metrics`` maps each metric to its column."""
    columns = [
        F.col(column).cast(AMOUNT_TYPE).alias(metric)
        for metric, column in metrics.items()
    ]
    return totals.unpivot([], columns, "metric", value_column)


def get_loadable_lines(staged: DataFrame) -> DataFrame:
    """Return the valid, deduplicated lines that a full load would keep, without ``row_id``. Nothing is written."""
    return staged.filter(rejection_reason().isNull()).drop("row_id").distinct()


def reconcile_layers(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return both layers' control totals and their difference (staging minus fact), also as a percentage of staging."""
    staging_totals = _unpivot_metrics(
        audit.compute_control_totals(staged, STG_ORDERS), "stg_value", **_CONTROL_TOTALS
    )
    fact_totals = _unpivot_metrics(
        audit.compute_control_totals(facts, SALES_FACT), "dw_value", **_CONTROL_TOTALS
    )
    return (
        staging_totals.join(fact_totals, "metric")
        .withColumn("difference", exact_difference("stg_value", "dw_value"))
        .withColumn("difference_pct", ratio("difference", "stg_value") * 100)
    )


def reconcile_reports(
    facts: DataFrame,
    customers: DataFrame,
    shipping_modes: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Compare the totals each report covers with the fact table totals, using one scan aggregated by foreign key."""
    dimensions = {"cust_id": customers, "ship_id": shipping_modes, "geo_id": locations}
    dimension_keys = {key: df.select(key) for key, df in dimensions.items()}
    usage = key_usage(
        facts, dimension_keys, total_sales=sales_total(), total_profit=profit_total()
    )
    # Reproduce join fan-out: a report counts a fact once per matching dimension row. Copy 0 represents the fact table.
    exploded = usage.selectExpr(
        "*", "uses AS total_records", "explode(sequence(0, definitions)) AS copy"
    )

    def build_total_sql(key: str, metric: str, copy_filter: str) -> str:
        sum_sql = (
            f"sum({metric}) FILTER (WHERE column_name = '{key}' AND copy {copy_filter})"
        )
        return f"cast(coalesce({sum_sql}, 0) AS {AMOUNT_TYPE.simpleString()})"

    structs_sql = ", ".join(
        f"struct('{report}' AS report, '{metric}' AS metric,"
        f" {build_total_sql(key, metric, '> 0')} AS report_value, {build_total_sql(key, metric, '= 0')} AS fact_value)"
        for report, key, metric in _RECONCILIATION_CHECKS
    )
    comparison = exploded.selectExpr(f"array({structs_sql}) AS rows").select(
        F.inline("rows")
    )
    return comparison.withColumn(
        "matches", F.col("report_value") == F.col("fact_value")
    )


def reconcile_orders(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each order's line count per layer, sales and profit differences (staging minus fact), and ``outcome``.

    The layers are unioned with opposite signs and summed, which needs one pre-aggregated shuffle and no join.
    """
    signed_lines = staged.selectExpr(
        "order_id", "true AS staged", "sales", "profit"
    ).union(facts.selectExpr("order_id", "false", "-sales", "-profit"))
    orders = signed_lines.groupBy("order_id").agg(
        F.count_if("staged").alias("stg_lines"),
        F.count_if(~F.col("staged")).alias("dw_lines"),
        sales_total().alias("sales_difference"),
        profit_total().alias("profit_difference"),
    )
    outcome = """CASE
        WHEN dw_lines = 0 THEN 'staging_only'
        WHEN stg_lines = 0 THEN 'fact_only'
        WHEN stg_lines = dw_lines AND sales_difference = 0 AND profit_difference = 0 THEN 'match'
        ELSE 'mismatch' END"""
    return orders.withColumn("outcome", F.expr(outcome))


def find_invalid_return_flags(
    flags: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return orders with conflicting return flags or no match in either layer, with their true and false flag counts."""
    flag_counts = flags.groupBy("order_id").agg(
        F.count_if("returned").alias("true_flags"),
        F.count_if(~F.col("returned")).alias("false_flags"),
    )
    known_orders = (
        staged.select("order_id")
        .union(facts.select("order_id"))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    violation = F.when(F.isnull("is_known"), "unknown_order").when(
        (F.col("true_flags") > 0) & (F.col("false_flags") > 0), "contradicting"
    )
    return (
        join_lookup(flag_counts, known_orders, "order_id", "left", spread_by=None)
        .select(*flag_counts.columns, violation.alias("problem"))
        .dropna(subset="problem")
    )
