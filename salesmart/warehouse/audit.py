"""Data quality audit: row counts, duplicates, orphans, control totals and anomalies. Audited tables are not modified."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.money import (
    AMOUNT_TYPE,
    exact_mean,
    money_totals,
    zero_if_null,
    profit_total,
    sales_total,
)
from salesmart.model import (
    CUSTOMER_DIM,
    DIMENSIONS,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    STG_ORDERS,
    Table,
)
from salesmart.operators.constraints import key_usage
from salesmart.operators.relational import compute_metrics, union_all
from salesmart.session import map_concurrently, run_concurrently
from salesmart.storage.scratch import materialize, scratch_scope
from salesmart.storage.store import Transaction
from salesmart.warehouse import reports
from salesmart.warehouse.integrity import find_orphan_keys
from salesmart.warehouse.star import StarSchema

FINDINGS = "audit_findings"
COUNTED_TABLES = (STG_ORDERS, SALES_FACT, CUSTOMER_DIM, PRODUCT_DIM, GEO_DIM)

# Grouping keys for the duplicate check. They are deliberately coarser than the uniqueness constraints: a valid star
# schema has a product row per customer segment and a city row per postal code, and this check reports those counts.
_DUPLICATE_CHECK_KEYS = {
    CUSTOMER_DIM: ["customer_id"],
    PRODUCT_DIM: ["product_id"],
    GEO_DIM: ["country", "city", "state"],
}


def table_row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the label and row count of each table."""
    return union_all(
        df.selectExpr(f"'{table.label}' AS table_name", "count(*) AS record_count")
        for table, df in tables.items()
    )


def category_distribution(products_df: DataFrame) -> DataFrame:
    """Count product dimension rows per category, in descending order of count."""
    counts_df = products_df.groupBy("category").agg(F.count("*").alias("product_count"))
    return counts_df.orderBy(F.desc("product_count"), "category")


def category_share(products_df: DataFrame) -> DataFrame:
    """Return each category's row count and percentage of the product dimension, to one decimal place."""
    share_pct = (
        F.col("product_count").cast("decimal(20,0)")
        * 100
        / products_df.agg(F.count("*")).scalar()
    )
    counts_df = products_df.groupBy("category").agg(F.count("*").alias("product_count"))
    return counts_df.withColumn("share_pct", share_pct.cast("decimal(4,1)"))


def dimension_duplicates(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Find duplicate customer ids, product ids and cities. The ``customer_id`` column holds the key for all three."""
    return union_all(
        dimensions[table]
        .groupBy(*key)
        .agg(F.count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
        .select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("-", *key).alias("customer_id"),
            "duplicate_count",
        )
        for table, key in _DUPLICATE_CHECK_KEYS.items()
    )


def orphan_counts(star: StarSchema) -> DataFrame:
    """Count fact rows with a null or unmatched foreign key, per dimension."""
    return _count_orphans(find_orphan_keys(star))


def _count_orphans(orphan_keys_df: DataFrame) -> DataFrame:
    counts = {
        table.name: F.expr(
            f"coalesce(sum(uses) FILTER (WHERE column_name = '{table.primary_key}'), 0)"
        )
        for table in DIMENSIONS
    }
    return compute_metrics(orphan_keys_df, counts, "dimension", "orphaned_records")


def compute_control_totals(
    lines_df: DataFrame, table: Table, *extra_aggregates: Column
) -> DataFrame:
    """Return one row with the table's label, line count, total sales, total profit and average profit per line."""
    return lines_df.agg(
        F.lit(table.label).alias("source"),
        F.count("*").alias("total_records"),
        *money_totals(),
        exact_mean(profit_total(), F.count("profit")).alias("avg_profit"),
        *extra_aggregates,
    )


def staging_totals(staged: DataFrame) -> DataFrame:
    """Return the staging table's control totals, with its earliest and latest order date."""
    date_bounds = F.min("order_date").alias("min_date"), F.max("order_date").alias(
        "max_date"
    )
    return compute_control_totals(staged, STG_ORDERS, *date_bounds)


def fact_totals(facts_df: DataFrame) -> DataFrame:
    """Return the fact table's control totals."""
    return compute_control_totals(facts_df, SALES_FACT)


def customers_summary_totals(report_df: DataFrame) -> DataFrame:
    """Return the customer report's grand totals. ``total_customers`` counts (customer, city) rows."""
    return report_df.agg(
        F.count("*").alias("total_customers"),
        *(
            F.sum(name).alias(f"{name}_view")
            for name in ("total_orders", "total_sales", "total_profit")
        ),
    )


def shipping_report_totals(report_df: DataFrame) -> DataFrame:
    """Return the shipping report's grand totals."""
    return report_df.agg(
        F.count("*").alias("shipping_methods_count"),
        sales_total("total_sales").alias("total_sales_all_methods"),
        F.sum("total_orders").alias("total_orders_all_methods"),
    )


def city_report_totals(report_df: DataFrame) -> DataFrame:
    """Return the city profit report's grand totals.

    ``overall_avg_profit`` is the unweighted mean of the city means, not the mean per line. ``unique_cities`` counts
    names concatenated without a separator, so two cities whose concatenated names collide count once.
    """
    return report_df.agg(
        F.count_distinct(F.concat_ws("", *reports.CITY_COLUMNS)).alias("unique_cities"),
        exact_mean(profit_total("avg_profit"), F.count("avg_profit")).alias(
            "overall_avg_profit"
        ),
        profit_total("total_profit").alias("overall_total_profit"),
    )


def negative_profit_count(facts_df: DataFrame) -> DataFrame:
    """Count the lines with negative profit."""
    return facts_df.filter(F.col("profit") < 0).agg(
        F.count("*").alias("negative_profit_count")
    )


def _discount_aggregates() -> list[Column]:
    mean = exact_mean(
        F.sum(F.col("discount").cast("decimal(20,2)")),
        F.count("discount"),
        DecimalType(18, 16),
    )
    bounds = F.min("discount").alias("min_discount"), F.max("discount").alias(
        "max_discount"
    )
    return [*bounds, mean.alias("avg_discount")]


def discount_range(facts_df: DataFrame) -> DataFrame:
    """Return the minimum, maximum and average line discount."""
    return facts_df.agg(*_discount_aggregates())


def order_date_range(staged: DataFrame) -> DataFrame:
    """Return the earliest and latest staged order date and the number of days between them."""
    bounds_df = staged.agg(
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    )
    return bounds_df.withColumn(
        "date_range", F.datediff("latest_order", "earliest_order")
    )


def summarise_findings(results: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the results into one ``finding`` per check; a value of 0 is marked ``clear``.

    Each result contributes signed amounts to findings, so summing them gives the discrepancy between two results.
    """
    contributions = {
        "staging_totals": {
            "row_gap": "total_records",
            "sales_gap": "total_sales",
            "profit_gap": "total_profit",
        },
        "fact_totals": {
            "row_gap": "-total_records",
            "sales_gap": "-total_sales",
            "profit_gap": "-total_profit",
            "customer_report_gap": "total_sales",
            "shipping_report_gap": "total_sales",
            "city_report_gap": "total_profit",
        },
        "customers_summary_totals": {"customer_report_gap": "-total_sales_view"},
        "shipping_report_totals": {"shipping_report_gap": "-total_sales_all_methods"},
        "city_report_totals": {"city_report_gap": "-overall_total_profit"},
        "dimension_duplicates": {
            "duplicate_customers": f"int(table_name = '{CUSTOMER_DIM}')",
            "duplicate_products": f"int(table_name = '{PRODUCT_DIM}')",
            "duplicate_cities": f"int(table_name = '{GEO_DIM}')",
        },
        # dimension_duplicates may be empty, so seed its findings with zeros from a result that always has rows.
        "table_row_counts": {
            "duplicate_customers": "0",
            "duplicate_products": "0",
            "duplicate_cities": "0",
        },
        "orphan_counts": {
            "orphan_customers": f"if(dimension = '{CUSTOMER_DIM}', orphaned_records, 0)",
            "orphan_products": f"if(dimension = '{PRODUCT_DIM}', orphaned_records, 0)",
            "orphan_shipping": f"if(dimension = '{SHIPPING_DIM}', orphaned_records, 0)",
            "orphan_geo": f"if(dimension = '{GEO_DIM}', orphaned_records, 0)",
        },
        "negative_profit_count": {"negative_profit": "negative_profit_count"},
    }

    def unpivot_amounts(result_name: str) -> DataFrame:
        pairs = (
            f"'{name}', cast({sql} AS {AMOUNT_TYPE.simpleString()})"
            for name, sql in contributions[result_name].items()
        )
        return results[result_name].selectExpr(
            f"explode(map({', '.join(pairs)})) AS (check_name, amount)"
        )

    amounts_df = union_all(map(unpivot_amounts, contributions))
    findings_df = amounts_df.groupBy("check_name").agg(
        zero_if_null(F.sum("amount")).alias("finding")
    )
    return findings_df.withColumn("clear", F.col("finding") == 0)


def _run_totals_checks(staged: DataFrame, star: StarSchema) -> dict[str, DataFrame]:
    """Run the checks that share one aggregation over staging and one over the fact table."""
    loss_count = F.count_if(F.col("profit") < 0).alias("negative_profit_count")
    staging_totals_df, fact_totals_df = run_concurrently(
        staged.sparkSession,
        lambda: materialize(staging_totals(staged)),
        lambda: materialize(
            compute_control_totals(
                star.facts, SALES_FACT, loss_count, *_discount_aggregates()
            )
        ),
    )
    layer_counts_df = union_all([staging_totals_df, fact_totals_df]).selectExpr(
        "source AS table_name", "total_records AS record_count"
    )
    dimension_counts_df = table_row_counts(
        {table: star[table] for table in COUNTED_TABLES if table in DIMENSIONS}
    )
    return {
        "table_row_counts": layer_counts_df.union(dimension_counts_df),
        "staging_totals": staging_totals_df,
        "order_date_range": order_date_range(
            staging_totals_df.selectExpr(
                "explode(array(min_date, max_date)) AS order_date"
            )
        ),
        "fact_totals": fact_totals_df.select(fact_totals(star.facts).columns),
        "negative_profit_count": fact_totals_df.select("negative_profit_count"),
        "discount_range": fact_totals_df.select(discount_range(star.facts).columns),
    }


def _run_key_checks(star: StarSchema) -> dict[str, DataFrame]:
    """Run the checks that share one aggregation of the fact table by foreign key."""
    sales = sales_total(F.when(F.col("column_name") == "ship_id", F.col("sales")))
    profit = profit_total(F.when(F.col("column_name") == "geo_id", F.col("profit")))
    usage_df = materialize(
        key_usage(star.facts, star.dimension_keys(), sales=sales, profit=profit).filter(
            "uses > 0"
        )
    )

    def get_usage(key: str) -> DataFrame:
        return usage_df.filter(F.col("column_name") == key).withColumnsRenamed(
            {"key": key, "uses": "lines"}
        )

    return {
        "orphan_counts": _count_orphans(usage_df.filter("definitions = 0")),
        "shipping_report_totals": shipping_report_totals(
            reports.shipping_report(get_usage("ship_id"), star[SHIPPING_DIM])
        ),
        "city_report_totals": city_report_totals(
            reports.build_city_report(get_usage("geo_id"), star[GEO_DIM])
        ),
    }


def _run_other_checks(
    star: StarSchema, customers: DataFrame | None
) -> dict[str, DataFrame]:
    if customers is None:
        customers = reports.customers_summary(
            star.facts, star[CUSTOMER_DIM], star[GEO_DIM]
        )
    return {
        "customers_summary_totals": customers_summary_totals(customers),
        "category_distribution": category_distribution(star[PRODUCT_DIM]),
        "dimension_duplicates": dimension_duplicates(star.dimensions),
    }


@scratch_scope()
def run_audit(
    staged: DataFrame,
    star: StarSchema,
    changes: Transaction,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Run all checks, write each result to ``audit_<check>``, then write and return the findings.

    The checks share three scans of the fact table and one of staging, which run concurrently. Pass a precomputed
    customer report for ``star`` as ``customers`` to skip the most expensive scan.
    """

    def write_results(checks: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return map_concurrently(
            changes.spark,
            checks,
            lambda name: changes.replace(f"audit_{name}", checks[name]),
        )

    results = run_concurrently(
        changes.spark,
        lambda: write_results(_run_totals_checks(staged, star)),
        lambda: write_results(_run_key_checks(star)),
        lambda: write_results(_run_other_checks(star, customers)),
    )
    return changes.replace(FINDINGS, summarise_findings(ChainMap(*results)))
