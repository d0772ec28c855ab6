"""Product analytics: sales, profitability, returns and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import is_valid_date_id, month_of, year_of
from salesmart.functions.money import (
    money_totals,
    zero_if_null,
    profit_total,
    ratio,
    sales_total,
)
from salesmart.operators.itemsets import find_frequent_itemsets, pair_lift
from salesmart.operators.joins import is_small, join_lookup
from salesmart.operators.numbering import running_total
from salesmart.operators.quantiles import exact_quantiles
from salesmart.operators.relational import top_k_per_group
from salesmart.storage.scratch import materialize
from salesmart.warehouse.star import join_dimensions


def join_product_attributes(
    facts: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given product attributes onto the facts, dropping rows with no matching product."""
    return join_dimensions(facts, products.select("prod_id", *attributes))


def get_profits_with_attribute(
    facts: DataFrame, products: DataFrame, attribute: str
) -> DataFrame:
    """Return each fact's ``sales_id`` and ``profit`` with one product attribute, for reuse across multiple scans.

    If the join requires a shuffle, the result is materialized to avoid recomputing it on each scan.
    """
    lines = join_product_attributes(facts, products, attribute).select(
        "sales_id", attribute, "profit"
    )
    return (
        lines if is_small(products.select("prod_id", attribute)) else materialize(lines)
    )


def monthly_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line count, sales and profit by category and order month, excluding invalid order dates."""
    return (
        join_product_attributes(
            facts.filter(is_valid_date_id("order_date_id")), products, "category"
        )
        .groupBy(
            "category",
            year_of("order_date_id").alias("year"),
            month_of("order_date_id").alias("month"),
        )
        .agg(F.count("*").alias("line_count"), *money_totals())
    )


def monthly_trend(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly sales with year-to-date sales, prior-year sales for the same month and year-over-year growth."""
    month_window = Window.partitionBy("category").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    return (
        monthly_sales(facts, products)
        .drop("line_count")
        .withColumn(
            "ytd_sales",
            F.sum("total_sales").over(
                Window.partitionBy("category", "year").orderBy("month")
            ),
        )
        .withColumn(
            "prior_year_sales",
            F.max("total_sales").over(month_window.rangeBetween(-12, -12)),
        )
        .withColumn(
            "growth",
            ratio(F.col("total_sales") - F.col("prior_year_sales"), "prior_year_sales"),
        )
    )


def returned_orders(return_flags: DataFrame) -> DataFrame:
    """Select the distinct orders with at least one true return flag, regardless of any conflicting flags."""
    return return_flags.filter("returned").select("order_id", "returned").distinct()


def returns_by_category(
    facts: DataFrame, products: DataFrame, return_flags: DataFrame
) -> DataFrame:
    """Compute return rate, net sales and net profit per subcategory. A return applies to every line of the order."""
    group_cols = ["category", "sub_category"]
    orders = (
        join_product_attributes(facts, products, *group_cols)
        .groupBy(*group_cols, "order_id")
        .agg(*money_totals())
    )
    is_returned = F.isnotnull("returned")
    return (
        orders.join(returned_orders(return_flags), "order_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_returned).alias("returned_orders"),
            ratio(F.count_if(is_returned), F.count("*")).alias("return_rate"),
            zero_if_null(sales_total(F.when(is_returned, F.col("total_sales")))).alias(
                "returned_sales"
            ),
            zero_if_null(sales_total(F.when(~is_returned, F.col("total_sales")))).alias(
                "net_sales"
            ),
            zero_if_null(
                profit_total(F.when(~is_returned, F.col("total_profit")))
            ).alias("net_profit"),
        )
    )


def discount_profitability(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line count, loss-making line count, sales, profit and margin by category and discount."""
    return (
        join_product_attributes(facts, products, "category")
        .groupBy("category", "discount")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            *money_totals(),
        )
        .withColumn("margin", ratio("total_profit", "total_sales"))
    )


def top_products_per_state(
    facts: DataFrame, products: DataFrame, locations: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by sales in each state, breaking ties by lowest ``product_id``."""
    state_cols = ["country", "state"]
    lines = join_dimensions(
        facts,
        products.select("prod_id", "product_id"),
        locations.select("geo_id", *state_cols),
    )
    product_totals = lines.groupBy(*state_cols, "product_id").agg(*money_totals())
    top_products = top_k_per_group(
        product_totals, state_cols, [F.desc("total_sales"), "product_id"], k
    )
    return top_products.select(
        *state_cols, "position", "product_id", "total_sales", "total_profit"
    )


def abc_classes(
    facts: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the cumulative sales share of higher-ranked ones."""
    sales_by_key = facts.groupBy("prod_id").agg(sales_total().alias("sales"))
    product_sales = (
        sales_by_key.join(products, "prod_id")
        .groupBy("product_id")
        .agg(sales_total().alias("total_sales"))
    )
    ranked = running_total(
        product_sales.filter("total_sales > 0"),
        [F.desc("total_sales"), "product_id"],
        "total_sales",
    )
    preceding_x100 = (F.col("running_total") - F.col("total_sales")) * 100
    total = F.col("grand_total")
    abc_class = (
        F.when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    cumulative_sales = F.col("running_total").alias("cumulative_sales")
    return ranked.select(
        "product_id",
        "total_sales",
        "position",
        cumulative_sales,
        abc_class.alias("abc_class"),
    )


def profit_outliers(
    facts: DataFrame, products: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return facts whose profit is more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their subcategory."""
    lines = get_profits_with_attribute(facts, products, "sub_category")
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = exact_quantiles(
        lines, "sales_id", ["sub_category"], "profit", probabilities
    )
    scaled_iqr = (F.col("q3") - F.col("q1")) * iqr_multiplier
    bounds = materialize(
        quartiles.withColumns(
            {"low": F.col("q1") - scaled_iqr, "high": F.col("q3") + scaled_iqr}
        )
    )
    return (
        join_lookup(lines, bounds, "sub_category", "inner", spread_by="sales_id")
        .filter("profit < low OR profit > high")
        .selectExpr(
            *lines.columns, "q1", "q3", "if(profit < low, 'low', 'high') AS side"
        )
    )


def _get_basket_items(facts: DataFrame, products: DataFrame) -> DataFrame:
    return join_product_attributes(facts, products, "product_id").selectExpr(
        "order_id AS basket", "product_id AS item"
    )


def product_pairs(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders. A ``lift`` above 1 means more often than by chance."""
    pairs = pair_lift(_get_basket_items(facts, products))
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def product_bundles(
    facts: DataFrame,
    products: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Find frequent itemsets of two or more products that meet both ``min_orders`` and ``min_support``."""
    bundles = find_frequent_itemsets(
        _get_basket_items(facts, products), min_orders, min_support
    )
    return bundles.selectExpr(
        "items AS product_ids", "size(items) AS set_size", "baskets AS order_count"
    )
