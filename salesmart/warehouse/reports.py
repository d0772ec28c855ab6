"""The standard sales reports.

When all measures are additive, facts are pre-aggregated by surrogate key before the dimension join, so the join sees
one row per key regardless of skew. Distinct order counts are non-additive; for those Spark shuffles by group and order
together, which distributes a skewed group across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import (
    exact_mean,
    money_totals,
    profit_total,
    ratio,
    sales_total,
)
from salesmart.operators.joins import find_hot_keys, join_lookup
from salesmart.warehouse import views
from salesmart.warehouse.star import get_latest_customers, join_dimensions
from salesmart.warehouse.views import CITY_COLUMNS

PLACE_HIERARCHY = ("country", "state", "city")


def customers_summary(
    facts: DataFrame, customers: DataFrame, places: DataFrame, gather: bool = False
) -> DataFrame:
    """Aggregate distinct orders, sales and profit by customer and city.

    Facts without a known location are grouped under a null city. A customer with no purchases has one such row, with
    0 orders and null sums.

    With ``gather``, facts of non-skewed customers are repartitioned by customer, so they need one shuffle instead of
    three. Handling the hot keys separately costs two extra scans of the facts.
    """
    build_report = views.CUSTOMERS_SUMMARY.over
    if not gather:
        return build_report(facts, places, customer_dim=customers)
    (hot_key_hashes,) = find_hot_keys(facts, ["cust_id"])
    is_hot = F.xxhash64(F.col("cust_id").cast(facts.schema["cust_id"].dataType)).isin(
        list(hot_key_hashes)
    )
    non_skewed_df = build_report(
        facts.filter(~is_hot),
        places,
        repartition_by="cust_id",
        customer_dim=customers.filter(~is_hot),
    )
    return non_skewed_df.unionByName(
        build_report(
            facts.filter(is_hot), places, customer_dim=customers.filter(is_hot)
        )
    )


def customers_summary_with_segment(
    facts: DataFrame, customers: DataFrame, places: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the customer summary with the ``segment`` of each customer's latest order line; null if there is none."""
    customer_segments = join_lookup(
        customers,
        get_latest_customers(lines, "segment"),
        "customer_id",
        "left",
        spread_by="cust_id",
    )
    return views.CUSTOMERS_SUMMARY_WITH_SEGMENT.over(
        facts, places, customer_segments=customer_segments
    )


def sales_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by category. Orders count once per category; ``avg_profit_per_order`` is the mean per line."""
    return views.SALES_BY_CATEGORY.over(facts, products)


def sales_by_geography(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate sales by city. Orders count once per city; ``avg_profit_per_order`` is the mean per line."""
    return views.SALES_BY_GEOGRAPHY.over(facts, places)


def join_cities(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Join country, state and city to the facts, dropping facts without a known location."""
    return join_dimensions(facts, places.select("geo_id", *PLACE_HIERARCHY))


def sales_by_shipping_mode(facts: DataFrame, shipping_modes: DataFrame) -> DataFrame:
    """Aggregate sales by shipping mode, highest first. ``total_orders`` counts lines, not distinct orders."""
    totals_by_key = facts.groupBy("ship_id").agg(
        sales_total().alias("sales"), F.count("*").alias("lines")
    )
    return shipping_report(totals_by_key, shipping_modes)


def shipping_report(totals_by_key: DataFrame, shipping_modes: DataFrame) -> DataFrame:
    """Build the :func:`sales_by_shipping_mode` report from ``sales`` and ``lines`` pre-aggregated by ``ship_id``."""
    return (
        totals_by_key.join(shipping_modes, "ship_id")
        .groupBy("shipping_mode")
        .agg(sales_total().alias("total_sales"), F.sum("lines").alias("total_orders"))
        .orderBy(F.desc_nulls_first("total_sales"), "shipping_mode")
    )


def compute_city_profits(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Compute mean and total line profit by city, state and country, combining each city's postal codes."""
    totals_by_key = facts.groupBy("geo_id").agg(
        profit_total().alias("profit"), F.count("*").alias("lines")
    )
    return build_city_report(totals_by_key, places)


def build_city_report(totals_by_key: DataFrame, places: DataFrame) -> DataFrame:
    """Build the :func:`compute_city_profits` report from ``profit`` and ``lines`` pre-aggregated by ``geo_id``."""
    return (
        totals_by_key.join(places, "geo_id")
        .groupBy(*CITY_COLUMNS)
        .agg(
            exact_mean(profit_total(), F.sum("lines")).alias("avg_profit"),
            profit_total().alias("total_profit"),
        )
    )


def get_top_cities(facts: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` cities with the highest mean line profit, breaking ties by ascending name."""
    return (
        compute_city_profits(facts, places)
        .orderBy(F.desc("avg_profit"), *CITY_COLUMNS)
        .limit(k)
    )


def get_bottom_cities_by_avg_profit(
    facts: DataFrame, places: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` cities with the lowest mean line profit, breaking ties by ascending name."""
    return (
        compute_city_profits(facts, places)
        .orderBy("avg_profit", *CITY_COLUMNS)
        .limit(k)
    )


def rollup_level(*hierarchy: str) -> Column:
    """Return the name of a row's most granular grouping column, or ``all``. Only valid inside a rollup."""
    return F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in reversed(hierarchy)),
        F.lit("all"),
    )


def build_geography_rollup(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up lines, distinct orders, sales and profit by city, with state and country subtotals and a grand total.

    A distinct count inside a rollup would shuffle every order once per level. Instead, each order is flagged on its
    first city within each group at each level. The flags are additive, so the rollup runs over city totals. The window
    that computes them sees one row per order and city, however many lines the order has.
    """
    order_cities = join_cities(facts, places).groupBy("order_id", *PLACE_HIERARCHY)
    order_cities = order_cities.agg(F.count("*").alias("line_count"), *money_totals())
    order_window = Window.partitionBy("order_id").orderBy("country", "state")
    is_new_country, is_new_state = (
        ~F.lag(name).over(order_window).eqNullSafe(F.col(name))
        for name in ("country", "state")
    )
    order_flags = {
        "city_orders": F.lit(True),
        "state_orders": is_new_country | is_new_state,
        "country_orders": is_new_country,
        "all_orders": F.row_number().over(order_window) == 1,
    }
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (*order_flags, "line_count", "total_sales", "total_profit")
    ]
    flagged_df = order_cities.withColumns(
        {name: is_first.cast("int") for name, is_first in order_flags.items()}
    )
    city_totals = flagged_df.groupBy(*PLACE_HIERARCHY).agg(*sum_exprs)
    rollup_df = city_totals.rollup(*PLACE_HIERARCHY).agg(
        rollup_level(*PLACE_HIERARCHY).alias("level"), *sum_exprs
    )
    order_count = F.coalesce(
        *(
            F.when(F.col("level") == name.removesuffix("_orders"), F.col(name))
            for name in order_flags
        )
    )
    return rollup_df.select(
        "level",
        *PLACE_HIERARCHY,
        "line_count",
        order_count.alias("order_count"),
        "total_sales",
        "total_profit",
    )


def summarize_profit_by_region(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Return orders, sales, profit, margin and managers for each sales region. Regions exist only in staging."""
    region_totals = lines.groupBy("region").agg(
        F.count_distinct("order_id").alias("order_count"), *money_totals()
    )
    region_managers = people.groupBy("region").agg(
        F.sort_array(F.collect_list("person")).alias("managers")
    )
    return region_totals.join(region_managers, "region", "left").select(
        "region",
        F.coalesce("managers", F.array()).alias("managers"),
        "order_count",
        "total_sales",
        "total_profit",
        ratio("total_profit", "total_sales").alias("margin"),
    )
