"""Analytics jobs on the stored star schema: products, customers, shipping and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import customers, estimates, products, shipping
from salesmart.model import (
    CUSTOMER_DIM,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    STG_RETURNS,
)
from salesmart.storage.store import Store


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by category and month.

    ``ytd_sales`` accumulates from January. ``growth`` is year over year, and is null if the same month of the prior
    year had no sales. Fact rows without a matching product or a valid order date are excluded.
    """
    return products.monthly_trend(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per subcategory, along with sales and profit net of returns.

    If an order has any true return flag, all its lines count as returned. ``return_rate`` is a fraction of orders.
    """
    return products.returns_by_category(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM, STG_RETURNS)
    )


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit margin by category and discount to show which discount levels remain profitable.

    Returns one row per category and discount, with its line count, ``loss_lines``, sales, profit and ``margin``.
    """
    return products.discount_profitability(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def top_products_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by sales in each state, for inventory planning.

    Sales are aggregated across all dimension rows of a ``product_id``. Ties are broken by ascending id.
    """
    return products.top_products_per_state(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM, GEO_DIM), k
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of sales.

    Products with positive sales are ranked by descending sales. Class A runs until the cumulative share reaches 80%,
    B until it reaches 95%, and C is the rest.
    """
    return products.abc_classes(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def profit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose profit is an outlier within their subcategory.

    An outlier lies more than three interquartile ranges below the exact first quartile ``q1`` or above the third,
    ``q3``. Its ``side`` is low or high, respectively.
    """
    return products.profit_outliers(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product pairs that co-occur in two or more orders, as candidates for cross-selling.

    Returns order counts for the pair and each product. A ``lift`` above 1 means they co-occur more than by chance.
    """
    return products.product_pairs(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products ordered together.

    Minimum support is 10 orders or one in 5,000 orders, whichever is greater. Subsets of a larger itemset are also
    returned.
    """
    return products.product_bundles(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-shipment lead time in days, by shipping mode and year.

    Returns the mean, the exact median and 90th percentile, and the maximum. Lines with an invalid date, or a ship date
    before the order date, are excluded.
    """
    return shipping.lead_times(
        *Store(spark, data_dir).read_all(SALES_FACT, SHIPPING_DIM)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for customers with orders, for campaign targeting.

    Each score ranges from 1 for the worst quintile to 5 for the best, and ties share a score.
    ``recency_days`` is relative to the latest order date across all customers.
    """
    return customers.rfm_scores(
        *Store(spark, data_dir).read_all(SALES_FACT, CUSTOMER_DIM)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by first order month.

    Returns one row per cohort and month with orders: the ``active_customers``, their share of the cohort as
    ``retention``, and their sales.
    """
    return customers.cohort_retention(
        *Store(spark, data_dir).read_all(SALES_FACT, CUSTOMER_DIM)
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution on customer records so that each person's order history can be combined.

    Records match on ``customer_id``, or on name plus a sale at the same location, and matches are transitive.
    Returns every record with its group's lowest key as ``master_cust_id``, and the ``group_size``.
    """
    return customers.resolve_identities(
        *Store(spark, data_dir).read_all(CUSTOMER_DIM, SALES_FACT)
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by state, by country and overall, for dashboards.

    ``line_count`` is exact. The two distinct counts use sketches to avoid a large shuffle and are usually within 1%.
    """
    return estimates.distinct_orders(
        *Store(spark, data_dir).read_all(SALES_FACT, GEO_DIM)
    )


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of line profit per category, from the 1st to the 99th.

    Each ``approx_profit`` is an observed value, with a rank error of at most 0.05 percentile points.
    """
    return estimates.profit_percentiles(
        *Store(spark, data_dir).read_all(SALES_FACT, PRODUCT_DIM)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and location keys that appear in at least 1% of fact rows and could skew a join.

    Keys missing from their dimension are included. Null keys are excluded.
    """
    return estimates.heavy_keys(
        Store(spark, data_dir).read(SALES_FACT), ["cust_id", "prod_id", "geo_id"]
    )
