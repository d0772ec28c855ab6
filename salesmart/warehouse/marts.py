"""Data marts built from the star schema: a denormalized line-level table and an order-level fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.products import returned_orders
from salesmart.functions.dates import parse_date_id
from salesmart.functions.money import money_totals
from salesmart.model import CUSTOMER_DIM, GEO_DIM, PRODUCT_DIM, SHIPPING_DIM
from salesmart.operators.blocks import allow_subset_copartitioning, lookup_in_blocks
from salesmart.storage.scratch import scratch_scope
from salesmart.storage.store import COMPRESSION, Transaction
from salesmart.warehouse.integrity import assert_same_totals
from salesmart.warehouse.star import StarSchema, join_dimensions

SALES_MART = "sales_mart"
ORDER_FACT = "order_fact"


def denormalize_facts(star: StarSchema, flags: DataFrame) -> DataFrame:
    """Return every fact with its dates, the attributes of its four dimensions and its order's ``returned`` flag.

    The facts are repartitioned by order month before they are denormalized to avoid shuffling wide rows.
    """
    dimensions = SHIPPING_DIM, CUSTOMER_DIM, GEO_DIM, PRODUCT_DIM
    order_date = parse_date_id("order_date_id")
    facts = star.facts.withColumn(
        "order_month", F.year(order_date) * 100 + F.month(order_date)
    )
    lookups = {"order_id": returned_orders(flags)} | {
        table.primary_key: star[table] for table in dimensions
    }
    joined = lookup_in_blocks(facts, lookups, "order_month", spread_by="sales_id")
    return joined.select(
        "sales_id",
        "order_id",
        order_date.alias("order_date"),
        parse_date_id("ship_date_id").alias("ship_date"),
        "order_month",
        *(name for table in dimensions for name in table.columns[1:]),
        *("sales", "profit", "quantity", "discount"),
        F.isnotnull("returned").alias("returned"),
    )


@scratch_scope()
def write_sales_mart(
    star: StarSchema, flags: DataFrame, changes: Transaction
) -> DataFrame:
    """Write the output of :func:`denormalize_facts` partitioned by ``order_month`` and reconcile it with the facts."""
    lines = denormalize_facts(star, flags)
    folder = changes.new_folder(SALES_MART, lines.schema)
    with allow_subset_copartitioning(changes.spark):
        lines.write.partitionBy("order_month").parquet(folder, compression=COMPRESSION)
    written = changes.read(SALES_MART).select(lines.columns)
    assert_same_totals(star.facts, written)
    return written


def aggregate_orders(
    facts: DataFrame, customers: DataFrame, products: DataFrame, flags: DataFrame
) -> DataFrame:
    """Aggregate facts to one row per order with its customer, dates, counts, totals and ``returned`` flag.

    The customer comes from the order's first fact that matches the customer dimension. Counting distinct products makes
    Spark pre-aggregate by order and product, which reduces skew by spreading a very large order over many tasks.
    """
    known_customers = customers.selectExpr("cust_id", "true AS is_known")
    lines = join_dimensions(
        facts, known_customers, products.select("prod_id", "product_id"), how="left"
    )
    orders = lines.groupBy("order_id").agg(
        F.min_by("cust_id", F.when(F.col("is_known"), F.col("sales_id"))).alias(
            "cust_id"
        ),
        F.min(parse_date_id("order_date_id")).alias("order_date"),
        F.max(parse_date_id("ship_date_id")).alias("last_ship_date"),
        F.count("*").alias("line_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("total_quantity"),
        *money_totals(),
    )
    return orders.join(returned_orders(flags), "order_id", "left").withColumn(
        "returned", F.isnotnull("returned")
    )


def write_order_fact(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    flags: DataFrame,
    changes: Transaction,
) -> DataFrame:
    """Write the output of :func:`aggregate_orders` and reconcile it with the facts."""
    written = changes.replace(
        ORDER_FACT, aggregate_orders(facts, customers, products, flags)
    )
    totals = written.selectExpr(
        "line_count", "total_sales AS sales", "total_profit AS profit"
    )
    assert_same_totals(facts, totals, lines_per_row=F.col("line_count"))
    return written
