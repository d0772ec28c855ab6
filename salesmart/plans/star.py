"""Jobs that build and load the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import (
    CALENDAR_DIM,
    CUSTOMER_DIM,
    DIMENSIONS,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    STG_ORDERS,
    STG_RETURNS,
)
from salesmart.operators import keys
from salesmart.storage.store import Store
from salesmart.warehouse import cleaning, financials, loading, marts, restatement, star
from salesmart.warehouse.end_to_end import run_nightly, run_warehouse


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ``cust_id`` surrogate key to every staged customer without using a database sequence.

    Existing customers keep their key, the lowest if they have several. New customers are flagged ``is_new`` and get
    keys above the existing maximum in ``customer_id`` order, so assignment is deterministic on any cluster.
    """
    source = Store(spark, data_dir)
    return keys.assign_surrogate_keys(
        source.read(STG_ORDERS), ["customer_id"], "cust_id", source.read(CUSTOMER_DIM)
    )


def build_shipping_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping dimension from staging only: one row per ``ship_mode``, with keys starting at 1."""
    return star.build_dimension(Store(spark, data_dir).read(STG_ORDERS), SHIPPING_DIM)


def build_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from staging only: one row per ``customer_id``, with keys starting at 1.

    Name and segment can change, so both are taken from the latest order line, by order date and then ``row_id``.
    """
    return star.build_customers_with_segment(Store(spark, data_dir).read(STG_ORDERS))


def build_geo_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from staging only, with keys starting at 1.

    There is one row per country, city, state and postal code. Locations without a postal code are included so that
    their sales are still attributed to a city.
    """
    return star.build_dimension(Store(spark, data_dir).read(STG_ORDERS), GEO_DIM)


def build_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from staging only, with keys starting at 1.

    This dimension also holds the customer segment, so a ``product_id`` has one row for each combination of name,
    category and segment it was sold under.
    """
    return star.build_dimension(Store(spark, data_dir).read(STG_ORDERS), PRODUCT_DIM)


def build_calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with one row per day from the earliest to the latest staged order or ship date.

    Days without sales are included. Weeks follow ISO 8601, and day names are in English.
    """
    return star.build_calendar(
        star.extract_line_dates(Store(spark, data_dir).read(STG_ORDERS))
    )


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per staged order line, looking up keys in the existing dimensions. No cleaning is applied.

    The joins never drop or duplicate rows: an unmatched member gets a null key, and a duplicate member resolves to its
    lowest key. ``sales_id`` is assigned from 1 in ``row_id`` order.
    """
    source = Store(spark, data_dir)
    return star.build_facts(
        source.read(STG_ORDERS),
        star.deduplicate_dimensions(star.read_dimensions(source)),
    )


def upsert_customer_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged customers into the customer dimension without keeping history (SCD Type 1).

    Existing customers keep their keys and take the name from their latest staged line; new customers are inserted. The
    job starts from the output's dimension if it exists, so reruns are idempotent. Returns the written dimension with
    each row's ``outcome``: inserted, updated or unchanged.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        txn.adopt(source, [CUSTOMER_DIM])
        merged_df = star.upsert_customers(
            txn.read(CUSTOMER_DIM), source.read(STG_ORDERS)
        )
        return txn.replace(CUSTOMER_DIM, merged_df)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and segment.

    Each day's values come from its last order line. Returns one row per consecutive run of the same name and segment,
    valid from its first day until ``valid_to`` (exclusive). The current version is open-ended.
    """
    return star.build_customer_history(Store(spark, data_dir).read(STG_ORDERS))


def warehouse_full_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    correct_financials: bool = False,
    standardize_cities: bool = False,
) -> DataFrame:
    """Rebuild the star schema from the cleaned staged order lines.

    Writes the five dimensions, the fact table and a quarantine table of invalid and duplicate lines. They are committed
    atomically, and only if all key constraints pass and the facts reconcile with the lines, so an interrupted or failed
    run leaves the previous version in place. Optionally corrects financials and standardizes city names before loading.
    Returns the facts joined to their dimensions.
    """
    staged_df = Store(spark, data_dir).read(STG_ORDERS)
    if correct_financials:
        staged_df = financials.correct_financials(staged_df).select(STG_ORDERS.columns)
    if standardize_cities:
        staged_df = cleaning.standardize_city_names(staged_df)
    with Store(spark, output_dir).transaction() as txn:
        loaded_star = loading.full_load(staged_df, txn)
    return loaded_star.flatten().select(
        *SALES_FACT.columns, "customer_name", *star.MEMBER_COLUMNS
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append staged orders that are not yet in the star schema, without modifying existing rows.

    Lines are cleaned as in a full load. New members and dates are added to the dimensions, and all changes are
    committed atomically. The job starts from the output's star schema if it exists, so reruns are idempotent. Returns
    the appended facts joined to their dimensions. Orders resent with changes are handled by ``restate_changed_orders``.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        txn.adopt(source, (*DIMENSIONS, CALENDAR_DIM, SALES_FACT))
        appended_star = loading.incremental_load(source.read(STG_ORDERS), txn)
    return appended_star.flatten().select(*SALES_FACT.columns, *star.MEMBER_COLUMNS)


def restate_changed_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the facts of previously loaded orders whose staged lines have changed.

    Staging must contain the complete order, and orders with an invalid line are skipped. Only the affected order months
    are rewritten. Replaced facts are archived in ``sales_fact_restated``, and reruns are idempotent. Returns each
    changed order with its ``outcome`` (restated or held_back), the lines removed and added, and the sales and profit
    deltas.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        txn.adopt(source, (*DIMENSIONS, CALENDAR_DIM, SALES_FACT))
        return restatement.restate_orders(source.read(STG_ORDERS), txn)


def warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stg: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the raw files: staging, star schema, catalog views, CSV reports and audit.

    Each step commits atomically and records its source files, so a restarted run resumes where it stopped and a source
    change triggers a full rebuild. ``stg`` and ``dw`` are the catalog namespaces. Returns the published customer
    view.
    """
    return run_warehouse(
        Store(spark, data_dir), Store(spark, output_dir), stg, dw
    ).read("customers_summary")


def warehouse_nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stg: str | None = None,
    dw: str | None = None,
) -> DataFrame:
    """Incrementally update the warehouse from the order feed: staging, new and changed orders, views, exports, audit.

    ``data_dir`` holds the feed and ``output_dir`` holds the warehouse. A new warehouse is initialized from the tables
    in ``data_dir``. An existing order is restated only if all its staged lines are valid. Rejected messages and lines
    accumulate in the quarantine tables, and reruns and redeliveries are idempotent. Returns the published geography
    view.
    """
    return run_nightly(Store(spark, data_dir), Store(spark, output_dir), stg, dw).read(
        "v_sales_by_geography"
    )


def build_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``sales_mart``, a denormalized table with one row per fact that can be queried without joins.

    Each row has date-typed columns, customer, product, shipping and geography attributes, and an order return flag.
    Unmatched attributes are null, and no rows are dropped. Filters on ``order_month`` benefit from partition pruning.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        return marts.write_sales_mart(
            star.StarSchema.read(source), source.read(STG_RETURNS), txn
        )


def build_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``order_fact``, an order-grain fact table that supports true per-order averages.

    Each row has the order's customer, earliest order date, latest ship date, line count, distinct product count, totals
    and return flag. Nothing is committed unless line counts, sales and profit reconcile with ``sales_fact``.
    """
    input_dfs = Store(spark, data_dir).read_all(
        SALES_FACT, CUSTOMER_DIM, PRODUCT_DIM, STG_RETURNS
    )
    with Store(spark, output_dir).transaction() as txn:
        return marts.write_order_fact(*input_dfs, txn)
