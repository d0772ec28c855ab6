"""Build the star schema's dimensions and facts from order lines, and join them back together."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_id, is_leap_year
from salesmart.model import (
    CALENDAR_DIM,
    CUSTOMER_DIM,
    DIMENSIONS,
    GEO_DIM,
    ORDER_MONTH,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    WAREHOUSE_TABLES,
    Table,
)
from salesmart.operators.blocks import lookup_in_blocks
from salesmart.operators.constraints import check_primary_key
from salesmart.operators.joins import is_small, join_lookup, join_lookups
from salesmart.operators.keys import assign_member_keys, get_min_surrogate_keys
from salesmart.operators.numbering import add_row_numbers_by_id, add_row_numbers
from salesmart.operators.relational import get_latest_records, create_empty_df
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Snapshot

# Sort order for a customer's lines; the latest line provides the customer's current name.
LINE_ORDER = ["order_date", "row_id"]

# Staging-to-star-schema column renames.
_STAR_NAMES = {"ship_mode": "shipping_mode", "subcategory": "sub_category"}

# Each lookup replaces a natural key with a surrogate key, so resolving the widest first reduces later shuffle sizes.
_WIDEST_FIRST = (PRODUCT_DIM, GEO_DIM, SHIPPING_DIM, CUSTOMER_DIM)

MEMBER_COLUMNS = [
    name
    for table in (SHIPPING_DIM, CUSTOMER_DIM, GEO_DIM, PRODUCT_DIM)
    for name in table.natural_key
]


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its four dimensions, indexed by table, e.g. ``star[GEO_DIM]``."""

    facts: DataFrame
    dimensions: Mapping[Table, DataFrame]

    @classmethod
    def read(cls, store: Snapshot) -> StarSchema:
        """Read the star schema from the store."""
        return cls(store.read(SALES_FACT), read_dimensions(store))

    def __getitem__(self, table: Table) -> DataFrame:
        return self.facts if table == SALES_FACT else self.dimensions[table]

    def dimension_keys(self) -> dict[str, DataFrame]:
        """Map each foreign key column of the fact table to its dimension's primary key values."""
        return {
            table.primary_key: self[table].select(table.primary_key)
            for table in DIMENSIONS
        }

    def flatten(self) -> DataFrame:
        """Denormalize the facts by left-joining all four dimensions.

        Dimensions that need a shuffle are joined first, narrowest first, to minimize the columns shuffled.
        """
        dimensions = sorted(
            (self[table] for table in reversed(_WIDEST_FIRST)), key=is_small
        )
        return join_dimensions(self.facts, *dimensions, how="left")


def join_dimensions(
    facts: DataFrame, *dimensions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the facts to each dimension, using its first column as the join key.

    Pass only the columns you need, since they count toward the broadcast size check.
    """
    return join_lookups(
        facts, {df.columns[0]: df for df in dimensions}, how, spread_by="sales_id"
    )


def read_dimensions(store: Snapshot) -> dict[Table, DataFrame]:
    """Read the customer, product, shipping and location dimensions from the store."""
    return {table: store.read(table) for table in DIMENSIONS}


def read_warehouse_table(store: Snapshot, table: Table) -> DataFrame:
    """Read one of the nine warehouse tables. A missing calendar is returned empty, since reports do not require it."""
    return (
        create_empty_df(store.spark, table.schema)
        if table == CALENDAR_DIM and not store.has(table)
        else store.read(table)
    )


def read_keyed_tables(store: Snapshot) -> dict[Table, DataFrame]:
    """Read the staging and star schema tables that declare a primary key."""
    return {
        table: read_warehouse_table(store, table)
        for table in WAREHOUSE_TABLES
        if table.primary_key
    }


def get_latest_customers(lines: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per ``customer_id`` with the given attributes from the customer's latest order line."""
    return get_latest_records(
        lines.select("customer_id", *attributes, *LINE_ORDER),
        ["customer_id"],
        LINE_ORDER,
    ).drop(*LINE_ORDER)


def to_star_columns(lines: DataFrame) -> DataFrame:
    """Rename staging columns to their star schema names and add the order and ship date IDs."""
    date_ids = {
        "order_date_id": date_id("order_date"),
        "ship_date_id": date_id("ship_date"),
    }
    return lines.withColumnsRenamed(_STAR_NAMES).withColumns(date_ids)


def extract_dimension_members(lines: DataFrame, table: Table) -> DataFrame:
    """Extract a dimension's distinct members from the order lines, without surrogate keys."""
    if table == CUSTOMER_DIM:
        return get_latest_customers(lines, "customer_name")
    return lines.withColumnsRenamed(_STAR_NAMES).select(*table.natural_key).distinct()


def build_dimension(lines: DataFrame, table: Table) -> DataFrame:
    """Build a new dimension, assigning surrogate keys from 1 in natural key order."""
    return add_row_numbers(
        extract_dimension_members(lines, table), table.natural_key, table.primary_key
    ).select(table.columns)


def build_customers_with_segment(lines: DataFrame) -> DataFrame:
    """Build a new customer dimension that includes each customer's latest segment."""
    return add_row_numbers(
        get_latest_customers(lines, "customer_name", "segment"),
        ["customer_id"],
        "cust_id",
    )


def extract_line_dates(lines: DataFrame) -> DataFrame:
    """Return the lines' order and ship dates in a single ``date`` column."""
    return lines.select(F.explode(F.array("order_date", "ship_date")).alias("date"))


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest ``date``. Size depends on date range, not data volume."""
    date_range = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    offsets = date_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("offset"),
    )
    days = offsets.select(F.date_add("first", "offset").alias("date"))
    return days.select(date_id("date").alias("dateid"), *build_calendar_columns())


def build_calendar_columns() -> list[Column]:
    """Return the calendar's non-key columns, derived from a ``date`` column."""
    return [
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        F.col("date"),
        F.date_format("date", "EEEE").alias("week_day"),
        is_leap_year("date").alias("leap"),
    ]


def deduplicate_dimensions(
    dimensions: Mapping[Table, DataFrame],
) -> dict[Table, DataFrame]:
    """Deduplicate dimensions by natural key, keeping the lowest surrogate key, so that lookups do not fan out."""
    return {
        table: get_min_surrogate_keys(df, table.natural_key, table.primary_key)
        for table, df in dimensions.items()
    }


def resolve_keys(lines: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Add surrogate keys (null if unmatched) and date IDs to the lines. Dimensions must be unique by natural key."""
    tables = (table for table in _WIDEST_FIRST if table in dimensions)
    lookups = {
        table.natural_key: dimensions[table].select(
            *table.natural_key, table.primary_key
        )
        for table in tables
    }
    return join_lookups(
        to_star_columns(lines), lookups, "left", spread_by="row_id", nulls_match=True
    )


def _member_code(table: Table) -> Column:
    """Hash the natural key. Spark's hash skips nulls, so each column's null indicator is hashed too."""
    return F.xxhash64(*table.natural_key, *map(F.isnull, table.natural_key)).alias(
        f"_{table}_code"
    )


def _build_code_key_lookups(
    dimensions: Mapping[Table, DataFrame],
) -> dict[Table, DataFrame]:
    """Build hash-to-surrogate-key lookups for dimensions that are too large to broadcast and have no hash collisions."""
    hash_lookups = {
        table: materialize(df.select(_member_code(table), table.primary_key))
        for table, df in dimensions.items()
        if not is_small(df.select(*table.natural_key, table.primary_key))
    }
    return {
        table: df
        for table, df in hash_lookups.items()
        if check_primary_key(df, df.columns[:1]).isEmpty()
    }


def build_facts(
    lines: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    first_sales_id: int = 1,
    for_load: bool = False,
) -> DataFrame:
    """Build one fact per line, numbered in ``row_id`` order. Descriptive columns are pruned before the sort.

    With ``for_load``, the dimensions must contain every member the lines reference. A collision-free hash then uniquely
    identifies each member and is shuffled instead of its natural key. The facts are clustered by order month, with a
    single shuffle if they are written under :func:`allow_subset_copartitioning`.
    """
    hash_lookups = _build_code_key_lookups(dimensions) if for_load else {}
    keyed_df = resolve_keys(
        lines,
        {table: df for table, df in dimensions.items() if table not in hash_lookups},
    )
    available_columns = (
        name for name in SALES_FACT.columns[1:] if name in keyed_df.columns
    )
    projected_df = keyed_df.select(
        "row_id", *available_columns, *map(_member_code, hash_lookups)
    )
    facts = add_row_numbers_by_id(
        projected_df, lines.select("row_id"), "sales_id", first_sales_id
    )
    if for_load:
        facts_with_month = facts.withColumn(ORDER_MONTH.name, F.expr(ORDER_MONTH.sql))
        facts = lookup_in_blocks(
            facts_with_month,
            {df.columns[0]: df for df in hash_lookups.values()},
            ORDER_MONTH.name,
            "row_id",
        )
    return facts.select(SALES_FACT.columns)


def upsert_customers(existing_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the customer dimension with names updated (SCD Type 1), new customers inserted, and an ``outcome``."""
    staged_customers = materialize(extract_dimension_members(lines, CUSTOMER_DIM))
    joined_df = join_lookup(
        existing_customers,
        staged_customers.toDF("customer_id", "new_name"),
        "customer_id",
        "left",
        spread_by="cust_id",
    )
    updated_df = joined_df.select(
        "cust_id",
        "customer_id",
        F.coalesce("new_name", "customer_name").alias("customer_name"),
        F.when(F.col("new_name") != F.col("customer_name"), "updated")
        .otherwise("unchanged")
        .alias("outcome"),
    )
    _, inserted_df = assign_member_keys(
        staged_customers, ["customer_id"], "cust_id", existing_customers
    )
    return updated_df.unionByName(inserted_df.withColumn("outcome", F.lit("inserted")))


def build_customer_history(lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and segment; ``valid_to`` is exclusive.

    Lines are first deduplicated to the latest per customer and day, so even a skewed customer's window partition has
    at most one row per day.
    """
    attributes_df = lines.select(
        "customer_id",
        "order_date",
        "row_id",
        F.struct("customer_name", "segment").alias("pair"),
    )
    latest_per_day = get_latest_records(
        attributes_df, ["customer_id", "order_date"], ["row_id"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    versions_df = latest_per_day.withColumn(
        "before", F.lag("pair").over(customer_window)
    ).filter("NOT pair <=> before")
    valid_to = F.lead("order_date").over(customer_window)
    return versions_df.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        "pair.*",
        F.col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
