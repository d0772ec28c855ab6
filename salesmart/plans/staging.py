"""Jobs that ingest raw text into the staging layer and run data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fields import cast_or_null
from salesmart.model import ORDER_FEED, STG_ORDERS, STG_PEOPLE, STG_RETURNS, Table
from salesmart.operators import constraints, profiling
from salesmart.operators.relational import union_all
from salesmart.sources.records import read_records
from salesmart.storage.scratch import scratch_scope
from salesmart.storage.store import Store
from salesmart.warehouse import cleaning, financials, staging


def _stage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> tuple[DataFrame, DataFrame]:
    target = Store(spark, output_dir)
    with scratch_scope(), target.transaction() as txn:
        return staging.stage_records(
            read_records(Store(spark, data_dir), table), table, txn
        )


def stage_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw order records and cast them to the staging schema that downstream jobs rely on.

    Writes ``stg_orders`` and a quarantine table with each rejected record's source file and line. Returns one row per
    record with its ``outcome``: broken (bad quoting or field count), missing (an empty required field), unfit (invalid
    format, range or length), superseded (a later record has the same ``row_id``) or staged. The 21 typed columns are
    populated only for staged rows.
    """
    staged_df, rejected_df = _stage_table(spark, data_dir, output_dir, STG_ORDERS)
    dfs = [
        staged_df.withColumn("outcome", F.lit("staged")),
        rejected_df.selectExpr("line_id", "reason AS outcome"),
    ]
    return union_all(dfs).select("line_id", "outcome", *STG_ORDERS.columns)


def stage_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw regional manager records and cast them to the staging schema.

    Writes ``stg_people``, quarantines rejected records and returns the staged table. Records are deduplicated by
    person, keeping the region from the last valid record ingested.
    """
    staged_df, _ = _stage_table(spark, data_dir, output_dir, STG_PEOPLE)
    return staged_df.select(STG_PEOPLE.columns)


def stage_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw return flags as booleans, accepting true/false, t/f, yes/no, y/n or 1/0.

    Writes ``stg_returns``, quarantines rejected records and returns the flags by ``line_id``. The table has no primary
    key: duplicate and conflicting flags are kept for downstream consumers to resolve.
    """
    staged_df, _ = _stage_table(spark, data_dir, output_dir, STG_RETURNS)
    return staged_df.select("line_id", *STG_RETURNS.columns)


def upsert_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order feed into staging in one batch, replacing or inserting whole rows by ``row_id``.

    For each order line, the valid message with the latest ``sent_at`` across all runs is applied; invalid messages are
    quarantined. The job starts from the output's staging table if it exists, so reruns are idempotent. Returns the
    merged table with each row's ``outcome``: inserted, updated or unchanged.
    """
    source = Store(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        txn.adopt(source, [STG_ORDERS])
        return staging.merge_feed(source.read(ORDER_FEED), txn)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split staged order lines into valid and rejected rows using the load's cleaning rules, and write both.

    Returns each line's ``outcome``: postal_code_too_long (exceeds the star schema's narrower column), bad_quantity (not
    positive), duplicate (otherwise identical to a row with a lower ``row_id``) or kept. For duplicates,
    ``duplicate_of`` identifies the original line.
    """
    with Store(spark, output_dir).transaction() as txn:
        valid_df, rejected_df = cleaning.clean_lines(
            Store(spark, data_dir).read(STG_ORDERS), txn
        )
    return union_all([valid_df, rejected_df]).selectExpr(
        "row_id", "order_id", "coalesce(reason, 'kept') AS outcome", "duplicate_of"
    )


def correct_line_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute invalid sales and profit values from each product's typical price and cost.

    Writes a corrected ``stg_orders`` for downstream loads; a full load can also apply the same rules inline.
    Returns each line's original and corrected values. ``sales_rule`` and ``profit_rule`` give the reason for a
    correction, and are null for unchanged values. Negative profit alone is never treated as an error.
    """
    corrected_df = financials.correct_financials(
        Store(spark, data_dir).read(STG_ORDERS)
    )
    with Store(spark, output_dir).transaction() as txn:
        written_df = txn.replace(STG_ORDERS, corrected_df)
    line_cols = "row_id", "order_id", "product_id", "quantity", "discount"
    return written_df.select(
        *line_cols,
        "original_sales",
        "sales",
        "sales_rule",
        "original_profit",
        "profit",
        "profit_rule",
    )


def normalize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged city names to a canonical spelling, since reports would treat each variant as a separate city.

    Within a state, spellings that differ only in case, spacing or Unicode composition are variants. Returns
    every spelling with its ``line_count`` and its ``standard_city``, the most frequent variant.
    """
    return cleaning.build_city_name_mapping(Store(spark, data_dir).read(STG_ORDERS))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order feed for missing required fields that would cause a load to reject messages.

    Returns one row per required field with its ``violations``: the number of feed rows where it is null or empty.
    """
    return constraints.check_not_null(
        Store(spark, data_dir).read(ORDER_FEED), STG_ORDERS.required_columns
    )


def check_type_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order feed values against the type and length limits of the staging schema.

    Returns one row per field with its ``violations``. The ``rule`` is length for text, and type for numbers and dates,
    which must be in plain notation and within range. Missing values are covered by ``check_not_null``.
    """
    return constraints.check_type_limits(
        Store(spark, data_dir).read(ORDER_FEED), STG_ORDERS
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order feed for primary key violations on ``row_id``.

    Keys are compared as numbers, so 007 equals 7. Returns each duplicate key with its ``occurrences``, plus a null-key
    row that counts missing and unparseable keys. An empty result means the constraint is satisfied.
    """
    keys_df = (
        Store(spark, data_dir)
        .read(ORDER_FEED)
        .select(cast_or_null(STG_ORDERS.field("row_id")))
    )
    return constraints.check_primary_key(keys_df, ["row_id"])


def check_value_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Column | str] = cleaning.VALUE_RULES,
) -> DataFrame:
    """Validate staged order lines against named data quality rules.

    ``rules`` maps each name to a Column or SQL predicate; the defaults cover quantity, sales, discount, date ordering
    and postal code. Returns each rule's ``violations``. As with a SQL CHECK constraint, a null result passes.
    """
    return constraints.check_value_rules(Store(spark, data_dir).read(STG_ORDERS), rules)


def profile_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order feed field to help size columns and identify data quality issues and hot keys.

    Returns one row per field: missing count, exact distinct count, minimum and maximum length, and the most frequent
    value with its count. Values are profiled as raw strings.
    """
    return profiling.profile_text_columns(
        Store(spark, data_dir).read(ORDER_FEED), STG_ORDERS.columns
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with conflicting attribute values in staging.

    This exposes conflicts that loads resolve silently by using the latest order line or adding a dimension row.
    Returns one row per business key and conflicting attribute, with its ``variants`` and the ``usual_value``.
    """
    staged_df = Store(spark, data_dir).read(STG_ORDERS)
    customer_conflicts_df = profiling.find_attribute_conflicts(
        staged_df, "customer_id", ["customer_name", "segment"]
    )
    product_conflicts_df = profiling.find_attribute_conflicts(
        staged_df, "product_id", ["product_name", "category", "subcategory"]
    )
    return customer_conflicts_df.unionByName(product_conflicts_df)
