"""Jobs that validate, enforce constraints on and repair a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import DIMENSIONS, SALES_FACT
from salesmart.storage.store import Store
from salesmart.warehouse import integrity, repairs
from salesmart.warehouse.star import StarSchema, read_keyed_tables


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate business keys in the shipping, customer and geography dimensions.

    ``key_1`` to ``key_4`` hold the key values. As with a SQL UNIQUE constraint, a location with a null postal code
    never conflicts. An empty result means all three constraints hold. Fix violations with ``merge_duplicate_members``.
    """
    source = Store(spark, data_dir)
    return integrity.find_duplicate_business_keys(
        {table: source.read(table) for table in DIMENSIONS if table.unique}
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact table foreign keys with no matching dimension row, and date ids that are not valid dates.

    Returns the fact row's ids, the ``column_name`` and the ``missing_key``. As with a SQL FOREIGN KEY constraint, null
    foreign keys pass. An empty result means referential integrity holds.
    """
    return integrity.find_foreign_key_violations(
        StarSchema.read(Store(spark, data_dir))
    )


def check_star_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema's NOT NULL and length constraints, which Parquet files do not enforce.

    Returns the number of ``violations`` per table, column and ``rule``.
    """
    return integrity.count_column_violations(StarSchema.read(Store(spark, data_dir)))


def check_warehouse_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate primary keys and required columns in all eight keyed tables, since duplicate keys inflate reports.

    Returns per-table counts of rows, null keys, duplicated keys, extra rows for those keys and rows missing a required
    value, plus a ``passed`` flag. Invalid keys are stored as ``faulty_keys``. A missing calendar is treated as empty.
    """
    tables = read_keyed_tables(Store(spark, data_dir))
    with Store(spark, output_dir).transaction() as txn:
        return integrity.check_keys(tables, txn)


def enforce_star_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema rows that satisfy the key constraints and quarantine the rest.

    For each business key, the dimension row with the lowest surrogate key is accepted. A fact row's four foreign keys
    must all be non-null and reference accepted rows. Rejected rows are quarantined with all their columns. Returns one
    row for each, with its ``reason`` (unique, not_null or foreign_key) and, for fact rows, the first failing
    ``column_name``.
    """
    with Store(spark, output_dir).transaction() as txn:
        return integrity.enforce_constraints(
            StarSchema.read(Store(spark, data_dir)), txn
        )


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema with deduplicated dimensions, so that reports no longer split a member's sales.

    The row with the lowest key is kept, and fact rows are remapped to it. Nothing is committed unless the fact row
    count, sales and profit are unchanged. Returns each removed row's ``old_key``, ``kept_key`` and ``facts_moved``.
    """
    with Store(spark, output_dir).transaction() as txn:
        return repairs.deduplicate_dimensions(
            StarSchema.read(Store(spark, data_dir)), txn
        )


def duplicate_fact_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with duplicates from repeated loads removed.

    Among rows that differ only in ``sales_id``, the lowest id is kept and the rest go to ``sales_fact_duplicates``.
    Returns the removed rows, each with the ``kept_sales_id`` and the sales and profit by which it inflated the totals.
    """
    with Store(spark, output_dir).transaction() as txn:
        duplicates_df = repairs.deduplicate_table(
            Store(spark, data_dir).read(SALES_FACT), SALES_FACT, txn
        )
    return duplicates_df.selectExpr(
        "sales_id", "duplicate_of AS kept_sales_id", "order_id", "sales", "profit"
    )


def rehome_orphan_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap null or unmatched foreign keys to an "Unknown" member, so that reports reconcile with the fact table.

    Each dimension gets one such member, which later runs reuse. If the output already has a star schema, the job starts
    from it. Returns one row per dimension and ``old_key`` (including null), with ``unknown_key`` and ``facts_moved``.
    """
    with Store(spark, output_dir).transaction() as txn:
        txn.adopt(Store(spark, data_dir), (*DIMENSIONS, SALES_FACT))
        return repairs.assign_orphans_to_unknown(txn)
