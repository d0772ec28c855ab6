"""Load raw text records into typed staging tables, quarantining every rejected record for inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fields import fault, is_malformed, is_well_formed, cast_columns
from salesmart.model import ORDER_FEED, STG_ORDERS, Table
from salesmart.operators.joins import is_small, join_lookup
from salesmart.operators.relational import get_latest_records
from salesmart.session import run_concurrently
from salesmart.sources.records import LINEAGE_COLUMNS
from salesmart.storage.scratch import materialize, scratch_scope
from salesmart.storage.store import Transaction
from salesmart.warehouse.cleaning import rejection_reason

# Sort order for messages about the same order line; the latest takes precedence.
MESSAGE_ORDER_COLUMNS = ["sent_at", "feed_id"]

# The staging schema plus the columns identifying each line's source message. Both are null for lines loaded from files.
VERSIONED_LINES = replace(
    STG_ORDERS,
    fields=(*STG_ORDERS.fields, *map(ORDER_FEED.field, MESSAGE_ORDER_COLUMNS)),
)


def get_quarantine_table_name(table: Table | str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table}_quarantine"


def stage_records(
    records: DataFrame, table: Table, changes: Transaction
) -> tuple[DataFrame, DataFrame]:
    """Write a staging table and its quarantine table, and return both. Each record goes to exactly one of them.

    Well-formed records are deduplicated by primary key, keeping the last one ingested. Staged rows include their
    ``line_id``; quarantined rows have lineage columns and a ``reason``: broken, missing, unfit or superseded.
    """
    reason = F.when(F.col("broken"), "broken").when(is_malformed(table), fault(table))
    validated_df = materialize(
        records.select(*LINEAGE_COLUMNS, reason.alias("reason"), *cast_columns(table))
    )
    if key := table.primary_key:
        # Find duplicate keys using only two columns. There are usually few, in which case full records are not shuffled.
        line_id_ranges = (
            validated_df.filter("reason IS NULL")
            .groupBy(key)
            .agg(F.max("line_id").alias("last"), F.min("line_id"))
        )
        duplicate_keys = materialize(
            line_id_ranges.toDF(key, "last", "first")
            .filter("last > first")
            .drop("first")
        )
        superseded_reason = F.when(F.col("line_id") < F.col("last"), "superseded")
        validated_df = join_lookup(
            validated_df, duplicate_keys, key, "left", "line_id"
        ).withColumn("reason", F.coalesce("reason", superseded_reason))
    staged, rejected = run_concurrently(
        changes.spark,
        lambda: changes.replace(
            table,
            validated_df.filter("reason IS NULL").select(*table.columns, "line_id"),
        ),
        lambda: changes.replace(
            get_quarantine_table_name(table),
            validated_df.filter("reason IS NOT NULL").select(
                *LINEAGE_COLUMNS, "reason"
            ),
        ),
    )
    return staged, rejected


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse the feed's well-formed messages into typed order lines, with ``sent_at`` and ``feed_id``."""
    return feed.filter(is_well_formed(STG_ORDERS)).select(
        *cast_columns(STG_ORDERS), *MESSAGE_ORDER_COLUMNS
    )


def get_rejected_messages(
    feed: DataFrame, rejection_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the distinct malformed messages in their raw form, with a ``reason``: missing or unfit.

    ``rejection_rules`` are conditions on the typed line that can also reject well-formed messages.
    """
    typed_df = feed.select(F.struct("*").alias("message"), *cast_columns(STG_ORDERS))
    validated_df = typed_df.select(
        "message.*", rejection_reason(rejection_rules or {}).alias("reason")
    )
    rejected_df = validated_df.filter(
        is_malformed(STG_ORDERS) | F.isnotnull("reason")
    ).distinct()
    return rejected_df.withColumn(
        "reason",
        F.when(is_malformed(STG_ORDERS), fault(STG_ORDERS)).otherwise(F.col("reason")),
    )


def get_latest_lines(
    feed: DataFrame, columns: Sequence[str] = tuple(STG_ORDERS.columns)
) -> DataFrame:
    """Return ``columns`` from the latest well-formed message per ``row_id``, by send time rather than arrival time."""
    return get_latest_records(
        parse_valid_messages(feed).select(*columns, *MESSAGE_ORDER_COLUMNS),
        ["row_id"],
        MESSAGE_ORDER_COLUMNS,
    )


def _apply_updates(staged: DataFrame, updates: DataFrame) -> DataFrame:
    version = F.struct(
        F.struct(*MESSAGE_ORDER_COLUMNS).alias("sent"),
        F.struct(*STG_ORDERS.columns).alias("line"),
    )
    before_df = staged.select("row_id", version.alias("before"))
    after_df = updates.select("row_id", version.alias("after"))
    latest_sql = (
        "if(before IS NULL OR after.sent > before.sent, after, before) AS winner"
    )
    outcome_sql = "if(before IS NULL, 'inserted', if(winner.line = before.line, 'unchanged', 'updated'))"
    joined_df = before_df.join(after_df, "row_id", "full").selectExpr(
        "before", latest_sql
    )
    return joined_df.selectExpr(
        "winner.line.*", "winner.sent.*", f"{outcome_sql} AS outcome"
    )


def merge_lines(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the staged lines by ``row_id``, adding an ``outcome``: inserted, updated or unchanged.

    Both inputs use the ``VERSIONED_LINES`` schema. An update only replaces a line with an older version or no version.

    If the matching keys are small enough to broadcast, only matched lines are shuffled; new and unaffected lines are
    just scanned. Otherwise the whole table is shuffled once.
    """
    matched_keys = materialize(
        staged.select("row_id").join(
            updates.select("row_id").hint("merge"), "row_id", "left_semi"
        )
    )
    if not is_small(matched_keys):
        return _apply_updates(staged, updates)
    unchanged_df = staged.join(matched_keys, "row_id", "left_anti").withColumn(
        "outcome", F.lit("unchanged")
    )
    inserted_df = updates.join(matched_keys, "row_id", "left_anti").withColumn(
        "outcome", F.lit("inserted")
    )
    matched_df = _apply_updates(
        staged.join(matched_keys, "row_id", "left_semi"),
        updates.join(matched_keys, "row_id", "left_semi"),
    )
    return unchanged_df.unionByName(inserted_df).unionByName(matched_df)


@scratch_scope()
def merge_feed(feed: DataFrame, changes: Transaction) -> DataFrame:
    """Upsert the feed's latest lines into the staging table and return the result. Invalid messages are quarantined."""
    staged = changes.read(VERSIONED_LINES)
    merged_lines, _ = run_concurrently(
        changes.spark,
        lambda: changes.replace(
            STG_ORDERS, merge_lines(staged, materialize(get_latest_lines(feed)))
        ),
        lambda: changes.accumulate(
            get_quarantine_table_name(ORDER_FEED), get_rejected_messages(feed)
        ),
    )
    return merged_lines.drop(*MESSAGE_ORDER_COLUMNS)


def get_affected_order_lines(
    previous_lines: DataFrame, merged_lines: DataFrame
) -> DataFrame:
    """Return all current lines of the orders in which :func:`merge_feed` added, removed or updated a line."""
    updated_keys = materialize(
        merged_lines.filter("outcome = 'updated'").select("row_id")
    )
    previous_orders = previous_lines.join(updated_keys, "row_id", "left_semi").select(
        "order_id"
    )
    affected_orders = materialize(
        merged_lines.filter("outcome != 'unchanged'")
        .select("order_id")
        .union(previous_orders)
        .distinct()
    )
    return join_lookup(
        merged_lines, affected_orders, "order_id", "left_semi", spread_by="row_id"
    ).select(STG_ORDERS.columns)
