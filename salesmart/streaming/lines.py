"""Incrementally update order line tables from the feed of new and corrected lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from salesmart.model import CALENDAR_DIM, DIMENSIONS, ORDER_FEED, SALES_FACT, STG_ORDERS
from salesmart.session import run_concurrently
from salesmart.storage.store import Transaction
from salesmart.streaming.tables import (
    ChangeSet,
    UpdateCallback,
    get_affected_partitions,
    upsert,
)
from salesmart.warehouse.cleaning import REJECTION_RULES, rejection_reason
from salesmart.warehouse.loading import extend_dimensions
from salesmart.warehouse.staging import (
    MESSAGE_ORDER_COLUMNS,
    get_latest_lines,
    get_quarantine_table_name,
    get_rejected_messages,
)
from salesmart.warehouse.star import resolve_keys

# Each batch appends a folder to every dimension. Compact a dimension once it exceeds this many folders.
MAX_DIMENSION_FOLDERS = 256


def upsert_lines(
    batch: DataFrame,
    columns: Sequence[str],
    table: str,
    changes: Transaction,
    on_update: UpdateCallback | None = None,
) -> None:
    """Upsert the given columns of each line's latest well-formed message into a table.

    Messages no newer than the stored version are ignored. ``on_update`` propagates the change set to downstream tables.
    """
    upsert(
        get_latest_lines(batch, columns),
        "row_id",
        table,
        changes,
        MESSAGE_ORDER_COLUMNS,
        on_update,
    )


def _stage_batch(
    batch: DataFrame, changes: Transaction, on_update: UpdateCallback | None = None
) -> None:
    upsert_lines(batch, STG_ORDERS.columns, STG_ORDERS.name, changes, on_update)


def _quarantine(
    batch: DataFrame,
    changes: Transaction,
    rejection_rules: Mapping[str, str] | None = None,
) -> None:
    upsert(
        get_rejected_messages(batch, rejection_rules),
        "feed_id",
        get_quarantine_table_name(ORDER_FEED),
        changes,
    )


def update_staging(batch: DataFrame, changes: Transaction) -> None:
    """Upsert the batch's well-formed messages into the staging table and quarantine the others."""
    run_concurrently(
        changes.spark,
        lambda: _stage_batch(batch, changes),
        lambda: _quarantine(batch, changes),
    )


def _update_facts(revision: ChangeSet, changes: Transaction) -> None:
    lines_df, table = revision.added, SALES_FACT.name
    valid_df = lines_df.filter(rejection_reason().isNull())
    facts_df = resolve_keys(
        valid_df, extend_dimensions(valid_df, changes)
    ).withColumnRenamed("feed_id", "sales_id")
    facts_df = facts_df.select(*SALES_FACT.columns, "row_id")
    partitions = get_affected_partitions(lines_df, "row_id", table, changes)
    if changes.has(table):
        facts_df = facts_df.unionByName(
            changes.read(table, partitions).join(
                lines_df.select("row_id"), "row_id", "left_anti"
            )
        )
    changes.replace_within(table, partitions, facts_df)
    for dimension in (*DIMENSIONS, CALENDAR_DIM):
        if len(changes.folders(dimension)) > MAX_DIMENSION_FOLDERS:
            changes.replace(dimension, changes.read(dimension))


def update_star(batch: DataFrame, changes: Transaction) -> None:
    """Stage the batch, insert new dimension members, and sync the fact table with the staged lines.

    A fact's ``sales_id`` is the ``feed_id`` of its source message. A correction deletes the line's previous fact row
    and inserts a new one only if the corrected line is valid.
    """
    run_concurrently(
        changes.spark,
        lambda: _stage_batch(batch, changes, _update_facts),
        lambda: _quarantine(batch, changes, REJECTION_RULES),
    )
