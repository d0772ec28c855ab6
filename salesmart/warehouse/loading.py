"""Load staged order lines into the star schema. Each load is atomic, so an interrupted load publishes nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import CALENDAR_DIM, DIMENSIONS, SALES_FACT, STG_ORDERS, Table
from salesmart.operators.blocks import allow_subset_copartitioning
from salesmart.operators.joins import join_lookup
from salesmart.operators.keys import assign_member_keys
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize, scratch_scope
from salesmart.storage.store import Store, Transaction
from salesmart.warehouse.cleaning import REJECTED_LINES, clean_lines
from salesmart.warehouse.integrity import assert_same_totals, assert_sound
from salesmart.warehouse.star import (
    StarSchema,
    build_calendar,
    build_dimension,
    build_facts,
    extract_line_dates,
    extract_dimension_members,
    read_dimensions,
)


def clean_in_scratch(
    lines: DataFrame, drawn_from: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and rejected lines, using scratch storage to avoid duplicating valid lines in the warehouse."""
    with Store(lines.sparkSession).transaction() as scratch:
        return clean_lines(
            lines.select(STG_ORDERS.columns), scratch, drawn_from=drawn_from
        )


@scratch_scope()
def full_load(staged: DataFrame, changes: Transaction) -> StarSchema:
    """Rebuild the star schema from the cleaned staged lines and validate it before it is published."""
    lines, rejected = clean_in_scratch(staged)

    def rebuild_dimension(table: Table) -> None:
        changes.replace(table, build_dimension(lines, table))

    run_concurrently(
        changes.spark,
        *(partial(rebuild_dimension, table) for table in DIMENSIONS),
        lambda: changes.replace(
            CALENDAR_DIM, build_calendar(extract_line_dates(lines))
        ),
        lambda: changes.replace(REJECTED_LINES, rejected),
    )
    dimensions = read_dimensions(changes)
    facts = build_facts(lines, dimensions, for_load=True)
    with allow_subset_copartitioning(changes.spark):
        star = StarSchema(changes.replace(SALES_FACT, facts, arranged=True), dimensions)
    assert_sound(star, lines)
    return star


def _extend_dimension(
    lines: DataFrame, table: Table, changes: Transaction, lowest_new: int
) -> DataFrame:
    existing = changes.read(table) if changes.has(table) else None
    matched_members, new_members = assign_member_keys(
        extract_dimension_members(lines, table),
        table.natural_key,
        table.primary_key,
        existing,
        lowest_new,
    )
    return changes.append(table, new_members.select(table.columns)).unionByName(
        matched_members
    )


def _extend_calendar(lines: DataFrame, changes: Transaction) -> None:
    """Extend the calendar dimension to cover the lines' dates, filling gaps to keep the date range contiguous."""
    if not changes.has(CALENDAR_DIM):
        changes.replace(CALENDAR_DIM, build_calendar(extract_line_dates(lines)))
        return
    existing = changes.read(CALENDAR_DIM)
    calendar = build_calendar(extract_line_dates(lines).union(existing.select("date")))
    changes.append(CALENDAR_DIM, calendar.join(existing, "dateid", "left_anti"))


def get_next_unused_keys(facts: DataFrame, *foreign_keys: str) -> dict[str, int]:
    """Return the maximum value in ``facts`` plus one for ``sales_id`` and each given foreign key."""
    max_keys = facts.agg(
        *(F.max(key).alias(key) for key in ("sales_id", *foreign_keys))
    ).first()
    return {key: (value or 0) + 1 for key, value in max_keys.asDict().items()}


def extend_dimensions(
    lines: DataFrame, changes: Transaction, next_keys: Mapping[str, int] | None = None
) -> dict[Table, DataFrame]:
    """Append missing dimension members and calendar dates. ``next_keys`` sets lower bounds for new surrogate keys.

    Returns only the distinct members referenced by the lines, with their keys, so that a small load can build its
    facts without rescanning a large dimension.
    """
    min_keys = {
        table: (next_keys or {}).get(table.primary_key, 1) for table in DIMENSIONS
    }
    *referenced_members, _ = run_concurrently(
        changes.spark,
        *(
            partial(_extend_dimension, lines, table, changes, min_keys[table])
            for table in DIMENSIONS
        ),
        partial(_extend_calendar, lines, changes),
    )
    return dict(zip(DIMENSIONS, referenced_members))


def find_common_orders(staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the distinct order IDs present in both tables. For a small load, ``loaded`` is scanned but not shuffled."""
    staged_orders, loaded_orders = (
        df.select("order_id").distinct() for df in (staged, loaded)
    )
    return materialize(loaded_orders.join(staged_orders, "order_id", "left_semi"))


def filter_new_order_lines(staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the staged lines whose ``order_id`` is not in ``loaded``.

    The overlap is computed on order IDs alone. It is usually small, in which case the wide rows are not shuffled.
    """
    common_orders = find_common_orders(staged, loaded)
    return join_lookup(
        staged, common_orders, "order_id", "left_anti", spread_by="row_id"
    ).select(staged.columns)


@scratch_scope()
def incremental_load(
    staged: DataFrame, changes: Transaction, shunned_keys: Sequence[str] = ()
) -> StarSchema:
    """Append the cleaned lines of orders not yet in the star schema. Existing rows and their keys are unchanged.

    For the foreign keys in ``shunned_keys``, new surrogate keys also skip values used by orphaned facts, which would
    otherwise join to the new members. Returns the appended facts with the extended dimensions.
    """
    existing_facts = changes.read(SALES_FACT)
    new_lines, next_keys = run_concurrently(
        changes.spark,
        lambda: filter_new_order_lines(staged, existing_facts),
        lambda: get_next_unused_keys(existing_facts, *shunned_keys),
    )
    lines, rejected = clean_in_scratch(new_lines, drawn_from=staged)
    referenced_members, _ = run_concurrently(
        changes.spark,
        lambda: extend_dimensions(lines, changes, next_keys),
        lambda: changes.accumulate(REJECTED_LINES, rejected),
    )
    facts = build_facts(lines, referenced_members, next_keys["sales_id"], for_load=True)
    with allow_subset_copartitioning(changes.spark):
        appended = changes.append(SALES_FACT, facts, arranged=True)
    assert_same_totals(lines, appended)
    return StarSchema(appended, read_dimensions(changes))
