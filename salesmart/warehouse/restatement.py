"""Restate previously loaded orders whose newly staged version has changed.

An incremental load skips existing orders. Facts have no line number to use as a join key, so each order is compared
and, if necessary, replaced as a whole. This requires the source to send complete orders. An order with an invalid
line is incomplete, and is held back until that line is corrected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import profit_total, sales_total
from salesmart.model import ORDER_MONTH, SALES_FACT
from salesmart.operators.blocks import allow_subset_copartitioning
from salesmart.operators.joins import is_small, join_lookup
from salesmart.operators.relational import union_all
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize, scratch_scope
from salesmart.storage.store import (
    Partitions,
    Transaction,
    is_clustered,
    concurrent_output_writers,
)
from salesmart.warehouse.cleaning import REJECTED_LINES
from salesmart.warehouse.integrity import assert_same_totals
from salesmart.warehouse.loading import (
    clean_in_scratch,
    extend_dimensions,
    find_common_orders,
    get_next_unused_keys,
)
from salesmart.warehouse.star import (
    MEMBER_COLUMNS,
    StarSchema,
    build_facts,
    to_star_columns,
)

RESTATED_FACTS_TABLE = "sales_fact_restated"
OUTCOMES_TABLE = "restatement_outcomes"

# All business columns of a fact. Dimensions are compared by natural key, so surrogate keys do not affect the result.
_COMPARISON_COLUMNS = [
    "order_id",
    "order_date_id",
    "ship_date_id",
    "sales",
    "profit",
    "quantity",
    "discount",
    *MEMBER_COLUMNS,
]


def _filter_by_orders(df: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or exclude (``left_anti``) the lines or facts that belong to ``orders``."""
    return join_lookup(df, orders, "order_id", how, spread_by=df.columns[0]).select(
        df.columns
    )


def find_changed_orders(lines: DataFrame, star: StarSchema) -> DataFrame:
    """Return the IDs of orders whose lines differ from their stored facts, taking duplicate counts into account."""
    signed_df = to_star_columns(lines).select(
        *_COMPARISON_COLUMNS, F.lit(1).alias("sign")
    )
    signed_df = signed_df.union(star.flatten().select(*_COMPARISON_COLUMNS, F.lit(-1)))
    count_diffs = signed_df.groupBy(*_COMPARISON_COLUMNS).agg(
        F.sum("sign").alias("surplus")
    )
    return count_diffs.filter("surplus != 0").select("order_id").distinct()


def _summarize_order_changes(
    removed_facts: DataFrame, added_facts: DataFrame
) -> DataFrame:
    signed_df = added_facts.selectExpr(
        "order_id", "true AS is_added", "sales", "profit"
    ).union(removed_facts.selectExpr("order_id", "false", "-sales", "-profit"))
    return signed_df.groupBy("order_id").agg(
        F.count_if(~F.col("is_added")).alias("lines_removed"),
        F.count_if("is_added").alias("lines_added"),
        sales_total().alias("sales_change"),
        profit_total().alias("profit_change"),
    )


def _replace_facts(
    lines: DataFrame,
    removed_facts: DataFrame,
    orders: DataFrame,
    changes: Transaction,
    shunned_keys: Sequence[str],
) -> DataFrame:
    """Overwrite the month partitions containing the orders' old or new facts, and return the new facts.

    If the stored facts are already clustered by month, unaffected orders are copied without a shuffle.
    """
    affected_dates = removed_facts.select("order_date_id").union(
        to_star_columns(lines).select("order_date_id")
    )
    partitions, next_keys = run_concurrently(
        changes.spark,
        lambda: Partitions.of(affected_dates, ORDER_MONTH),
        lambda: get_next_unused_keys(changes.read(SALES_FACT), *shunned_keys),
    )
    new_facts = build_facts(
        lines,
        extend_dimensions(lines, changes, next_keys),
        next_keys["sales_id"],
        for_load=True,
    )
    existing_facts = changes.read(SALES_FACT, partitions)
    already_clustered = is_small(orders) and is_clustered(existing_facts, ORDER_MONTH)
    unaffected_facts = _filter_by_orders(existing_facts, orders, "left_anti")
    with allow_subset_copartitioning(changes.spark), concurrent_output_writers(
        changes.spark
    ):
        written_facts = changes.replace_within(
            SALES_FACT,
            partitions,
            unaffected_facts.unionByName(new_facts),
            already_clustered,
        )
    added_facts = written_facts.filter(F.col("sales_id") >= next_keys["sales_id"])
    assert_same_totals(lines, added_facts)
    return added_facts


@scratch_scope()
def restate_orders(
    staged: DataFrame, changes: Transaction, shunned_keys: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the facts of each changed order from its staged lines, then write and return the ``outcome`` per order.

    The outcome is ``restated``, with line counts and sales and profit deltas, or ``held_back``. Replaced facts are
    archived in a separate table, and no facts are written if no order changed. ``shunned_keys`` has the same meaning
    as in an incremental load.
    """
    spark = changes.spark
    star = StarSchema.read(changes)
    resent_lines = _filter_by_orders(
        staged, find_common_orders(staged, star.facts), "left_semi"
    )
    valid_lines, rejected_lines = clean_in_scratch(resent_lines)
    incomplete_orders = materialize(
        rejected_lines.filter("reason != 'duplicate'").select("order_id").distinct()
    )
    lines = _filter_by_orders(valid_lines, incomplete_orders, "left_anti")
    existing_facts = materialize(
        _filter_by_orders(
            star.facts, materialize(lines.select("order_id").distinct()), "left_semi"
        )
    )
    changed_orders, _ = run_concurrently(
        spark,
        lambda: materialize(
            find_changed_orders(lines, StarSchema(existing_facts, star.dimensions))
        ),
        lambda: changes.accumulate(REJECTED_LINES, rejected_lines),
    )

    removed_facts = added_facts = existing_facts.limit(0)
    if not changed_orders.isEmpty():
        new_lines, removed_facts = run_concurrently(
            spark,
            lambda: materialize(_filter_by_orders(lines, changed_orders, "left_semi")),
            lambda: changes.append(
                RESTATED_FACTS_TABLE,
                _filter_by_orders(existing_facts, changed_orders, "left_semi"),
            ),
        )
        added_facts = _replace_facts(
            new_lines, removed_facts, changed_orders, changes, shunned_keys
        )
    orders_by_outcome = {
        "restated": _summarize_order_changes(removed_facts, added_facts),
        "held_back": incomplete_orders,
    }
    outcomes_df = union_all(
        orders.withColumn("outcome", F.lit(outcome))
        for outcome, orders in orders_by_outcome.items()
    )
    return changes.replace(OUTCOMES_TABLE, outcomes_df.fillna(0))
