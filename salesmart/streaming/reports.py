"""Incrementally update stored reports from the order feed.

Each micro-batch computes a delta for every metric and merges it into the stored report. A correction's delta is the
new version minus the one it replaces, so reports never need a full recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fields import (
    MISSING,
    INVALID,
    fault,
    is_malformed,
    cast_columns,
)
from salesmart.functions.money import money_totals, sales_total
from salesmart.model import STG_ORDERS, Partitioning
from salesmart.operators.relational import union_all
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Partitions, Transaction
from salesmart.streaming.lines import upsert_lines
from salesmart.streaming.tables import ChangeSet, upsert

SHIPPING_REPORT = "shipping_report"
DAILY_SALES = "daily_sales"
FEED_QUALITY = "feed_quality"

_MONTH_PARTITIONING = Partitioning(
    "month", "year(order_date) * 100 + month(order_date)"
)


def _signed_amount(column: str) -> Column:
    return F.when(F.col("sign") > 0, F.col(column)).otherwise(-F.col(column))


def _merge_deltas(
    table: str,
    deltas_df: DataFrame,
    key: Sequence[str],
    changes: Transaction,
    **agg_overrides: Column,
) -> DataFrame:
    """Merge the deltas with the stored report by key. Metrics are summed unless listed in ``agg_overrides``."""
    combined_df = (
        deltas_df.unionByName(changes.read(table)) if changes.has(table) else deltas_df
    )
    metric_columns = [name for name in deltas_df.columns if name not in key]
    return combined_df.groupBy(*key).agg(
        *(agg_overrides.get(name, F.sum(name)).alias(name) for name in metric_columns)
    )


def update_shipping_report(batch: DataFrame, changes: Transaction) -> None:
    """Update sales and line counts per shipping mode, dropping modes with no remaining lines."""
    upsert_lines(
        batch,
        ["row_id", "ship_mode", "sales"],
        f"{SHIPPING_REPORT}_lines",
        changes,
        _update_shipping_report,
    )


def _update_shipping_report(revision: ChangeSet, changes: Transaction) -> None:
    deltas_df = (
        revision.signed()
        .groupBy(F.col("ship_mode").alias("shipping_mode"))
        .agg(
            sales_total(_signed_amount("sales")).alias("total_sales"),
            F.sum("sign").alias("total_orders"),
        )
    )
    report_df = _merge_deltas(SHIPPING_REPORT, deltas_df, ["shipping_mode"], changes)
    changes.replace(SHIPPING_REPORT, report_df.filter("total_orders > 0"))


def update_daily_sales(batch: DataFrame, changes: Transaction) -> None:
    """Update line counts, distinct order counts, sales and profit per order date and region.

    An order counts toward a group while it has at least one line in it, so per-order line counts are stored as state.
    That state is partitioned by order month, and a batch reads only the affected months.
    """
    columns = ["row_id", "order_date", "region", "order_id", "sales", "profit"]
    upsert_lines(batch, columns, f"{DAILY_SALES}_lines", changes, _update_daily_sales)


def _update_daily_sales(revision: ChangeSet, changes: Transaction) -> None:
    group_key = ["order_date", "region"]
    order_key = ["order_date", "region", "order_id"]
    state_table = f"{DAILY_SALES}_orders"
    aggregates = F.sum("sign").alias("line_count"), *money_totals(
        _signed_amount("sales"), _signed_amount("profit")
    )
    order_deltas_df = materialize(
        revision.signed().groupBy(*order_key).agg(*aggregates)
    )
    affected_months = Partitions.of(
        order_deltas_df if changes.has(state_table) else order_deltas_df.limit(0),
        _MONTH_PARTITIONING,
    )
    counts_df = order_deltas_df.select(*order_key, F.col("line_count").alias("lines"))
    state_df = (
        changes.read(state_table, affected_months)
        if affected_months.values
        else counts_df.limit(0)
    )

    joined_df = order_deltas_df.join(
        state_df.join(order_deltas_df, order_key, "left_semi"), order_key, "left"
    ).fillna({"lines": 0})
    new_counts_df = joined_df.select(
        *order_key, (F.col("lines") + F.col("line_count")).alias("lines")
    ).filter("lines > 0")
    order_count_delta = F.expr(
        "int(lines + line_count > 0) - int(lines > 0) AS order_count"
    )
    deltas_df = joined_df.select(
        *group_key, "line_count", order_count_delta, "total_sales", "total_profit"
    )
    run_concurrently(
        changes.spark,
        lambda: changes.replace_within(
            state_table,
            affected_months,
            union_all(
                [new_counts_df, state_df.join(order_deltas_df, order_key, "left_anti")]
            ),
        ),
        lambda: changes.replace(
            DAILY_SALES,
            _merge_deltas(DAILY_SALES, deltas_df, group_key, changes).filter(
                "line_count > 0"
            ),
        ),
    )


def update_feed_quality(batch: DataFrame, changes: Transaction) -> None:
    """Update metrics per sent date: message count, malformed counts by type, negative-profit count and discount range."""
    error_type = F.when(is_malformed(STG_ORDERS), fault(STG_ORDERS)).alias("fault")
    validated_df = batch.select(
        "feed_id",
        F.to_date("sent_at").alias("sent_date"),
        error_type,
        *cast_columns(STG_ORDERS),
    )
    messages_df = validated_df.selectExpr(
        "feed_id", "sent_date", "fault", "profit < 0 AS is_loss", "discount"
    ).distinct()
    upsert(
        messages_df,
        "feed_id",
        f"{FEED_QUALITY}_messages",
        changes,
        update=_update_feed_quality,
    )


def _update_feed_quality(revision: ChangeSet, changes: Transaction) -> None:
    deltas_df = revision.added.selectExpr(
        "sent_date",
        "1 AS messages",
        f"int(fault <=> '{MISSING}') AS missing_messages",
        f"int(fault <=> '{INVALID}') AS unfit_messages",
        "int(fault IS NULL AND is_loss) AS negative_profit_count",
        "if(fault IS NULL, discount, NULL) AS min_discount",
        "if(fault IS NULL, discount, NULL) AS max_discount",
    )
    agg_overrides = {
        "min_discount": F.min("min_discount"),
        "max_discount": F.max("max_discount"),
    }
    changes.replace(
        FEED_QUALITY,
        _merge_deltas(FEED_QUALITY, deltas_df, ["sent_date"], changes, **agg_overrides),
    )
