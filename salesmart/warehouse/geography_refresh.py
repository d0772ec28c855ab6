"""Incrementally refresh the stored geography report with new orders.

Each order is merged in full and exactly once, so even the distinct order counts are additive. The fact report is stored
along with the orders and fact folders it covers. Staged orders are merged into a copy of it to avoid double counting
them once they are loaded.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import exact_mean, money_totals, profit_total
from salesmart.model import GEO_DIM, SALES_FACT
from salesmart.operators.joins import join_lookup
from salesmart.operators.relational import union_all
from salesmart.session import run_concurrently
from salesmart.storage import files
from salesmart.storage.store import Snapshot, Transaction
from salesmart.warehouse.reports import PLACE_HIERARCHY, join_cities

REPORT = "geography_report"
FACT_REPORT = f"{REPORT}_of_facts"
COVERED_ORDERS = f"{REPORT}_orders"
UNKNOWN_LOCATIONS = f"{REPORT}_unknown_places"


def _aggregate_by_order_and_city(lines: DataFrame, is_new: bool) -> DataFrame:
    """Aggregate lines to one row per order and city."""
    return lines.groupBy(*PLACE_HIERARCHY, "order_id").agg(
        F.lit(1).alias("order_count"),
        F.count("*").alias("line_count"),
        *money_totals(),
        F.lit(is_new).alias("is_new"),
    )


def _aggregate_contributions(*contributions: DataFrame) -> DataFrame:
    """Roll up partial aggregates into the report. Rows not flagged ``is_new`` are treated as existing data."""
    is_new = F.col("is_new").eqNullSafe(True)
    outcome = (
        F.when(F.bool_and(is_new), "inserted")
        .when(F.bool_or(is_new), "updated")
        .otherwise("unchanged")
    )
    return (
        union_all(contributions)
        .groupBy(*PLACE_HIERARCHY)
        .agg(
            F.sum("order_count").alias("order_count"),
            *money_totals("total_sales", "total_profit"),
            exact_mean(profit_total("total_profit"), F.sum("line_count")).alias(
                "avg_profit_per_order"
            ),
            outcome.alias("outcome"),
            F.sum("line_count").alias("line_count"),
        )
    )


def _get_appended_facts(source: Snapshot, changes: Transaction) -> DataFrame | None:
    """Return the facts appended since the last refresh, or None if a full refresh is required.

    A full refresh is required if there is no checkpoint, a covered file has changed, a covered order has new facts, or
    a previously unknown location now exists in the geography dimension.
    """
    checkpoint = json.loads(changes.note(REPORT) or "null")
    if not checkpoint or not set(checkpoint["folders"]) <= {
        *source.folders(SALES_FACT),
        *source.folders(GEO_DIM),
    }:
        return None
    if (
        files.fingerprint(source.spark, checkpoint["folders"])
        != checkpoint["fingerprint"]
    ):
        return None
    facts = source.read(SALES_FACT).limit(0)
    if new_folders := [
        path for path in source.folders(SALES_FACT) if path not in checkpoint["folders"]
    ]:
        facts = source.spark.read.schema(SALES_FACT.schema).parquet(*new_folders)
    updated_orders = changes.read(COVERED_ORDERS).join(
        facts.select("order_id").distinct(), "order_id", "left_semi"
    )
    resolved_locations = changes.read(UNKNOWN_LOCATIONS).join(
        source.read(GEO_DIM), "geo_id", "left_semi"
    )
    return facts if updated_orders.isEmpty() and resolved_locations.isEmpty() else None


def refresh_fact_report(source: Snapshot, changes: Transaction) -> None:
    """Refresh the stored fact report incrementally if possible, falling back to a full refresh."""
    facts, locations = _get_appended_facts(source, changes), source.read(GEO_DIM)
    if facts is None:
        facts, existing, write = source.read(SALES_FACT), [], changes.replace
    else:
        existing, write = [changes.read(FACT_REPORT)], changes.append
    folders = [*source.folders(SALES_FACT), *source.folders(GEO_DIM)]
    fingerprint, *_ = run_concurrently(
        changes.spark,
        lambda: files.fingerprint(source.spark, folders),
        lambda: changes.replace(
            FACT_REPORT,
            _aggregate_contributions(
                _aggregate_by_order_and_city(
                    join_cities(facts, locations), is_new=False
                ),
                *existing,
            ),
        ),
        lambda: write(COVERED_ORDERS, facts.select("order_id").distinct()),
        lambda: write(
            UNKNOWN_LOCATIONS,
            facts.select("geo_id").distinct().join(locations, "geo_id", "left_anti"),
        ),
    )
    changes.record(REPORT, json.dumps({"folders": folders, "fingerprint": fingerprint}))


def merge_orders(lines: DataFrame, changes: Transaction) -> DataFrame:
    """Merge orders not yet covered by the fact report into a copy of it, then write and return the result."""
    new_lines = join_lookup(
        lines, changes.read(COVERED_ORDERS), "order_id", "left_anti", spread_by="row_id"
    )
    return changes.replace(
        REPORT,
        _aggregate_contributions(
            _aggregate_by_order_and_city(new_lines, is_new=True),
            changes.read(FACT_REPORT),
        ),
    )
