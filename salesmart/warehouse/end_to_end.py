"""End-to-end pipelines from source files or the order feed to staging, the star schema, views, exports and audit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from salesmart.model import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FOREIGN_KEYS,
    GEO_DIM,
    ORDER_FEED,
    SALES_FACT,
    SHIPPING_DIM,
    STAGING_TABLES,
    STG_ORDERS,
    WAREHOUSE_TABLES,
)
from salesmart.session import map_concurrently, run_concurrently
from salesmart.sources.records import read_records, find_source_paths
from salesmart.storage import files
from salesmart.storage.catalog import Layer
from salesmart.storage.scratch import materialize, scratch_scope
from salesmart.storage.store import Snapshot, Store, Transaction
from salesmart.warehouse import reports
from salesmart.warehouse.audit import run_audit
from salesmart.warehouse.loading import full_load, incremental_load
from salesmart.warehouse.publishing import (
    sort_customers_by_sales,
    export_report,
    publish_tables,
    publish_views,
)
from salesmart.warehouse.restatement import restate_orders
from salesmart.warehouse.staging import (
    get_affected_order_lines,
    merge_feed,
    stage_records,
)
from salesmart.warehouse.star import StarSchema

log = logging.getLogger(__name__)

_IN_STEP = "star_in_step_with_staging"


def _stage_sources(source: Snapshot, changes: Transaction) -> None:
    map_concurrently(
        changes.spark,
        STAGING_TABLES,
        lambda table: stage_records(read_records(source, table), table, changes),
    )


def _report(changes: Transaction) -> None:
    star = StarSchema.read(changes)
    customers = materialize(
        reports.customers_summary(
            star.facts, star[CUSTOMER_DIM], star[GEO_DIM], gather=True
        )
    )
    shipping = reports.sales_by_shipping_mode(star.facts, star[SHIPPING_DIM])
    cities = reports.get_top_cities(star.facts, star[GEO_DIM])
    run_concurrently(
        changes.spark,
        lambda: export_report(
            "customers_summary", sort_customers_by_sales(customers), changes
        ),
        lambda: export_report(
            "sales_by_shipping_mode", shipping, changes, single_file=True
        ),
        lambda: export_report(
            "top_cities_by_avg_profit", cities, changes, single_file=True
        ),
        lambda: run_audit(changes.read(STG_ORDERS), star, changes, customers),
    )


def _publish(store: Store, stg: str | None, dw: str | None) -> Layer:
    warehouse = publish_tables(store, stg, dw)["dw"]
    publish_views(warehouse)
    return warehouse


def run_warehouse(
    source: Snapshot, store: Store, stg: str | None = None, dw: str | None = None
) -> Layer:
    """Rebuild the store from the source files and return the catalog layer with the star schema and its views.

    Each step commits its tables together with a fingerprint of the source files. A restarted run skips steps already
    completed for the same source. If the source has changed, every step overwrites its previous output.
    """
    paths = {
        path for table in STAGING_TABLES for path in find_source_paths(source, table)
    }
    fingerprint = files.fingerprint(store.spark, paths)
    steps = {
        "staged": lambda changes: _stage_sources(source, changes),
        "loaded": lambda changes: full_load(changes.read(STG_ORDERS), changes),
        "reported": _report,
    }
    for name, step in steps.items():
        if store.note(name) == fingerprint:
            log.info("These source files have been %s already.", name)
            continue
        with scratch_scope(), store.transaction() as changes:
            step(changes)
            changes.record(name, fingerprint)
    return _publish(store, stg, dw)


def _fingerprint_staging_and_star(tables: Snapshot) -> str:
    """Return a fingerprint that changes on any write to the staged lines, the facts or their dimensions."""
    paths = (
        path
        for table in (STG_ORDERS, SALES_FACT, *DIMENSIONS)
        for path in tables.folders(table)
    )
    return files.fingerprint(tables.spark, paths)


@scratch_scope()
def _apply_feed(feed: DataFrame, changes: Transaction) -> None:
    in_sync = (
        last_fingerprint := changes.note(_IN_STEP)
    ) and last_fingerprint == _fingerprint_staging_and_star(changes)
    previous_lines = changes.read(STG_ORDERS)
    merged = merge_feed(feed, changes)
    staged = (
        materialize(get_affected_order_lines(previous_lines, merged))
        if in_sync
        else changes.read(STG_ORDERS)
    )
    restate_orders(staged, changes, shunned_keys=FOREIGN_KEYS)
    incremental_load(staged, changes, shunned_keys=FOREIGN_KEYS)
    changes.record(_IN_STEP, _fingerprint_staging_and_star(changes))


def run_nightly(
    source: Snapshot, store: Store, stg: str | None = None, dw: str | None = None
) -> Layer:
    """Apply the source's order feed to the store and return the catalog layer with the star schema and its views.

    Tables missing from the store are initialized from the source. Staging and the star schema are updated in one
    transaction, and applying a feed is idempotent, so an interrupted run is safe to retry.

    If neither has changed since the last run, only the orders affected by the feed are cleaned and compared with their
    facts. Otherwise all staged orders are processed.
    """
    with store.transaction() as changes:
        changes.adopt(source, WAREHOUSE_TABLES)
        _apply_feed(source.read(ORDER_FEED), changes)
    warehouse = _publish(store, stg, dw)
    with scratch_scope(), store.transaction() as changes:
        _report(changes)
    return warehouse
