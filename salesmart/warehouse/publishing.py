"""Publish the warehouse as catalog views and CSV exports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import money_totals
from salesmart.model import (
    CUSTOMER_DIM,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    STG_ORDERS,
    WAREHOUSE_TABLES,
    Table,
)
from salesmart.operators.relational import union_all
from salesmart.storage.catalog import Layer, reset_layers, store_tag
from salesmart.storage.csv_export import write_csv
from salesmart.storage.store import Snapshot, Store, Transaction
from salesmart.warehouse import reports, views
from salesmart.warehouse.star import read_warehouse_table

LAYER_COMMENTS = {
    "stg": "Staging layer: typed source data.",
    "dw": "Warehouse layer: the sales star and its views.",
}

# Consumers query the customer report under two names.
VIEWS = {
    "customers_summary": views.CUSTOMERS_SUMMARY,
    "v_customers_summary": views.CUSTOMERS_SUMMARY,
    "v_sales_by_category": views.SALES_BY_CATEGORY,
    "v_sales_by_geography": views.SALES_BY_GEOGRAPHY,
}
VIEW_SOURCE_TABLES = (SALES_FACT, CUSTOMER_DIM, PRODUCT_DIM, GEO_DIM)

SEGMENT_REPORT_VIEW = "customers_summary_with_segment"
_SEGMENTS_VIEW = "customer_segments"


def get_or_create_layer(
    store: Store, layer_name: str, namespace: str | None = None
) -> Layer:
    """Return the ``stg`` or ``dw`` layer, creating its namespace if needed. The default namespace is store-specific."""
    layer = Layer(store.spark, namespace or f"{layer_name}_{store_tag(store.root)}")
    layer.create(LAYER_COMMENTS[layer_name], f"{store.root}/_layers/{layer_name}")
    return layer


def _register_tables(layer: Layer, tables: Iterable[Table], *stores: Snapshot) -> None:
    """Register each table from the first store that has it. An earlier store takes precedence once it writes the table."""
    locations = {}
    for table in tables:
        if (
            store_index := next(
                (i for i, store in enumerate(stores) if store.has(table)), None
            )
        ) is not None:
            locations[table] = stores[store_index].folders(table), [
                store.root for store in stores[: store_index + 1]
            ]
    layer.register(locations)


def publish_tables(
    store: Store,
    stg: str | None,
    dw: str | None,
    reset: bool = False,
    source: Snapshot | None = None,
) -> dict[str, Layer]:
    """Register the store's tables in their layers, falling back to ``source``. ``reset`` clears both layers first."""
    layers = {
        "stg": get_or_create_layer(store, "stg", stg),
        "dw": get_or_create_layer(store, "dw", dw),
    }
    if reset:
        reset_layers(store.spark, layers.values())
    for name, layer in layers.items():
        _register_tables(
            layer,
            (table for table in WAREHOUSE_TABLES if table.layer == name),
            store,
            source or store,
        )
    return layers


def publish_in_place(
    source: Snapshot, tables: Sequence[Table], store: Store, namespace: str | None
) -> Layer:
    """Register tables of one layer without copying them, and return that layer.

    Each table resolves to the store if it exists there or is written there later, and to the source otherwise.
    """
    layer = get_or_create_layer(store, tables[0].layer, namespace)
    _register_tables(layer, tables, store, source)
    return layer


def publish_views(
    layer: Layer, views_by_name: Mapping[str, views.View] = VIEWS
) -> None:
    """Create or replace report views over the star schema tables registered in the layer."""
    qualified_names = {
        str(table): layer.qualify(table)
        for table in (*VIEW_SOURCE_TABLES, _SEGMENTS_VIEW)
    }
    for name, view in views_by_name.items():
        layer.replace_view(name, view.sql(layer.spark, qualified_names), view.comment)


def publish_segment_report(staging: Layer, warehouse: Layer) -> None:
    """Create or replace the customer segment report and the cross-layer view it depends on."""
    tables = {
        "stg_orders": staging.qualify(STG_ORDERS),
        "customer_dim": warehouse.qualify(CUSTOMER_DIM),
    }
    comment = "Each customer with the segment of their latest staged order line."
    warehouse.replace_view(
        _SEGMENTS_VIEW, views.CUSTOMER_SEGMENTS_SQL.format(**tables), comment
    )
    publish_views(
        warehouse, {SEGMENT_REPORT_VIEW: views.CUSTOMERS_SUMMARY_WITH_SEGMENT}
    )


def attach_warehouse(source: Snapshot, stg: str = "stg", dw: str = "dw") -> None:
    """Let this session's SQL name a folder's tables and report views, such as ``dw.sales_fact``.

    For sessions without a lasting catalog. The folder is only read, and may lack some of the tables.
    """
    layers = publish_tables(Store(source.spark), stg, dw, source=source)
    if all(map(source.has, VIEW_SOURCE_TABLES)):
        publish_views(layers["dw"])
        if source.has(STG_ORDERS):
            publish_segment_report(layers["stg"], layers["dw"])


def create_temp_views(source: Snapshot, statement: str) -> None:
    """Create temporary views for the source tables and reports whose names appear in the SQL statement."""
    customer_tables = SALES_FACT, CUSTOMER_DIM, GEO_DIM
    report_specs = {
        "customers_summary": (reports.customers_summary, customer_tables),
        "v_customers_summary": (reports.customers_summary, customer_tables),
        "v_sales_by_category": (reports.sales_by_category, (SALES_FACT, PRODUCT_DIM)),
        "v_sales_by_geography": (reports.sales_by_geography, (SALES_FACT, GEO_DIM)),
        SEGMENT_REPORT_VIEW: (
            reports.customers_summary_with_segment,
            (*customer_tables, STG_ORDERS),
        ),
    }
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens & report_specs.keys():
        build_report, tables = report_specs[name]
        build_report(*source.read_all(*tables)).createOrReplaceTempView(name)
    for table in WAREHOUSE_TABLES:
        if table.name in tokens:
            read_warehouse_table(source, table).createOrReplaceTempView(table.name)


def compute_view_totals(layer: Layer) -> DataFrame:
    """Return the row count and total orders, sales and profit for each published view."""
    return union_all(
        layer.read(name)
        .withColumnRenamed("order_count", "total_orders")
        .agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.sum("total_orders").alias("total_orders"),
            *money_totals("total_sales", "total_profit"),
        )
        for name in VIEWS
    )


def sort_customers_by_sales(summary: DataFrame) -> DataFrame:
    """Sort the customer report by descending sales for export. The sort key is unique, so equal sales cause no skew."""
    return summary.orderBy(
        F.desc_nulls_first("total_sales"), "cust_id", *views.CITY_COLUMNS
    )


def export_report(
    name: str, report: DataFrame, changes: Transaction, single_file: bool = False
) -> str:
    """Export the report to ``<name>_csv`` in the store's folder, overwriting any previous export, and return the path."""
    with changes.fixed_folder(f"{name}_csv") as temp_path:
        write_csv(report, temp_path, single_file)
    return changes.folders(f"{name}_csv")[0]
