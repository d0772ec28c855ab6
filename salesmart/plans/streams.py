"""Streaming jobs that write to tables in an output directory.

Each job processes the available files, ``files_per_batch`` per micro-batch, and returns its result table. Rerunning
with the same output directory resumes from the checkpoint. With a trigger ``interval`` such as ``"1 minute"``, the job
keeps polling instead of returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import (
    CALENDAR_DIM,
    DIMENSIONS,
    ORDER_FEED,
    SALES_FACT,
    STG_ORDERS,
    STG_RETURNS,
)
from salesmart.sources.streams import read_stream
from salesmart.storage.store import Store
from salesmart.streaming import lines, reports, returns
from salesmart.streaming.runner import run
from salesmart.warehouse.star import MEMBER_COLUMNS, StarSchema, read_dimensions


def stream_stage_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the order feed into ``stg_orders`` and return the table.

    Keeps the most recently sent well-formed message for each order line, regardless of late or duplicate delivery.
    Malformed messages are quarantined and never overwrite existing rows.
    """
    feed_df = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    staged_df = run(
        feed_df,
        lines.update_staging,
        Store(spark, output_dir),
        STG_ORDERS.name,
        interval,
    )
    return staged_df.select(STG_ORDERS.columns)


def stream_load_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the order feed into a star schema, starting from the existing dimensions and an empty fact table.

    New dimension members get stable surrogate keys. A correction replaces the line's fact row, or deletes it if the
    line is no longer valid. Malformed and invalid messages are quarantined. Returns the current facts, keyed by
    ``row_id`` and joined to their dimensions.
    """
    store = Store(spark, output_dir)
    with store.transaction() as txn:
        txn.adopt(Store(spark, data_dir), (*DIMENSIONS, CALENDAR_DIM))
    feed_df = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    fact_df = run(feed_df, lines.update_star, store, SALES_FACT.name, interval)
    return (
        StarSchema(fact_df, read_dimensions(store))
        .flatten()
        .select("row_id", *SALES_FACT.columns[1:], *MEMBER_COLUMNS)
    )


def stream_sales_by_shipping_mode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate sales and line counts per shipping mode from the order feed.

    A correction retracts the line's previous version from the totals, even if the shipping mode changes.
    """
    feed_df = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    return run(
        feed_df,
        reports.update_shipping_report,
        Store(spark, output_dir),
        reports.SHIPPING_REPORT,
        interval,
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate lines, distinct orders, sales and profit per order date and region from the order feed.

    There is no cutoff for late data: a late line counts toward its order date, and a correction restates both the
    line's previous and new dates.
    """
    feed_df = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    return run(
        feed_df,
        reports.update_daily_sales,
        Store(spark, output_dir),
        reports.DAILY_SALES,
        interval,
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track data quality metrics for the order feed by sent date.

    Returns daily counts of all messages and of those with missing or invalid fields. For well-formed messages, also
    returns the negative-profit count and the minimum and maximum discount. Redelivered messages are counted once.
    """
    feed_df = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    return run(
        feed_df,
        reports.update_feed_quality,
        Store(spark, output_dir),
        reports.FEED_QUALITY,
        interval,
    )


def stream_returned_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the order line and return streams to find the lines of returned orders.

    Either side may arrive arbitrarily late. Each line is written once, even if its order is flagged as returned
    multiple times.
    """
    streams = (
        read_stream(spark, data_dir, table, files_per_batch)
        for table in (STG_ORDERS, STG_RETURNS)
    )
    matched_df = returns.match_returned_lines(*streams)
    return run(
        matched_df,
        returns.update_returned_lines,
        Store(spark, output_dir),
        returns.RETURNED_LINES,
        interval,
    )
