"""Tests that streaming results match batch results regardless of micro-batch boundaries, redeliveries and restarts."""

import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.model import (
    CALENDAR_DIM,
    DIMENSIONS,
    ORDER_FEED,
    SALES_FACT,
    STG_ORDERS,
    STG_RETURNS,
)
from salesmart.plans import audit, streams
from salesmart.sources.streams import read_stream
from salesmart.storage.store import Store
from salesmart.streaming import lines, reports, runner, tables
from tests.compare import (
    JOBS,
    assert_matches_sql,
    get_expected_sql,
    collect_sorted_rows,
    rows_read,
)
from tests.rows import (
    make_fact,
    make_dataframe,
    line,
    message,
    write_file,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
SURROGATE_KEYS = [table.primary_key for table in DIMENSIONS]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_after_restart_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, name
):
    original_apply_batch = runner.apply_batch
    applied_batches = []

    def fail_after_second_batch(*args):
        applied_batches.append(original_apply_batch(*args))
        if len(applied_batches) == 2:
            raise InterruptedError

    monkeypatch.setattr(runner, "apply_batch", fail_after_second_batch)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, awkward, tmp_path, files_per_batch=1)
    result_df = JOBS[name](spark, awkward, tmp_path, files_per_batch=1)
    sql = get_expected_sql(name)
    assert len(applied_batches) == 4

    if name == "stream_load_star":
        # Exclude surrogate keys: they depend on the micro-batch in which each dimension member first arrived.
        result_df = result_df.drop(*SURROGATE_KEYS)
        sql = f"SELECT * EXCLUDE ({', '.join(SURROGATE_KEYS)}) FROM ({sql})"
    assert_matches_sql(result_df, sql, awkward)


def append_input_file(folder, table, rows):
    write_file(folder / f"{table}.parquet" / f"{time.time_ns()}.parquet", table, rows)


def test_corrections_move_lines_and_orders_between_days(spark, tmp_path, as_if_large):
    def run_stream(*messages):
        append_input_file(tmp_path, ORDER_FEED, messages)
        totals_df = streams.stream_daily_sales(spark, tmp_path, tmp_path / "out")
        return {
            row.order_date.day: (row.line_count, row.order_count, row.total_sales)
            for row in totals_df.collect()
        }

    correction = {"order_id": "A", "order_date": "2024-03-02"}
    assert run_stream(
        message(1, 1, day=5, order_id="A"), message(2, 2, day=5, order_id="A")
    ) == {1: (2, 1, 200)}
    assert run_stream(
        message(3, 1, day=6, **correction), message(4, 2, day=4, **correction)
    ) == {1: (1, 1, 100), 2: (1, 1, 100)}
    assert run_stream(
        message(5, 2, day=5, sales="7", **correction),
        message(6, 1, day=9, sales="oops"),
    ) == {2: (2, 1, 107)}


def test_streamed_star_schema_has_stable_keys_and_supports_downstream_jobs(
    spark, tmp_path
):
    output_dir = tmp_path / "out"

    def run_stream(*messages):
        append_input_file(tmp_path, ORDER_FEED, messages)
        return collect_sorted_rows(
            streams.stream_load_star(spark, tmp_path, output_dir).select(
                "row_id", "customer_id", "cust_id"
            )
        )

    write_tables(tmp_path, customer_dim=[(8, "C-1", "Ash"), (5, "C-1", "Ash")])
    assert run_stream(message(1, 1), message(2, 2, customer_id="Z")) == [
        (1, "C-1", 5),
        (2, "Z", 9),
    ]
    retraction = message(3, 1, quantity="0")
    malformed = message(4, 2, city="")
    assert run_stream(retraction, malformed, message(5, 3, customer_id="A")) == [
        (2, "Z", 9),
        (3, "A", 10),
    ]
    assert run_stream(retraction, malformed, message(6, 1, customer_id="Z")) == [
        (1, "Z", 9),
        (2, "Z", 9),
        (3, "A", 10),
    ]

    store = Store(spark, output_dir)
    quarantine_df = store.read("order_feed_quarantine").select("feed_id", "reason")
    assert collect_sorted_rows(quarantine_df) == [(3, "bad_quantity"), (4, "missing")]
    assert store.read(SALES_FACT).columns == SALES_FACT.columns
    assert [
        row.outcome for row in audit.reconcile_orders(spark, output_dir).collect()
    ] == ["match"] * 3


def test_lines_join_return_flags_regardless_of_arrival_order(spark, tmp_path):
    def run_stream(new_lines, new_return_flags):
        append_input_file(tmp_path, STG_ORDERS, new_lines)
        append_input_file(tmp_path, STG_RETURNS, new_return_flags)
        return [
            row[0]
            for row in collect_sorted_rows(
                streams.stream_returned_lines(spark, tmp_path, tmp_path / "out")
            )
        ]

    assert run_stream([line(1)], [("O-2", True), ("O-1", False)]) == []
    assert run_stream([line(2)], [("O-1", True), ("O-2", False)]) == [1, 2]
    assert run_stream(
        [line(3, order_id="O-1"), line(4)], [("O-1", True), ("o-4", True)]
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    "update",
    [
        lines.update_star,
        reports.update_shipping_report,
        reports.update_daily_sales,
        reports.update_feed_quality,
    ],
)
def test_rows_read_by_small_batch_do_not_grow_with_history(spark, monkeypatch, update):
    def date_override(row_id):
        return {"order_date": f"2024-{10 - row_id // 200:02}-01"}

    def count_rows_read(history_size):
        store = Store(spark)
        history = [message(n, n, **date_override(n)) for n in range(history_size)]
        runner.apply_batch(make_dataframe(spark, ORDER_FEED, history), update, store)
        batch_df = make_dataframe(
            spark,
            ORDER_FEED,
            [
                message(9000, 7, day=2, **date_override(7)),
                message(9001, 9001, **date_override(0)),
            ],
        )
        with rows_read(spark) as read_counts:
            runner.apply_batch(batch_df, update, store)
        return sum(read_counts) - (
            store.read(CALENDAR_DIM).count() * 2 if store.has(CALENDAR_DIM) else 0
        )

    monkeypatch.setattr(tables, "FIRST_BLOCK_IDS", 200)
    assert count_rows_read(2000) < 1.1 * count_rows_read(200)


def test_streamed_tables_are_plain_parquet_with_bounded_partition_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BLOCKS", 6)
    store = Store(spark, tmp_path)
    inserts = [message(n, n * 20_000, order_date="0001-01-01") for n in range(9)]
    for batch in (
        inserts[:5],
        inserts[5:],
        [message(100, 140_000, quantity="2")],
        [message(101, 140_000, quantity="3")],
    ):
        runner.apply_batch(
            make_dataframe(spark, ORDER_FEED, batch), lines.update_staging, store
        )
        assert 5 <= len(store.folders(STG_ORDERS)) <= 6
    staged_rows = collect_sorted_rows(
        spark.read.parquet(*store.folders(STG_ORDERS)).select(
            "row_id", "quantity", "order_date"
        )
    )
    assert len(staged_rows) == 9 and staged_rows[6:8] == [
        (120_000, 1, date(1, 1, 1)),
        (140_000, 3, date(2024, 3, 1)),
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    append_input_file(tmp_path, ORDER_FEED, [message(1, 1)])
    feed_df = read_stream(spark, str(tmp_path), ORDER_FEED)
    store = Store(spark, tmp_path / "out")
    query = runner.start(
        feed_df,
        reports.update_shipping_report,
        store,
        "shipping",
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_input_file(tmp_path, ORDER_FEED, [message(2, 1, ship_mode="Air")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(reports.SHIPPING_REPORT)) == [("Air", 100, 1)]


def test_empty_feed_produces_empty_report(spark, tmp_path):
    (tmp_path / "order_feed.parquet").mkdir()
    assert streams.stream_feed_quality(spark, tmp_path).isEmpty()


def test_stream_rejects_batch_loaded_fact_table(spark, tmp_path):
    folder = write_tables(
        tmp_path, sales_fact=[make_fact(1)], order_feed=[message(1, 1)]
    )
    with pytest.raises(ValueError, match="no stream wrote"):
        streams.stream_load_star(spark, folder, folder)
