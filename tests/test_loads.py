"""Tests for warehouse loads and repairs: output, failure recovery and idempotency."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.model import (
    CALENDAR_DIM,
    CUSTOMER_DIM,
    DIMENSIONS,
    GEO_DIM,
    SALES_FACT,
    STG_ORDERS,
    WAREHOUSE_TABLES,
)
from salesmart.plans import audit, integrity, reports, star
from salesmart.storage.store import Store
from salesmart.warehouse import end_to_end, loading
from salesmart.warehouse.integrity import IntegrityError, assert_sound
from salesmart.warehouse.star import StarSchema
from tests.compare import (
    assert_matches_sql,
    get_expected_sql,
    collect_sorted_rows,
    rows_read,
)
from tests.rows import (
    stringify_row,
    to_csv_line,
    make_fact,
    make_dataframe,
    line,
    message,
    write_tables,
)


def stop(*_, **__):
    raise InterruptedError


def contents(spark, store_dir, tables=(*DIMENSIONS, CALENDAR_DIM, SALES_FACT)):
    store = Store(spark, store_dir)
    return {table.name: collect_sorted_rows(store.read(table)) for table in tables}


def test_full_load_overwrites_star_schema_atomically(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    star.warehouse_full_load(
        spark,
        write_tables(tmp_path / "a", stg_orders=[line(1), line(2, quantity=0)]),
        output_dir,
    )
    before = contents(spark, output_dir)
    assert [row[0] for row in before["calendar_dim"]] == [
        20240301,
        20240302,
        20240303,
        20240304,
    ]
    assert (
        Store(spark, output_dir).read("clean_orders_quarantine").first().reason
        == "bad_quantity"
    )

    next_input_dir = write_tables(
        tmp_path / "b", stg_orders=[line(7, customer_id="C-7", customer_name="Kim")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "assert_sound", stop)
        star.warehouse_full_load(spark, next_input_dir, output_dir)
    assert contents(spark, output_dir) == before

    star.warehouse_full_load(spark, next_input_dir, output_dir)
    assert [
        row[:3]
        for row in collect_sorted_rows(reports.customers_summary(spark, output_dir))
    ] == [(1, "C-7", "Kim")]


@pytest.mark.parametrize(
    ("facts", "places", "complaint"),
    [
        ([make_fact(1), make_fact(1)], [], "primary key sales_id"),
        ([make_fact(1), make_fact(2, geo_id=9)], [], "foreign key geo_id"),
        ([make_fact(1), make_fact(2, cust_id=None)], [], "foreign key cust_id"),
        (
            [make_fact(1), make_fact(2)],
            [(1, "x", "y", "z", None)],
            "primary key geo_id",
        ),
        (
            [make_fact(1), make_fact(2)],
            [(2, "a", "a", "a", "a")],
            "unique key of geo_dim",
        ),
        (
            [make_fact(1), make_fact(2, profit=Decimal("20.0000000000000001"))],
            [],
            "Totals changed",
        ),
    ],
)
def test_invalid_star_schema_raises_integrity_error(spark, facts, places, complaint):
    def make_dimension(table):
        return make_dataframe(
            spark,
            table,
            [
                (1, *"a" * (len(table.fields) - 1)),
                *(places if table == GEO_DIM else []),
            ],
        )

    candidate = StarSchema(
        make_dataframe(spark, SALES_FACT, facts),
        {table: make_dimension(table) for table in DIMENSIONS},
    )
    with pytest.raises(IntegrityError, match=complaint):
        assert_sound(candidate, make_dataframe(spark, STG_ORDERS, [line(1), line(2)]))


def test_incremental_load_resumes_preserves_existing_rows_and_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    before = contents(spark, awkward, (*DIMENSIONS, SALES_FACT))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "assert_same_totals", stop)
        star.warehouse_incremental_load(spark, awkward, tmp_path)

    appended_df = star.warehouse_incremental_load(spark, awkward, tmp_path)
    assert_matches_sql(
        appended_df, get_expected_sql("warehouse_incremental_load"), awkward
    )
    after = contents(spark, tmp_path)
    for name, rows in before.items():
        assert after[name][: len(rows)] == rows
    assert len(after["sales_fact"]) == len(before["sales_fact"]) + appended_df.count()
    date_ids = {
        date_id
        for row in collect_sorted_rows(
            appended_df.select("order_date_id", "ship_date_id")
        )
        for date_id in row
    }
    assert date_ids <= {row[0] for row in after["calendar_dim"]}

    quarantined_rows = collect_sorted_rows(
        Store(spark, tmp_path).read("clean_orders_quarantine")
    )
    assert star.warehouse_incremental_load(spark, awkward, tmp_path).isEmpty()
    assert contents(spark, tmp_path) == after
    assert (
        collect_sorted_rows(Store(spark, tmp_path).read("clean_orders_quarantine"))
        == quarantined_rows
        != []
    )


def test_successive_loads_keep_calendar_contiguous(spark, tmp_path):
    for row_id, day in (1, date(2024, 2, 27)), (2, date(2024, 3, 2)):
        input_dir = write_tables(
            tmp_path / str(row_id),
            stg_orders=[line(row_id, order_date=day, ship_date=day)],
        )
        star.warehouse_incremental_load(spark, input_dir, tmp_path / "out")
    loaded = contents(spark, tmp_path / "out")
    assert [row[0] for row in loaded["calendar_dim"]] == [
        20240227,
        20240228,
        20240229,
        20240301,
        20240302,
    ]
    assert [row[:2] for row in loaded["sales_fact"]] == [(1, 1), (2, 1)]


def test_end_to_end_resumes_after_failure_and_ingests_new_files(
    spark, tmp_path, monkeypatch
):
    def write_source_csv(name, *rows):
        (tmp_path / name).write_text(
            "\n".join(["header", *(to_csv_line(row) for row in rows)])
        )

    def run_pipeline():
        summary_df = star.warehouse_end_to_end(
            spark, tmp_path, tmp_path / "out", stg="resumed_stg", dw="resumed_dw"
        )
        return collect_sorted_rows(
            summary_df.select("customer_name", "total_orders", "total_sales")
        )

    write_source_csv("orders_1.csv", stringify_row(line(1)).values(), ["cut", "short"])
    write_source_csv("people.csv", ["Kim", "Coast"])
    write_source_csv("returns.csv", ["O-1", "Yes"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "run_audit", stop)
        run_pipeline()
    fact_dirs = Store(spark, tmp_path / "out").folders(SALES_FACT)

    assert run_pipeline() == [("Ash", 1, 100)]
    store = Store(spark, tmp_path / "out")
    assert store.folders(SALES_FACT) == fact_dirs
    exports = {
        "customers_summary_csv",
        "sales_by_shipping_mode_csv",
        "top_cities_by_avg_profit_csv",
    }
    assert {*map(str, WAREHOUSE_TABLES), *exports} <= set(store.names())
    assert store.read("stg_orders_quarantine").first().line_text == "cut,short"
    assert all(row.clear for row in store.read("audit_findings").collect())
    assert collect_sorted_rows(spark.table("resumed_stg.returns")) == [("O-1", True)]

    write_source_csv(
        "orders_2.csv", stringify_row(line(2, customer_name="Ashley")).values()
    )
    assert run_pipeline() == [("Ashley", 2, 200)]


def test_customer_upsert_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = collect_sorted_rows(
        star.upsert_customer_dim(spark, awkward, tmp_path).drop("outcome")
    )
    assert collect_sorted_rows(star.upsert_customer_dim(spark, awkward, tmp_path)) == [
        (*row, "unchanged") for row in first_run_rows
    ]
    assert (
        collect_sorted_rows(Store(spark, tmp_path).read(CUSTOMER_DIM)) == first_run_rows
    )


def test_enforcing_constraints_quarantines_violations_without_data_loss(
    spark, awkward, tmp_path
):
    integrity.enforce_star_constraints(spark, awkward, tmp_path)
    store = Store(spark, tmp_path)
    for table in (*DIMENSIONS, SALES_FACT):
        combined_df = store.read(table).union(
            store.read(f"{table}_quarantine").select(table.columns)
        )
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            Store(spark, awkward).read(table)
        )
    assert integrity.check_unique(spark, tmp_path).isEmpty()
    assert {
        row.orphaned_records for row in audit.orphan_counts(spark, tmp_path).collect()
    } == {0}


def test_merging_duplicate_members_remaps_only_their_foreign_keys(
    spark, awkward, tmp_path
):
    surviving_keys = {
        row[:2]: row.kept_key
        for row in integrity.merge_duplicate_members(spark, awkward, tmp_path).collect()
    }
    table_by_key = {table.primary_key: table.name for table in DIMENSIONS}
    expected = [
        tuple(
            surviving_keys.get((table_by_key.get(column), value), value)
            for column, value in zip(SALES_FACT.columns, row)
        )
        for row in collect_sorted_rows(Store(spark, awkward).read(SALES_FACT))
    ]
    assert collect_sorted_rows(Store(spark, tmp_path).read(SALES_FACT)) == expected
    assert integrity.merge_duplicate_members(spark, tmp_path).isEmpty()


def test_fact_deduplication_keeps_first_occurrence(spark, awkward, tmp_path):
    duplicate_ids = [
        row.sales_id
        for row in integrity.duplicate_fact_lines(spark, awkward, tmp_path).collect()
    ]
    expected_df = (
        Store(spark, awkward)
        .read(SALES_FACT)
        .filter(~F.col("sales_id").isin(duplicate_ids))
    )
    assert collect_sorted_rows(
        Store(spark, tmp_path).read(SALES_FACT)
    ) == collect_sorted_rows(expected_df)
    assert integrity.duplicate_fact_lines(spark, tmp_path).isEmpty()


def test_reassigned_orphan_facts_appear_in_every_report(spark, awkward, tmp_path):
    reassignments = integrity.rehome_orphan_facts(spark, awkward, tmp_path).collect()
    assert {row.table_name for row in reassignments} == set(map(str, DIMENSIONS))
    assert {
        row.orphaned_records for row in audit.orphan_counts(spark, tmp_path).collect()
    } == {0}
    assert all(
        row.matches for row in audit.reconcile_reports(spark, tmp_path).collect()
    )

    repaired = contents(spark, tmp_path, (*DIMENSIONS, SALES_FACT))
    customers = collect_sorted_rows(Store(spark, awkward).read(CUSTOMER_DIM))
    assert repaired["customer_dim"] == [*customers, (42, "Unknown", "Unknown")]
    fact_dirs = Store(spark, tmp_path).folders(SALES_FACT)
    assert integrity.rehome_orphan_facts(spark, awkward, tmp_path).isEmpty()
    assert Store(spark, tmp_path).folders(SALES_FACT) == fact_dirs
    assert contents(spark, tmp_path, (*DIMENSIONS, SALES_FACT)) == repaired


def test_restatement_replaces_only_changed_orders(spark, tmp_path):
    output_dir = tmp_path / "out"
    initial_lines = [
        line(1),
        line(2),
        line(3, order_id="O-2", quantity=2),
        line(4),
        line(5),
        line(6),
    ]
    star.warehouse_full_load(
        spark, write_tables(tmp_path / "first", stg_orders=initial_lines), output_dir
    )

    unchanged = line(11, order_id="O-1")
    duplicate = line(12, order_id="O-1")
    reduced = line(2, sales=Decimal(70))
    city_changed = line(4, city="Elsewhere")
    invalid = line(5, quantity=0)
    new = line(7)
    valid_sibling = line(13, order_id="O-5", sales=Decimal(1))
    updates_dir = write_tables(
        tmp_path / "again",
        stg_orders=[
            unchanged,
            duplicate,
            reduced,
            city_changed,
            invalid,
            valid_sibling,
            new,
        ],
    )
    restated_df = star.restate_changed_orders(spark, updates_dir, output_dir)
    held_back = ("O-5", 0, 0, 0, 0, "held_back")
    assert collect_sorted_rows(restated_df) == [
        ("O-2", 2, 1, -130, -20, "restated"),
        ("O-4", 1, 1, 0, 0, "restated"),
        held_back,
    ]

    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        StarSchema.read(store).flatten().select("sales_id", "order_id", "city", "sales")
    ) == [
        (1, "O-1", "Springfield", 100),
        (5, "O-5", "Springfield", 100),
        (6, "O-6", "Springfield", 100),
        (7, "O-2", "Springfield", 70),
        (8, "O-4", "Elsewhere", 100),
    ]
    assert [
        row[0] for row in collect_sorted_rows(store.read("sales_fact_restated"))
    ] == [2, 3, 4]
    assert collect_sorted_rows(
        star.restate_changed_orders(spark, updates_dir, output_dir)
    ) == [held_back]
    assert Store(spark, output_dir).folders(SALES_FACT) == store.folders(SALES_FACT)


def test_facts_are_partitioned_by_month_and_restatement_rewrites_only_affected_partitions(
    spark, tmp_path
):
    lines = [
        line(row_id, order_date=date(2024, row_id % 6 + 1, 1)) for row_id in range(60)
    ]
    output_dir = tmp_path / "out"
    star.warehouse_full_load(
        spark, write_tables(tmp_path / "first", stg_orders=lines), output_dir
    )
    with rows_read(spark) as counts:
        assert len(
            Store(spark, output_dir)
            .read(SALES_FACT)
            .filter("order_date_id BETWEEN 20240301 AND 20240331")
            .collect()
        )
    assert sum(counts) == 10

    original_partitions = set(Store(spark, output_dir).folders(SALES_FACT))
    updates_dir = write_tables(
        tmp_path / "again", stg_orders=[line(0, order_date=date(2024, 2, 2))]
    )
    star.restate_changed_orders(spark, updates_dir, output_dir)
    rewritten_partitions = (
        set(Store(spark, output_dir).folders(SALES_FACT)) - original_partitions
    )
    assert {path.rpartition("=")[2] for path in rewritten_partitions} == {
        "202401",
        "202402",
    }
    assert Store(spark, output_dir).read(SALES_FACT).count() == 60


def test_in_place_repairs_preserve_quarantined_and_duplicate_rows(spark, tmp_path):
    members = {
        table.name: [(1, *"a" * (len(table.fields) - 1))] for table in DIMENSIONS
    }
    store_dir = write_tables(
        tmp_path,
        sales_fact=[make_fact(1), make_fact(2, order_id="F-1"), make_fact(3, geo_id=9)],
        **members,
    )
    for new_facts in [make_fact(4, order_id="F-1"), make_fact(5, geo_id=None)], []:
        integrity.enforce_star_constraints(spark, store_dir, store_dir)
        integrity.duplicate_fact_lines(spark, store_dir, store_dir)
        with Store(spark, store_dir).transaction() as txn:
            txn.append(SALES_FACT, make_dataframe(spark, SALES_FACT, new_facts))
    tables = Store(spark, store_dir).read_all(
        SALES_FACT, "sales_fact_quarantine", "sales_fact_duplicates"
    )
    assert [[row[0] for row in collect_sorted_rows(df)] for df in tables] == [
        [1],
        [3, 5],
        [2, 4],
    ]


def test_nightly_runs_are_incremental_and_recover_from_failure(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    geo_row = (1, "Norland", "Springfield", "East", "01103")

    def night(name, *feed, **tables):
        summary_df = star.warehouse_nightly_run(
            spark, write_tables(tmp_path / name, order_feed=feed, **tables), output_dir
        )
        return collect_sorted_rows(
            summary_df.select("city", "order_count", "total_sales")
        )

    initial_tables = {
        "sales_fact": [make_fact(1, order_id="O-1"), make_fact(2, geo_id=2)],
        "geo_dim": [geo_row],
    }
    first_batch = (
        message(1, 1, day=9, sales="7"),
        message(2, 2, city="Newtown"),
        message(3, 3, city=""),
    )
    assert night("first", *first_batch, **initial_tables) == [
        ("Newtown", 1, 100),
        ("Springfield", 1, 7),
    ]

    second_batch = (
        message(4, 1, day=2, sales="8"),
        message(5, 2, day=2),
        message(6, 6),
    )
    before = contents(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "incremental_load", stop)
        night("second", *second_batch)
    assert contents(spark, output_dir) == before
    assert night("second", *second_batch) == [("Springfield", 3, 207)]

    after = contents(spark, output_dir)
    assert (
        night("again", *first_batch, *second_batch) == [("Springfield", 3, 207)]
        and contents(spark, output_dir) == after
    )
    assert collect_sorted_rows(
        Store(spark, output_dir)
        .read("order_feed_quarantine")
        .select("feed_id", "reason")
    ) == [(3, "missing")]
    assert list((output_dir / "customers_summary_csv").glob("*.csv")) and Store(
        spark, output_dir
    ).has("audit_findings")


def test_nightly_run_processes_only_affected_orders_unless_modified_externally(
    spark, tmp_path, monkeypatch
):
    output_dir, row_ids_per_run = tmp_path / "out", []

    def spy_incremental_load(staged_df, *args, **kwargs):
        row_ids_per_run.append(sorted(row.row_id for row in staged_df.collect()))
        loading.incremental_load(staged_df, *args, **kwargs)

    def night(name, *feed, **tables):
        star.warehouse_nightly_run(
            spark, write_tables(tmp_path / name, order_feed=feed, **tables), output_dir
        )
        return collect_sorted_rows(
            Store(spark, output_dir).read(SALES_FACT).select("order_id", "quantity")
        )

    monkeypatch.setattr(end_to_end, "incremental_load", spy_incremental_load)
    monkeypatch.setattr(end_to_end, "_report", lambda txn: None)
    night(
        "first",
        stg_orders=[line(1), line(2, order_id="O-1", quantity=2), line(3), line(4)],
    )
    second_batch = (
        message(1, 2, order_id="O-3", quantity="2"),
        message(2, 4),
        message(3, 5),
    )
    expected = [("O-1", 1), ("O-3", 1), ("O-3", 2), ("O-4", 1), ("O-5", 1)]
    assert night("second", *second_batch) == expected

    with Store(spark, output_dir).transaction() as txn:
        txn.replace(SALES_FACT, txn.read(SALES_FACT).filter("order_id != 'O-4'"))
    assert night("third") == expected
    assert row_ids_per_run == [[1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 3, 4, 5]]


def test_detects_duplicate_primary_keys_in_every_keyed_table(spark, tmp_path):
    star.warehouse_full_load(
        spark,
        write_tables(tmp_path, stg_orders=[line(1)], stg_people=[("Kim", None)]),
        tmp_path,
    )
    keyed_tables = [table for table in WAREHOUSE_TABLES if table.primary_key]
    with Store(spark, tmp_path).transaction() as txn:
        for table in keyed_tables:
            txn.append(table, txn.read(table).limit(1))
    results_df = integrity.check_warehouse_keys(spark, tmp_path, tmp_path / "out")
    violations = collect_sorted_rows(
        results_df.select(
            "table_name", "repeated_keys", "surplus_rows", "incomplete_rows", "passed"
        )
    )
    assert violations == sorted(
        (table.name, 1, 1, 2 * (table.name == "stg_people"), False)
        for table in keyed_tables
    )
    assert ("stg_people", "Kim", 2) in collect_sorted_rows(
        Store(spark, tmp_path / "out").read("faulty_keys")
    )


def test_full_load_standardizes_cities_when_enabled(spark, tmp_path):
    lines = [
        line(1),
        line(2),
        line(3, city=" SPRINGFIELD"),
        line(4, city=" SPRINGFIELD", state="West"),
    ]
    loaded_df = star.warehouse_full_load(
        spark, write_tables(tmp_path, stg_orders=lines), standardize_cities=True
    )
    assert [
        row[1] for row in collect_sorted_rows(loaded_df.select("sales_id", "city"))
    ] == ["Springfield"] * 3 + [" SPRINGFIELD"]
