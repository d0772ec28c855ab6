"""Tests for catalog tables and views, CSV exports and clustered layouts."""

import csv
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from salesmart.model import GEO_DIM, ORDER_FEED, SALES_FACT, STG_PEOPLE
from salesmart.plans import publishing as jobs
from salesmart.plans.star import warehouse_incremental_load
from salesmart.plans.streams import stream_load_star
from salesmart.storage.csv_export import read_csv, write_csv
from salesmart.storage.layout import write_clustered
from salesmart.storage.store import Store
from salesmart.warehouse.publishing import VIEWS
from tests.compare import (
    JOBS,
    assert_matches_sql,
    get_expected_sql,
    collect_sorted_rows,
)
from tests.rows import (
    make_fact,
    make_dataframe,
    line,
    message,
    write_file,
    write_tables,
)

REPORT_VIEWS = [
    "customers_summary",
    "customers_summary_with_segment",
    "v_sales_by_category",
    "v_sales_by_geography",
]


def test_reset_drops_only_staging_and_warehouse_schemas_and_keeps_files(
    spark, small_sample, tmp_path
):
    def publish(**options):
        return jobs.publish_warehouse(
            spark, small_sample, tmp_path / "out", stg="my_stg", dw="my_dw", **options
        )

    initial_rows = collect_sorted_rows(publish())
    spark.sql("CREATE SCHEMA my_neighbour")
    for table in "my_dw.stale", "my_neighbour.kept":
        spark.range(1).write.saveAsTable(table, path=str(tmp_path / table))
    assert collect_sorted_rows(publish(reset=True)) == initial_rows
    assert not spark.catalog.tableExists("my_dw.stale") and list(
        (tmp_path / "my_dw.stale").glob("part-*")
    )
    assert spark.table("my_neighbour.kept").count() == 1
    assert collect_sorted_rows(spark.table("my_dw.sales_fact")) == collect_sorted_rows(
        Store(spark, small_sample).read(SALES_FACT)
    )

    spark.range(1).write.saveAsTable("my_dw.precious")
    with pytest.raises(ValueError, match="precious"):
        publish(reset=True)
    assert spark.table("my_dw.precious").count() == 1 and spark.catalog.tableExists(
        "my_stg.orders"
    )


def write_single_sale_tables(folder):
    product = (1, "P-1", "Chair", "Furniture", "Chairs", "Household")
    return write_tables(
        folder, sales_fact=[make_fact(1)], product_dim=[product], stg_orders=[line(1)]
    )


def test_views_have_descriptions_and_reflect_new_facts(spark, tmp_path):
    jobs.publish_views(spark, write_single_sale_tables(tmp_path), dw="live_dw")
    assert all(spark.catalog.getTable(f"live_dw.{name}").description for name in VIEWS)
    assert collect_sorted_rows(spark.table("live_dw.v_sales_by_category")) == [
        ("Furniture", 1, 100, 20, 20)
    ]
    make_dataframe(spark, SALES_FACT, [make_fact(2)]).write.insertInto(
        "live_dw.sales_fact"
    )
    assert collect_sorted_rows(spark.table("live_dw.v_sales_by_category")) == [
        ("Furniture", 2, 200, 40, 20)
    ]


@pytest.mark.parametrize(
    ("published_in", "loaded_into"),
    [("in", "in"), (None, "in"), ("out", "in"), ("out", "out")],
)
def test_views_reflect_incremental_load_without_republishing(
    spark, tmp_path, published_in, loaded_into
):
    folder = write_single_sale_tables(tmp_path / "in")
    output = published_in and tmp_path / published_in
    jobs.publish_views(spark, folder, output, dw="loaded_dw")
    warehouse_incremental_load(spark.newSession(), folder, tmp_path / loaded_into)
    assert collect_sorted_rows(
        spark.newSession().table("loaded_dw.v_sales_by_category")
    ) == [("Furniture", 2, 200, 40, 20)]
    republished_df = jobs.publish_views(spark, folder, output, dw="loaded_dw")
    assert (
        republished_df.filter("view_name = 'v_sales_by_category'").first().total_sales
        == 200
    )


def test_republished_views_ignore_loads_into_previous_store(spark, tmp_path):
    old_folder = write_single_sale_tables(tmp_path / "first")
    new_folder = write_single_sale_tables(tmp_path / "second")
    for folder in old_folder, new_folder:
        jobs.publish_views(spark, folder, dw="moved_dw")
    warehouse_incremental_load(spark, old_folder, old_folder)
    assert spark.table("moved_dw.sales_fact").count() == 1


def test_views_reflect_streaming_inserts_and_updates(spark, tmp_path):
    folder = write_tables(tmp_path, order_feed=[message(1, 1)])
    output = tmp_path / "star"
    stream_load_star(spark, folder, output)
    jobs.publish_views(spark, output, dw="streamed_dw").collect()
    write_file(
        tmp_path / "order_feed.parquet/later.parquet",
        ORDER_FEED,
        [message(2, 2), message(3, 1, sales="7")],
    )
    stream_load_star(spark, folder, output)
    assert collect_sorted_rows(spark.table("streamed_dw.v_sales_by_category")) == [
        ("Furniture", 2, 107, 40, 20)
    ]


def test_report_views_reflect_incremental_load(spark, as_if_large, tmp_path):
    folder = write_tables(tmp_path, stg_orders=[line(1)])
    for view in REPORT_VIEWS:
        JOBS[view.removeprefix("v_")](spark, folder, tmp_path / "out", dw="reported_dw")
    warehouse_incremental_load(spark, folder, folder)
    assert [
        spark.table(f"reported_dw.{view}").first().total_sales for view in REPORT_VIEWS
    ] == [100] * 4


def test_ad_hoc_queries_reflect_new_rows_and_are_read_only(spark, tmp_path):
    folder = write_single_sale_tables(tmp_path)
    query = "SELECT max(total_sales), (SELECT count(*) FROM stg_orders) FROM {}"
    assert collect_sorted_rows(
        jobs.query_warehouse(spark, folder, query.format("V_Sales_By_Category"))
    ) == [(100, 1)]
    warehouse_incremental_load(spark, folder, folder)
    assert collect_sorted_rows(
        jobs.query_warehouse(spark, folder, query.format("v_sales_by_category"))
    ) == [(200, 1)]
    with pytest.raises(ValueError, match="SELECT"):
        jobs.query_warehouse(
            spark, folder, "INSERT INTO stg_people VALUES ('Kim', 'Hills')"
        )
    assert Store(spark, folder).read(STG_PEOPLE).isEmpty()


@pytest.mark.parametrize("view", REPORT_VIEWS)
def test_report_replaces_catalog_view_visible_to_other_sessions(
    spark, empty, awkward, tmp_path, view
):
    job_name = view.removeprefix("v_")
    JOBS[job_name](spark, empty, tmp_path / "first", dw="report_dw")
    JOBS[job_name](spark, awkward, tmp_path / "second", dw="report_dw")
    assert spark.catalog.getTable(f"report_dw.{view}").description
    assert_matches_sql(
        spark.newSession().table(f"report_dw.{view}"),
        get_expected_sql(job_name),
        awkward,
    )


def test_csv_export_preserves_order_and_text_across_files(spark, as_if_large, tmp_path):
    texts = ["a,b", '"', ' " ', " pad ", "a\rb", "a\r\nb", "\n", "back\\", '\\"', "#"]
    texts += ["\\N", "null", "\U0001f600", "\0"]
    rows = [
        (f"{number:03}", text) for number, text in enumerate([*texts, "", None] * 5)
    ]
    report_df = spark.createDataFrame(rows[::-1], "number string, text string").orderBy(
        "number"
    )
    write_csv(report_df, str(tmp_path / "export"), rows_per_file=7)

    records_per_file = [
        list(csv.reader(path.open(newline="")))
        for path in sorted((tmp_path / "export").glob("*.csv"))
    ]
    assert len(records_per_file) > 10 and all(
        records[0] == ["number", "text"] for records in records_per_file
    )
    assert [
        tuple(record) for records in records_per_file for record in records[1:]
    ] == [(n, text or "") for n, text in rows]
    round_trip_rows = collect_sorted_rows(
        read_csv(spark, str(tmp_path / "export"), report_df.columns)
    )
    assert round_trip_rows == [
        (position, number, text or None)
        for position, (number, text) in enumerate(rows, 1)
    ]


def test_csv_export_replaces_previous_export(spark, small_sample, awkward, tmp_path):
    jobs.export_csv(spark, small_sample, tmp_path)
    latest_export_df = jobs.export_csv(spark, awkward, tmp_path, single_file=True)
    (path,) = (tmp_path / "customers_summary_csv").rglob("*.csv")
    assert len(list(csv.DictReader(path.open(newline="")))) == latest_export_df.count()
    assert (
        path.parent.name == "customers_summary_csv"
        and len(Store(spark, tmp_path).superseded_folders()) == 1
    )


def test_single_file_export_rejects_large_report(spark, small_sample, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_FILE", 10)
    with pytest.raises(ValueError, match="single file"):
        jobs.export_csv(spark, small_sample, single_file=True)


def get_file_value_ranges(folder, column):
    """Return the column's (min, max) per non-empty file, asserting that values are sorted within and across files."""
    values_per_file = [
        pq.read_table(path)[column].to_pylist()
        for path in Path(folder.removeprefix("file:")).glob("*.parquet")
    ]
    assert all(values == sorted(values) for values in values_per_file)
    ranges = sorted((values[0], values[-1]) for values in values_per_file if values)
    assert all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))
    return ranges


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_clustered_write_preserves_facts_and_reports_accurate_layout(
    spark, as_if_large, tmp_path, request, data
):
    folder = request.getfixturevalue(data)
    layout_df = jobs.write_clustered(spark, folder, tmp_path)
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store.read(SALES_FACT)) == collect_sorted_rows(
        Store(spark, folder).read(SALES_FACT)
    )
    per_date_sql = """SELECT order_date_id, count(*) AS line_count, sum(sales) AS total_sales, sum(profit) AS total_profit
        FROM sales_fact GROUP BY ALL"""
    assert_matches_sql(layout_df.drop("first_file", "last_file"), per_date_sql, folder)

    ranges = get_file_value_ranges(store.folders(SALES_FACT)[0], "order_date_id")
    for row in layout_df.collect():
        file_numbers = [
            number
            for number, (low, high) in enumerate(ranges, 1)
            if low <= row.order_date_id <= high
        ]
        assert (row.first_file, row.last_file) == (file_numbers[0], file_numbers[-1])


def test_skewed_clustering_key_is_split_across_files(spark, as_if_large, tmp_path):
    df = spark.range(4000).selectExpr("if(id % 10 = 0, id, 2000) AS day", "id")
    write_clustered(df, str(tmp_path / "days"), ["day"])
    assert (
        sum(
            low <= 2000 <= high
            for low, high in get_file_value_ranges(str(tmp_path / "days"), "day")
        )
        > 2
    )


def test_dimensions_use_their_own_clustering_keys(spark, small_sample):
    layout_df = jobs.write_clustered(spark, small_sample, table=GEO_DIM)
    per_city_sql = (
        "SELECT city, state, count(*) AS line_count FROM geo_dim GROUP BY ALL"
    )
    assert_matches_sql(
        layout_df.drop("first_file", "last_file"), per_city_sql, small_sample
    )


def test_bloom_filters_enable_file_skipping_on_unsorted_columns(
    spark, as_if_large, tmp_path
):
    df = spark.range(4000).selectExpr("-id AS day", "id * 7919 % 4000 AS customer")
    write_clustered(df, str(tmp_path / "days"), ["day"], searched_by=["customer"])
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{tmp_path}/days/*.parquet', 'customer', 2001)"
    assert sorted(skipped for (skipped,) in duckdb.sql(probe_sql).fetchall()) == [
        False,
        True,
        True,
        True,
    ]
