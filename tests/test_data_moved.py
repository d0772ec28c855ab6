"""Tests that loads minimize shuffled data and that shuffle optimizations do not change results."""

import re
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import functions as F

from salesmart.model import CUSTOMER_DIM, DIMENSIONS, GEO_DIM, ORDER_MONTH, STG_ORDERS
from salesmart.operators import blocks, duplicates
from salesmart.operators.numbering import add_row_numbers_by_id
from salesmart.session import setting
from salesmart.storage.store import Store, is_clustered
from salesmart.warehouse import reports, star
from salesmart.warehouse.cleaning import validate_lines
from salesmart.warehouse.loading import clean_in_scratch
from tests.compare import JOBS, collect_sorted_rows, settings

# At this threshold, shipping is the only dimension in the sample small enough to broadcast.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "3k"}


@contextmanager
def shuffles(spark):
    """Capture the column names of each shuffle planned for an action inside the ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    shuffle_columns = []

    def get_latest_execution_id():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_latest_execution_id()
    yield shuffle_columns
    for execution in filter(
        lambda execution: execution.isDefined(),
        map(status_store.execution, range(start_id, get_latest_execution_id())),
    ):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)",
            execution.get().physicalPlanDescription(),
        )
        shuffle_columns.extend(
            {frozenset(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs}
        )


def find_shuffles_with_columns(shuffle_columns, *columns):
    return [names for names in shuffle_columns if names >= set(columns)]


def test_nightly_run_computes_customer_summary_once_for_export_and_audit(
    spark, small_sample, monkeypatch
):
    calls = []
    original_summary = reports.customers_summary
    monkeypatch.setattr(
        reports,
        "customers_summary",
        lambda *args, **kwargs: calls.append(1) or original_summary(*args, **kwargs),
    )
    JOBS["warehouse_nightly_run"](spark, small_sample)
    assert len(calls) == 1


def test_gather_option_does_not_change_customer_summary(spark, awkward, as_if_large):
    star_schema = star.StarSchema.read(Store(spark, awkward))
    tables = star_schema.facts, star_schema[CUSTOMER_DIM], star_schema[GEO_DIM]
    assert collect_sorted_rows(
        reports.customers_summary(*tables, gather=True)
    ) == collect_sorted_rows(reports.customers_summary(*tables))


def test_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 1000, NULL, id % 18000) AS value"
    )
    flagged_df = duplicates.flag_duplicate_candidates(df, "id").filter("may_repeat")
    duplicate_ids = {*range(2000), *range(19_000, 20_000)}
    assert (
        duplicate_ids <= {row.id for row in flagged_df.collect()}
        and flagged_df.count() < len(duplicate_ids) + 20
    )


@pytest.mark.parametrize("words", [1, 2**19], ids=["full filter", "roomy filter"])
def test_cleaning_matches_full_validation(spark, sample, monkeypatch, words):
    monkeypatch.setattr(duplicates, "_FILTER_WORDS", words)
    lines_df = Store(spark, sample).read(STG_ORDERS)
    (valid_df, rejected_df), reference_df = clean_in_scratch(lines_df), validate_lines(
        lines_df
    )
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        reference_df.filter("reason IS NULL").select(lines_df.columns)
    )
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        reference_df.filter("reason IS NOT NULL")
    )


def test_dense_ids_are_numbered_without_shuffling_full_rows(spark):
    df = (
        spark.range(-300, 300)
        .filter("id % 7 != 0")
        .selectExpr("id", "string(id) AS text")
    )
    with shuffles(spark) as shuffle_columns:
        numbered_rows = collect_sorted_rows(
            add_row_numbers_by_id(df, df.select("id"), "n", start=2**40)
        )
    assert numbered_rows == [
        (n, *row) for n, row in enumerate(collect_sorted_rows(df), 2**40)
    ]
    assert shuffle_columns and not find_shuffles_with_columns(shuffle_columns, "text")


def test_duplicate_dense_ids_get_unique_row_numbers(spark):
    df = spark.range(200).selectExpr("id DIV 2 AS id")
    assert collect_sorted_rows(add_row_numbers_by_id(df, df, "n", start=0)) == [
        (n, n // 2) for n in range(200)
    ]


def test_dimension_hash_collisions_preserve_surrogate_keys(
    spark, awkward, as_if_large, monkeypatch
):
    lines_df = Store(spark, awkward).read(STG_ORDERS)
    dimensions = {table: star.build_dimension(lines_df, table) for table in DIMENSIONS}
    monkeypatch.setattr(
        star, "_member_code", lambda table: F.lit(0).alias(f"_{table}_code")
    )
    assert collect_sorted_rows(
        star.build_facts(lines_df, dimensions, for_load=True)
    ) == collect_sorted_rows(star.build_facts(lines_df, dimensions))


def test_is_clustered_detects_clustering_by_month(spark):
    df = spark.range(2400, numPartitions=24)
    assert is_clustered(
        df.selectExpr("20240101 + id DIV 200 * 100 AS order_date_id"), ORDER_MONTH
    )
    assert not is_clustered(
        df.selectExpr("20240101 + id % 12 * 100 AS order_date_id"), ORDER_MONTH
    )


def test_block_lookup_matches_left_join_and_splits_skewed_group(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    df = spark.range(2000).selectExpr(
        "id", "if(id < 1900, NULL, 1) AS month", "array(1, NULL, id)[int(id % 3)] key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS found")
    joined_df = blocks.lookup_in_blocks(df, {"key": lookup_df}, "month", spread_by="id")
    with blocks.allow_subset_copartitioning(spark):
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left").select(joined_df.columns)
        )
        assert (
            max(
                row[1]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 500
        )


def test_mart_shuffles_facts_once_before_denormalizing(spark, sample):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), shuffles(
        spark
    ) as shuffle_columns:
        JOBS["build_sales_mart"](spark, sample)
    (fact_columns,) = find_shuffles_with_columns(shuffle_columns, "sales_id")
    assert not fact_columns & {"customer_name", "city", "product_name"}


def test_full_load_shuffles_full_rows_only_to_validate_duplicate_candidates(
    spark, sample
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), shuffles(
        spark
    ) as shuffle_columns:
        JOBS["warehouse_full_load"](spark, sample).collect()
    assert (
        len(find_shuffles_with_columns(shuffle_columns, "profit", "product_name")) == 1
    )
    assert not find_shuffles_with_columns(shuffle_columns, "profit", "shipping_mode")


def test_incremental_load_resolves_keys_in_one_shuffle_without_dimension_attributes(
    spark, sample
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), shuffles(
        spark
    ) as shuffle_columns:
        JOBS["warehouse_incremental_load"](spark, sample)
    fact_shuffles = find_shuffles_with_columns(
        shuffle_columns, "profit", "order_date_id"
    )
    # The row-numbering bitmap is also too large to broadcast, so joining it is the only other shuffle of the facts.
    assert (
        len(fact_shuffles) - len(find_shuffles_with_columns(fact_shuffles, "_word"))
        == 1
    )
    assert not any(names & set(star.MEMBER_COLUMNS) for names in fact_shuffles)


def test_overlapping_overrides_restore_session_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    first_override = ExitStack()
    first_override.enter_context(setting(spark, conf_key, "7"))
    with setting(spark, conf_key, "7"):
        first_override.close()
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key) == original_value
