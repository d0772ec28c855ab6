"""Tests for query plan efficiency: scan counts, shuffles and data skew."""

import pytest
from pyspark.sql import functions as F

from salesmart.learning.recommendations import recommend
from salesmart.model import CSV_LINES, SALES_FACT, STG_ORDERS
from salesmart.operators.duplicates import mark_duplicates
from salesmart.operators.joins import find_hot_keys, join_lookup, join_lookups
from salesmart.operators.relational import get_latest_records
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Store
from salesmart.warehouse.integrity import flag_orphan_keys, find_orphan_keys
from salesmart.warehouse.staging import VERSIONED_LINES, merge_lines
from salesmart.warehouse.star import StarSchema
from tests.compare import JOBS, rows_read, settings

# Disable adaptive query execution so that these tests measure only the library's own skew handling.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def skewed_df(spark):
    """Return 300,000 rows, a third of which share the same key."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )


def largest_task_share(df):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_join_key_is_distributed_across_tasks(spark):
    lookup_df = spark.range(300_000).selectExpr("id AS key", "-id AS found")
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(skewed_df(spark).join(lookup_df, "key")) > 0.33
        assert (
            largest_task_share(
                join_lookup(skewed_df(spark), lookup_df, "key", "inner", spread_by="id")
            )
            < 0.06
        )


def test_mark_duplicates_avoids_partition_skew(spark):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(mark_duplicates(skewed_df(spark), "id")) < 0.06


def test_rare_key_is_hot_when_it_fills_multiple_partitions(spark):
    df = spark.range(20_000_000).selectExpr("if(id % 2000 = 0, 7, id % 100000) AS key")
    assert find_hot_keys(df, ["key"]) == [{}]
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        (hot_keys,) = find_hot_keys(df, ["key"])
    assert len(hot_keys) == 1 and min(hot_keys.values()) > 4


def test_finds_hot_keys_for_multiple_joins_in_one_scan(spark):
    df = materialize(skewed_df(spark).selectExpr("*", "id % 2 AS other"))
    lookups = {
        join_key: spark.range(300_000).toDF(join_key) for join_key in ("key", "other")
    }
    with settings(spark, FORCE_SHUFFLE_CONF):
        with rows_read(spark) as read_counts:
            joined_df = join_lookups(df, lookups, "inner", spread_by="id")
        assert sum(read_counts) == 300_000 and largest_task_share(joined_df) < 0.08


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("data_quality_audit", SALES_FACT, 3),
        ("data_quality_audit", STG_ORDERS, 1),
        ("reconcile_reports", SALES_FACT, 1),
        ("stage_orders", CSV_LINES, 1),
        ("warehouse_incremental_load", STG_ORDERS, 3),
    ],
)
def test_large_tables_have_no_redundant_scans(spark, sample, name, table, scans):
    row_count = Store(spark, sample).read(table).count()
    with rows_read(spark) as read_counts:
        JOBS[name](spark, sample).collect()
    assert read_counts.count(row_count) == scans


def test_latest_records_are_selected_before_shuffle(spark, plan):
    assert "row_number(), 1, Partial" in plan(
        get_latest_records(skewed_df(spark), ["key"], ["id"])
    )


def test_dimension_is_broadcast_only_below_threshold(spark, sample, plan):
    assert "BroadcastHashJoin" in plan(JOBS["sales_by_category"](spark, sample))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in plan(JOBS["sales_by_category"](spark, sample))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("negative_profit_count", "LessThan(profit,"),
        ("negative_profit_count", "ReadSchema: struct<profit:decimal(21,16)>"),
        (
            "shipping_report_totals",
            "ReadSchema: struct<ship_id:bigint,sales:decimal(9,4)>",
        ),
        ("sales_by_category", "ReadSchema: struct<prod_id:bigint,category:string>"),
        ("table_row_counts", "ReadSchema: struct<>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_sample, plan, name, expected
):
    assert expected in plan(JOBS[name](spark, small_sample))


def test_orphan_counts_scan_fact_table_once(spark, small_sample, plan):
    assert (
        plan(JOBS["orphan_counts"](spark, small_sample)).count("sales_fact.parquet")
        == 1
    )


def test_flagging_few_orphan_keys_avoids_shuffle(spark, sample, plan):
    star = StarSchema.read(Store(spark, sample))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "hashpartitioning" in plan(star.flatten())
        assert "hashpartitioning" not in plan(
            flag_orphan_keys(star.facts, materialize(find_orphan_keys(star)))
        )


def test_large_merge_scans_staging_table_once(spark, sample, small_sample, plan):
    staged_df, updates_df = (
        Store(spark, folder).read(VERSIONED_LINES) for folder in (sample, small_sample)
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            plan(merge_lines(staged_df, updates_df)).count(
                f"{sample}/stg_orders.parquet"
            )
            == 1
        )


def find_broadcast_subplans(node):
    """Return the BroadcastExchange subtrees of a physical plan as strings."""
    if node.nodeName() == "BroadcastExchange":
        return [node.toString()]
    children = node.children()
    return [
        subplan
        for index in range(children.size())
        for subplan in find_broadcast_subplans(children.apply(index))
    ]


@pytest.mark.parametrize("broadcast_limit", ["16k", "10m"])
def test_per_customer_recommendation_candidates_are_not_broadcast(
    spark, broadcast_limit
):
    purchases_df = materialize(
        spark.range(6000).selectExpr("id % 20 AS cust_id", "string(id) AS product_id")
    )
    recommendations_df = recommend(purchases_df, groups=2)
    with settings(
        spark,
        {**FORCE_SHUFFLE_CONF, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        subplans = find_broadcast_subplans(
            recommendations_df._jdf.queryExecution().executedPlan()
        )
    assert not [
        subplan for subplan in subplans if "explode" in subplan and "cust_id" in subplan
    ]
