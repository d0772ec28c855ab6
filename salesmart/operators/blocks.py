"""Enrich a DataFrame from several large lookup tables, shuffling it only once, before the lookup columns are added.

Chained joins would shuffle increasingly wide rows once per table. Instead, the input is partitioned into blocks once,
and the lookup rows that each block needs are co-partitioned with it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import is_small, join_lookup, join_lookups
from salesmart.session import setting
from salesmart.storage.scratch import materialize

BLOCK_ROWS = 400_000

# Blocks are hash-partitioned, so extra partitions reduce the chance that several blocks share a task.
_TASKS_PER_BLOCK = 2


def lookup_in_blocks(
    rows: DataFrame, tables: Mapping[str, DataFrame], group_by: str, spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to lookup tables with unique keys; ``tables`` maps each join key to its table.

    Each block holds one value of ``group_by``, so the result can be written partitioned by that column without another
    shuffle. Large groups are salted across blocks by ``spread_by`` to avoid skew. Evaluate the result under
    :func:`allow_subset_copartitioning`.
    """
    group_sizes = materialize(rows.groupBy(group_by).agg(F.count("*").alias("_rows")))
    num_blocks = math.ceil(
        (group_sizes.agg(F.sum("_rows")).first()[0] or 0) / BLOCK_ROWS
    )
    num_partitions = max(
        num_blocks * _TASKS_PER_BLOCK,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    block_id = F.xxhash64(
        group_by, F.pmod(F.xxhash64(spread_by), F.ceil(F.col("_rows") / BLOCK_ROWS))
    )
    salted = (
        join_lookup(rows, group_sizes, group_by, "left", spread_by, nulls_match=True)
        .withColumn("_block", block_id)
        .drop("_rows")
    )

    small_tables = {key: table for key, table in tables.items() if is_small(table)}
    joined = salted.repartition(num_partitions, "_block")
    for key, table in tables.items():
        if key not in small_tables:
            lookup = (
                salted.select("_block", key).distinct().join(table.hint("merge"), key)
            )
            joined = joined.join(
                lookup.repartition(num_partitions, "_block").hint("merge"),
                ["_block", key],
                "left",
            )
    return join_lookups(joined, small_tables, "left", spread_by).drop("_block")


def allow_subset_copartitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark skip the shuffle when both sides of a join are co-partitioned on a subset of the join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")
