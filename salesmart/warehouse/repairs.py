"""Repair a stored star schema: deduplicate tables, merge duplicate dimension members, and reassign orphaned facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import zero_if_null
from salesmart.model import DIMENSIONS, FOREIGN_KEYS, SALES_FACT, Table
from salesmart.operators.duplicates import mark_duplicates
from salesmart.operators.relational import union_all
from salesmart.session import map_concurrently
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Transaction
from salesmart.warehouse.integrity import (
    assert_same_totals,
    flag_orphan_keys,
    find_orphan_keys,
)
from salesmart.warehouse.star import StarSchema, join_dimensions

# Placeholder for every attribute of a dimension's unknown member. Short enough to fit the narrowest column.
UNKNOWN = "Unknown"


def deduplicate_table(df: DataFrame, table: Table, changes: Transaction) -> DataFrame:
    """Write the table without duplicates, keeping the row with the lowest primary key in each group.

    Rows are compared by natural key, or by all non-key columns if the table has none. Returns the removed rows, which
    accumulate in ``<table>_duplicates`` with the surviving key in ``duplicate_of``.
    """
    flagged_df = mark_duplicates(df, table.primary_key, table.natural_key)
    is_survivor = F.isnull("duplicate_of")
    return changes.split(
        flagged_df,
        is_survivor,
        table,
        f"{table}_duplicates",
        ["duplicate_of"],
        gather=True,
    )[1]


def deduplicate_dimensions(star: StarSchema, changes: Transaction) -> DataFrame:
    """Deduplicate each dimension, keeping each member's lowest surrogate key, and remap the facts' foreign keys.

    Returns one row per removed dimension row. Facts are joined to the removed keys only, not to whole dimensions.
    """
    duplicates = map_concurrently(
        changes.spark,
        DIMENSIONS,
        lambda table: deduplicate_table(star[table], table, changes),
    )

    key_mappings = (
        df.selectExpr(key, f"duplicate_of AS kept_{key}")
        for df, key in zip(duplicates.values(), FOREIGN_KEYS)
    )
    remapped_keys = {key: F.coalesce(f"kept_{key}", key) for key in FOREIGN_KEYS}
    facts = join_dimensions(star.facts, *key_mappings, how="left").withColumns(
        remapped_keys
    )
    assert_same_totals(
        star.facts, changes.replace(SALES_FACT, facts.select(SALES_FACT.columns))
    )

    merged_keys = union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"{table.primary_key} AS old_key",
            "duplicate_of AS kept_key",
        )
        for table, df in duplicates.items()
    )
    key_columns = [F.col(table.primary_key).alias(table.name) for table in DIMENSIONS]
    fact_counts = (
        star.facts.unpivot([], key_columns, "table_name", "old_key")
        .groupBy("table_name", "old_key")
        .count()
    )
    return merged_keys.join(fact_counts, ["table_name", "old_key"], "left").select(
        *merged_keys.columns, zero_if_null("count").alias("facts_moved")
    )


def _get_or_create_unknown_member(table: Table, changes: Transaction) -> int:
    """Return the surrogate key of the dimension's unknown member, inserting the member if it does not exist."""
    key = table.primary_key
    is_unknown = F.expr(
        " AND ".join(f"{name} = '{UNKNOWN}'" for name in table.natural_key)
    )
    existing_key, max_key = (
        changes.read(table)
        .agg(F.min(F.when(is_unknown, F.col(key))), zero_if_null(F.max(key)))
        .first()
    )
    if existing_key is not None:
        return existing_key
    member = changes.spark.range(max_key + 1, max_key + 2, numPartitions=1).toDF(key)
    changes.append(
        table, member.withColumns({name: F.lit(UNKNOWN) for name in table.columns[1:]})
    )
    return max_key + 1


def assign_orphans_to_unknown(changes: Transaction) -> DataFrame:
    """Remap null or orphaned foreign keys to their dimension's unknown member, so that reports do not drop those facts.

    Returns one row per dimension and replaced key. Facts are joined to the orphan keys only, not to whole dimensions,
    and are not rewritten if there are none.
    """
    star = StarSchema.read(changes)
    orphan_keys = materialize(find_orphan_keys(star))
    unknown_keys = map_concurrently(
        changes.spark,
        DIMENSIONS,
        lambda table: F.lit(_get_or_create_unknown_member(table, changes)).cast(
            "bigint"
        ),
    )

    remapped_keys = {
        key: F.when(
            F.isnull(key) | F.col(f"lost_{key}"), unknown_keys[table]
        ).otherwise(F.col(key))
        for table, key in zip(DIMENSIONS, FOREIGN_KEYS)
    }
    if not orphan_keys.isEmpty():
        facts = flag_orphan_keys(star.facts, orphan_keys).withColumns(remapped_keys)
        assert_same_totals(
            star.facts, changes.replace(SALES_FACT, facts.select(SALES_FACT.columns))
        )

    key_mappings = union_all(
        orphan_keys.filter(F.col("column_name") == key).withColumns(
            {"table_name": F.lit(table.name), "new": unknown_keys[table]}
        )
        for table, key in zip(DIMENSIONS, FOREIGN_KEYS)
    )
    return key_mappings.selectExpr(
        "table_name", "key AS old_key", "new AS unknown_key", "uses AS facts_moved"
    )
