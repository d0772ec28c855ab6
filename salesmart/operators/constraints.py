"""Table constraint checks.

Parquet does not enforce constraints, so each one that a database would enforce on write is implemented as a query
that returns its violations. All checks aggregate before they shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fields import is_missing, is_invalid
from salesmart.model import TEXT, Table
from salesmart.operators.joins import join_lookup
from salesmart.operators.relational import compute_metrics, union_all
from salesmart.storage.scratch import materialize


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls and empty strings in each column as ``violations``."""
    missing_counts = {
        name: F.count_if(
            is_missing(name) if df.schema[name].dataType == TEXT else F.isnull(name)
        )
        for name in columns
    }
    return compute_metrics(df, missing_counts, "column_name", "violations")


def check_type_limits(df: DataFrame, table: Table) -> DataFrame:
    """Count the values in each declared column that exceed its ``length`` or do not fit its ``type``.

    The input may be raw strings or already typed.
    """
    string_df = df.selectExpr(
        *(f"try_cast(`{name}` AS string) AS `{name}`" for name in table.columns)
    )
    invalid_counts = {
        field.name: F.count_if(is_invalid(field)) for field in table.fields
    }
    is_text = F.col("column_name").isin(
        [field.name for field in table.fields if field.type == TEXT]
    )
    return compute_metrics(
        string_df, invalid_counts, "column_name", "violations"
    ).select(
        "column_name",
        F.when(is_text, "length").otherwise("type").alias("rule"),
        "violations",
    )


def check_value_rules(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Count the rows that violate each named rule, given as a Column or SQL predicate. A null result passes."""
    violation_counts = {
        name: F.count_if(~(F.expr(rule) if isinstance(rule, str) else rule))
        for name, rule in rules.items()
    }
    return compute_metrics(df, violation_counts, "rule", "violations")


def check_primary_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain a null, with their ``occurrences``."""
    counts = df.groupBy(*key_columns).agg(F.count("*").alias("occurrences"))
    return counts.filter(
        " OR ".join(["occurrences > 1", *(f"`{name}` IS NULL" for name in key_columns)])
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``columns`` with their ``occurrences``, ignoring those that contain a null."""
    return check_primary_key(df.dropna(subset=list(columns)), columns)


def key_usage(
    child: DataFrame, parent_keys: Mapping[str, DataFrame], **totals: Column
) -> DataFrame:
    """Count ``uses`` in the child and ``definitions`` in the parent per foreign key ``column_name`` and ``key``.

    ``parent_keys`` maps each foreign key column to a single-column DataFrame of its valid keys. All foreign keys are
    counted in one scan of the child, with no join. ``totals`` are additional sums over the child's rows.
    """
    group_by = ["column_name", "key"]
    references = child.unpivot(
        [name for name in child.columns if name not in parent_keys],
        list(parent_keys),
        *group_by,
    )
    usage = references.groupBy(*group_by).agg(
        F.count("*").alias("uses"),
        *(total.alias(name) for name, total in totals.items()),
    )
    parent_dfs = [
        parent.toDF("key").select(
            F.lit(name).alias("column_name"),
            "key",
            F.expr("0 AS uses"),
            F.expr("1 AS defined"),
        )
        for name, parent in parent_keys.items()
    ]
    grouped = union_all([usage, *parent_dfs]).groupBy(*group_by)
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("uses", *totals)),
        F.count("defined").alias("definitions"),
    )


def check_foreign_keys(
    child: DataFrame, parent_keys: Mapping[str, DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, ``column_name`` and ``missing_key`` for each child row and orphaned non-null foreign key.

    ``keep`` must start with the child's primary key. The child is joined to the missing keys, which are normally few,
    and never to the parent tables.
    """
    orphaned = key_usage(child, parent_keys).filter(
        "definitions = 0 AND key IS NOT NULL"
    )
    missing_keys = materialize(orphaned.selectExpr("column_name", "key AS missing_key"))
    references = child.unpivot(
        list(keep), list(parent_keys), "column_name", "missing_key"
    )
    return join_lookup(
        references,
        missing_keys,
        ["column_name", "missing_key"],
        "left_semi",
        spread_by=keep[0],
    ).select(references.columns)
