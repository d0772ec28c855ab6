"""Dense, deterministic surrogate keys that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup
from salesmart.operators.numbering import add_row_numbers
from salesmart.operators.relational import create_empty_df
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize


def get_next_key(existing_df: DataFrame, key_column: str) -> int:
    """Return the maximum key plus one, or 1 for an empty table."""
    return (existing_df.agg(F.max(key_column)).first()[0] or 0) + 1


def get_min_surrogate_keys(
    existing_df: DataFrame, natural_key: Sequence[str], key_column: str
) -> DataFrame:
    """Return the minimum surrogate key for each natural key."""
    return existing_df.groupBy(*natural_key).agg(F.min(key_column).alias(key_column))


def assign_member_keys(
    members: DataFrame,
    natural_key: Sequence[str],
    key_column: str,
    existing_df: DataFrame | None,
    min_new_key: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Assign surrogate keys to distinct dimension ``members``, and return the existing and new members separately.

    Existing members get their minimum stored key. New members are numbered in natural key order, starting above all
    existing keys and no lower than ``min_new_key``. The existing table is joined once, and neither result is larger
    than ``members``.
    """
    if existing_df is None:
        new_members = add_row_numbers(
            members, natural_key, key_column, start=min_new_key
        )
        return (
            create_empty_df(new_members.sparkSession, new_members.schema),
            new_members,
        )
    existing_keys = get_min_surrogate_keys(existing_df, natural_key, key_column)
    joined, next_key = run_concurrently(
        members.sparkSession,
        lambda: materialize(
            join_lookup(
                members,
                existing_keys,
                natural_key,
                "left",
                spread_by=None,
                nulls_match=True,
            )
        ),
        lambda: get_next_key(existing_df, key_column),
    )
    new_members = add_row_numbers(
        joined.filter(F.isnull(key_column)).drop(key_column),
        natural_key,
        key_column,
        start=max(next_key, min_new_key),
    )
    return joined.filter(F.isnotnull(key_column)), new_members


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    key_column: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct natural key in ``df`` with its existing or new surrogate key and an ``is_new`` flag."""
    existing_members, new_members = assign_member_keys(
        df.select(*natural_key).distinct(), natural_key, key_column, existing_df
    )
    all_members = existing_members.withColumn("is_new", F.lit(False)).unionByName(
        new_members.withColumn("is_new", F.lit(True))
    )
    return all_members.select(*natural_key, key_column, "is_new")
