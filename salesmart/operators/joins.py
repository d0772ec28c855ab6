"""Skew-aware many-to-one joins.

Adaptive query execution (AQE) also splits skewed partitions, but it detects them by compressed size, and the rows of a
hot key can compress so well that it misses a key holding a third of a table. Hot keys are therefore detected and salted
here, with AQE's skew handling as a fallback.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot if it has more than this many rows, and more than one salt bucket's share of all rows.
HOT_ROWS = 2000
# Fraction of rows sampled to detect hot keys.
SAMPLED_SHARE = 0.01

_SALTS_PER_PARTITION = 4
# Splits are hash-partitioned across tasks, so several small ones balance better than one large one.
_PARTS_PER_SALT = 4


def is_small(rows: DataFrame) -> bool:
    """Whether Spark would broadcast the rows: their estimated size is within ``autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of notional equal-sized salt buckets per table. Fewer keys than this can exceed one bucket."""
    return _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _code(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in key)})"


def find_hot_keys(rows: DataFrame, *keys: Sequence[str]) -> list[dict[int, int]]:
    """For each set of key columns, map the ``xxhash64`` of each hot key to its number of splits.

    All hot keys are detected in one pass over a sample. They affect only how rows are distributed, never the result.
    """
    sample = rows.select(*dict.fromkeys(name for key in keys for name in key)).sample(
        SAMPLED_SHARE, seed=0
    )
    # The last array element is a constant, so its count is the sample size.
    key_hashes = sample.selectExpr(
        f"posexplode(array({', '.join(map(_code, keys))}, 0L)) AS (key, code)"
    )
    counts = (
        key_hashes.groupBy("key", "code")
        .count()
        .filter(F.col("count") > HOT_ROWS * SAMPLED_SHARE)
    )
    num_salts = get_salt_count(rows.sparkSession)
    top_counts = counts.orderBy(F.desc("count"), F.desc("key"), "code").take(
        num_salts * len(keys) + 1
    )
    hot_keys = [{} for _ in keys]
    for key, key_hash, count in top_counts[1:]:
        if (num_buckets := math.ceil(count * num_salts / top_counts[0]["count"])) > 1:
            hot_keys[key][key_hash] = num_buckets * _PARTS_PER_SALT
    return hot_keys


def _parts(key: Sequence[str], hot_keys: Mapping[int, int]) -> str:
    """Build a SQL expression for a key's number of splits."""
    map_entries = ", ".join(
        f"{key_hash}L, {num_splits}" for key_hash, num_splits in hot_keys.items()
    )
    return f"if({_code(key)} IN ({', '.join(map(str, hot_keys))}), map({map_entries})[{_code(key)}], 1)"


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookups(
    rows: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame],
    how: str,
    spread_by: str | None,
    nulls_match: bool = False,
    exploded: bool = False,
) -> DataFrame:
    """Join ``rows`` in sequence to lookup tables with unique keys; ``tables`` maps each join key to its table.

    Each join's strategy is chosen by estimated size:

    - A small lookup table is left for Spark to broadcast.
    - If only ``rows`` is small, the lookup table is first filtered with a semi join, so it is scanned but not shuffled.
    - Otherwise hot keys are salted by ``spread_by``, a column that distinguishes their rows, and the lookup row is
      replicated for every salt value. The salt is deterministic, so task retries are safe.
      Pass None for ``spread_by`` if ``rows`` also has one row per key.

    Set ``exploded`` if ``rows`` comes from an explode, because Spark still estimates it at its pre-explode size. This
    prevents it from being treated as small and collected to the driver for a broadcast.
    """
    join = _null_safe_join if nulls_match else DataFrame.join
    lookups = {
        (key,) if isinstance(key, str) else key: table for key, table in tables.items()
    }
    large_table_keys = [key for key, table in lookups.items() if not is_small(table)]
    is_left_small = bool(large_table_keys) and not exploded and is_small(rows)
    hot_keys = (
        dict(zip(large_table_keys, find_hot_keys(rows, *large_table_keys)))
        if large_table_keys and spread_by and not is_left_small
        else {}
    )
    joined = rows
    for key, table in lookups.items():
        on = list(key)
        if exploded:
            table = table.hint("merge" if key in large_table_keys else "broadcast")
        if key in large_table_keys and is_left_small:
            joined = join(
                joined,
                join(table, rows.select(on).distinct(), on, "left_semi"),
                on,
                how,
            )
        elif hot_keys.get(key):
            num_splits_expr = _parts(key, hot_keys[key])
            salted = joined.selectExpr(
                "*", f"pmod(hash(`{spread_by}`), {num_splits_expr}) AS _salt"
            )
            type_aligned = table.withColumns(
                {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
            )
            replicated = type_aligned.selectExpr(
                "*", f"explode(sequence(0, {num_splits_expr} - 1)) AS _salt"
            )
            joined = join(salted, replicated, [*on, "_salt"], how).drop("_salt")
        else:
            joined = join(joined, table, on, how)
    return joined


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str,
    spread_by: str | None,
    nulls_match: bool = False,
    exploded: bool = False,
) -> DataFrame:
    """Join ``rows`` to a single lookup table. See :func:`join_lookups`."""
    return join_lookups(
        rows,
        {on if isinstance(on, str) else tuple(on): table},
        how,
        spread_by,
        nulls_match,
        exploded,
    )
