"""Upserts into keyed tables, at a cost that scales with the batch size rather than the table size.

Tables are range-partitioned by id, with one folder per range. A batch reads and overwrites only the partitions that
contain its ids. Ids increase over time, so these are usually the most recent few.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import Partitioning
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Partitions, Transaction

# Initial ids per partition. A table that would exceed MAX_BLOCKS is rewritten once with ranges _WIDENING times wider.
FIRST_BLOCK_IDS = 4096
MAX_BLOCKS = 4096
_WIDENING = 8


def get_affected_partitions(
    rows: DataFrame, key: str, table: str, txn: Transaction
) -> Partitions:
    """Return the table's id-range partitions that the rows fall into."""
    matches = (
        re.search(r"block_of_(\d+)=(-?\d+)$", folder) for folder in txn.folders(table)
    )
    existing_partitions = [(int(match[1]), int(match[2])) for match in matches if match]
    range_width = max(
        (width for width, _ in existing_partitions), default=FIRST_BLOCK_IDS
    )
    while True:
        partitioning = Partitioning(
            f"block_of_{range_width}", f"{key} DIV {range_width}"
        )
        affected_values = frozenset(
            value
            for (value,) in rows.selectExpr(partitioning.sql)
            .distinct()
            .take(MAX_BLOCKS + 1)
        )
        if (
            len(
                affected_values
                | {value * width // range_width for width, value in existing_partitions}
            )
            <= MAX_BLOCKS
        ):
            return Partitions(partitioning, affected_values)
        range_width *= _WIDENING


@dataclass(frozen=True)
class ChangeSet:
    """A micro-batch's changes to a keyed table: the row versions it ``added`` and the ones they ``replaced``."""

    added: DataFrame
    replaced: DataFrame

    def signed(self) -> DataFrame:
        """Union the added and replaced rows, with a ``sign`` column of 1 and -1 respectively."""
        return self.added.withColumn("sign", F.lit(1)).unionByName(
            self.replaced.withColumn("sign", F.lit(-1))
        )


UpdateCallback = Callable[[ChangeSet, Transaction], None]


def upsert(
    rows: DataFrame,
    key: str,
    table: str,
    txn: Transaction,
    order_by: Sequence[str] = (),
    update: UpdateCallback | None = None,
) -> None:
    """Upsert rows that are new, or newer by ``order_by`` than the stored version. ``rows`` must be unique on ``key``.

    ``update`` propagates the change set to downstream tables, concurrently with the write to this table.
    """
    rows = materialize(rows)
    partitions = get_affected_partitions(rows, key, table, txn)
    change_set = ChangeSet(rows, rows.limit(0))
    merged_df = rows
    if partitions.values and txn.has(table):
        existing_df = txn.read(table, partitions)
        matched_df = materialize(existing_df.join(rows.select(key), key, "left_semi"))
        version = F.struct(key, *order_by)
        joined_df = rows.join(
            matched_df.select(key, version.alias("_stored")), key, "left"
        )
        added_df = materialize(
            joined_df.filter(F.isnull("_stored") | (version > F.col("_stored"))).select(
                rows.columns
            )
        )
        change_set = ChangeSet(
            added_df, matched_df.join(added_df.select(key), key, "left_semi")
        )
        merged_df = added_df.unionByName(
            existing_df.join(added_df.select(key), key, "left_anti")
        )
    callbacks = [partial(update, change_set, txn)] if update else []
    run_concurrently(
        txn.spark, partial(txn.replace_within, table, partitions, merged_df), *callbacks
    )
