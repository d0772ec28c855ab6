"""Join a stream of order lines with a stream of return flags, regardless of arrival order.

Spark's stream-stream join buffers both sides in state indefinitely, so a micro-batch only looks up its own keys. No
watermark can evict that state, so use the RocksDB state store for large streams to keep it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.storage.store import Transaction
from salesmart.streaming.tables import upsert

RETURNED_LINES = "returned_lines"

# Salting spreads each order's lines across this many state keys. Do not change it for an existing stream.
_NUM_SALTS = 16
_LINE_COLUMNS = ["row_id", "order_id", "region", "sales", "profit"]


def match_returned_lines(lines_df: DataFrame, return_flags_df: DataFrame) -> DataFrame:
    """Return a stream of the lines whose order has been flagged as returned."""
    returned_orders_df = (
        return_flags_df.filter("returned").select("order_id").dropDuplicates()
    )
    salted_orders_df = returned_orders_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    salted_lines_df = lines_df.select(
        *_LINE_COLUMNS, F.pmod(F.hash("row_id"), F.lit(_NUM_SALTS)).alias("salt")
    )
    return salted_lines_df.join(salted_orders_df, ["order_id", "salt"]).select(
        _LINE_COLUMNS
    )


def update_returned_lines(matches: DataFrame, changes: Transaction) -> None:
    """Upsert a micro-batch of matched lines, deduplicating redeliveries by ``row_id``."""
    upsert(matches.dropDuplicates(["row_id"]), "row_id", RETURNED_LINES, changes)
