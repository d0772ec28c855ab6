"""Read a table's Parquet files as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import Table
from salesmart.storage import files


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet``, either a single file or a directory, using the table's schema."""
    if not files.exists(spark, f"{data_dir}/{table}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{table}.parquet")
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless the path is a glob, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
