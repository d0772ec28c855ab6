"""CSV exports that preserve row order, decimal scale and exact string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from salesmart.sources.landing import add_file_row_numbers

ROWS_PER_FILE = 2_000_000

# RFC 4180 quoting: embedded quotes are doubled, and backslashes are treated literally.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}


def _format_for_csv(field: StructField) -> Column:
    """Format decimals at full scale in plain notation; Spark would otherwise write zero as ``0E-16``."""
    if isinstance(field.dataType, DecimalType):
        return F.translate(
            F.format_number(field.name, field.dataType.scale), ",", ""
        ).alias(field.name)
    return F.col(field.name)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write a DataFrame to a new directory of CSV files, preserving row order across files sorted by name.

    ``single_file`` coalesces the data to one partition, so use it only for small reports.
    """
    formatted_df = df.select([_format_for_csv(field) for field in df.schema])
    if single_file:
        writer = formatted_df.coalesce(1).write.option("maxRecordsPerFile", 0)
    else:
        writer = formatted_df.write.option("maxRecordsPerFile", rows_per_file)
    writer.csv(
        path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export as strings, with a ``position`` column numbering rows across files in file name order."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    df = spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
    return add_file_row_numbers(df).select("position", *columns)
