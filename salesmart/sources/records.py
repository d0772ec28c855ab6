"""Parse sources into records with lineage columns, a ``broken`` flag and the schema's fields as strings.

Spark's CSV reader silently repairs malformed quoting and skips blank lines, so it cannot account for every line.
Lines are instead parsed with a strict regex, which still runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import CSV_LINES, Table
from salesmart.sources.landing import add_file_row_numbers, read_lines
from salesmart.storage import files
from salesmart.storage.store import Snapshot

LINEAGE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]

# Matches a quoted field (inner quotes doubled) or one with no quotes or commas. Possessive to prevent backtracking.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def _split_csv_fields() -> Column:
    """Split ``line_text`` into fields, returning an empty array if the quoting is malformed.

    Most lines contain no quotes and take a fast path that splits on commas.
    """
    text = F.col("line_text")
    cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return (
        F.when(~text.contains('"'), F.split(text, ","))
        .when(
            text.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"),
            F.transform(cells, _unquote),
        )
        .otherwise(F.array())
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_csv_records(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse CSV lines, skipping headers. Flag records with malformed quoting or the wrong field count as ``broken``."""
    field_exprs = ", ".join(
        f"get(f, {index}) AS `{name}`" for index, name in enumerate(table.columns)
    )
    record_expr = f"struct(size(f) != {len(table.columns)} AS broken, {field_exprs})"
    fields_df = lines_df.filter("line_no != 1").select(
        *LINEAGE_COLUMNS, _split_csv_fields().alias("fields")
    )
    # The single-row generator blocks predicate pushdown, which would otherwise re-parse the line for every field.
    return fields_df.selectExpr(
        *LINEAGE_COLUMNS, f"inline(transform(array(fields), f -> {record_expr}))"
    )


def read_parquet_records(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Read Parquet files as records. Source columns are matched by name and may be strings or typed values."""
    df = add_file_row_numbers(spark.read.parquet(*paths).select(*table.columns))
    return df.selectExpr(
        "position AS line_id",
        "file_name",
        "line_no",
        f"to_json(struct({', '.join(f'`{name}`' for name in table.columns)})) AS line_text",
        "false AS broken",
        *(f"try_cast(`{name}` AS string) AS `{name}`" for name in table.columns),
    )


def find_source_paths(source: Snapshot, table: Table) -> list[str]:
    """Return the input paths for a staging table.

    Uses the ``csv_lines`` landing table if present, otherwise files such as ``orders*.csv`` or ``orders*.parquet``.
    """
    prefix = f"{source.root}/{table.short_name}"
    csv_paths = files.matching(source.spark, prefix + "*.{csv,csv.gz}")
    parquet_paths = files.matching(source.spark, prefix + "*.parquet")
    if source.has(CSV_LINES):
        if csv_paths:
            raise ValueError(
                f"{source.root} holds both {CSV_LINES} and {prefix}*.csv. Stage one source at a time."
            )
        return source.folders(CSV_LINES)
    if not csv_paths and not parquet_paths:
        raise FileNotFoundError(
            f"Found neither a {CSV_LINES} table nor {prefix}*.csv or {prefix}*.parquet."
        )
    if csv_paths and parquet_paths:
        raise ValueError(
            f"{prefix}* holds both CSV and Parquet files. Stage one format at a time."
        )
    return csv_paths or parquet_paths


def read_records(source: Snapshot, table: Table) -> DataFrame:
    """Read a staging table's source records from the paths returned by :func:`find_source_paths`."""
    paths = find_source_paths(source, table)
    if source.has(CSV_LINES):
        return parse_csv_records(
            source.read(CSV_LINES).filter(F.col("source_name") == table.short_name),
            table,
        )
    if paths[0].endswith(".parquet"):
        return read_parquet_records(source.spark, paths, table)
    return parse_csv_records(read_lines(source.spark, paths), table)
