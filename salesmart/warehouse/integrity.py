"""Validate the star schema against its declared constraints, and report or quarantine violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_valid_date_id
from salesmart.functions.fields import is_invalid
from salesmart.functions.money import money_totals, zero_if_null
from salesmart.model import DIMENSIONS, FOREIGN_KEYS, SALES_FACT, Table
from salesmart.operators.constraints import (
    check_foreign_keys,
    check_primary_key,
    check_unique,
    key_usage,
)
from salesmart.operators.duplicates import mark_duplicates
from salesmart.operators.relational import compute_metrics, union_all
from salesmart.session import map_concurrently, run_concurrently
from salesmart.storage.scratch import materialize, scratch_scope
from salesmart.storage.store import Transaction
from salesmart.warehouse.staging import get_quarantine_table_name
from salesmart.warehouse.star import StarSchema, read_dimensions, join_dimensions

INVALID_KEYS = "faulty_keys"
DATE_IDS = ["order_date_id", "ship_date_id"]


class IntegrityError(RuntimeError):
    """Raised when a job's output fails validation. The output is not published."""


def find_duplicate_business_keys(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the dimensions' unique constraint violations as ``table_name``, ``key_<n>`` and ``occurrences``."""
    keys = [
        f"key_{i + 1}" for i in range(max(len(table.unique) for table in dimensions))
    ]
    return union_all(
        check_unique(df, table.unique)
        .withColumnsRenamed(dict(zip(table.unique, keys)))
        .withColumn("table_name", F.lit(table.name))
        for table, df in dimensions.items()
        if table.unique
    ).select("table_name", *keys, "occurrences")


def find_foreign_key_violations(star: StarSchema) -> DataFrame:
    """Return one row per fact and key that has no dimension match or is an invalid date ID. Null keys are ignored."""
    id_columns = ["sales_id", "order_id"]
    invalid_date_facts = star.facts.filter(
        ~is_valid_date_id(DATE_IDS[0]) | ~is_valid_date_id(DATE_IDS[1])
    )
    date_violations = invalid_date_facts.unpivot(
        id_columns, DATE_IDS, "column_name", "missing_key"
    ).filter(~is_valid_date_id("missing_key"))
    return check_foreign_keys(
        star.facts, star.dimension_keys(), id_columns
    ).unionByName(date_violations)


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Return each foreign ``key`` missing from its dimension, including null, with its ``column_name`` and ``uses``."""
    return key_usage(star.facts, star.dimension_keys()).filter("definitions = 0")


def flag_orphan_keys(facts: DataFrame, orphan_keys: DataFrame) -> DataFrame:
    """Add a ``lost_<key>`` flag per foreign key, true for non-null keys returned by :func:`find_orphan_keys`.

    Orphan keys are usually few. Materialize them first so that Spark knows their size and can avoid shuffling the facts.
    """
    flags = (
        orphan_keys.filter(F.col("column_name") == key).selectExpr(
            f"key AS {key}", f"true AS lost_{key}"
        )
        for key in FOREIGN_KEYS
    )
    return join_dimensions(facts, *flags, how="left")


def count_column_violations(star: StarSchema) -> DataFrame:
    """Count violations per star schema column and declared ``rule`` (``not_null`` or ``length``)."""

    def count_violations(table: Table) -> DataFrame:
        checks = {
            f"{name}:not_null": F.count_if(F.isnull(name))
            for name in table.required_columns
        }
        checks |= {
            f"{field.name}:length": F.count_if(is_invalid(field))
            for field in table.fields
            if field.max_length
        }
        return compute_metrics(star[table], checks, "check", "violations").withColumn(
            "table_name", F.lit(table.name)
        )

    return union_all(map(count_violations, (*DIMENSIONS, SALES_FACT))).selectExpr(
        "table_name",
        "split_part(check, ':', 1) AS column_name",
        "split_part(check, ':', 2) AS rule",
        "violations",
    )


def check_keys(tables: Mapping[Table, DataFrame], changes: Transaction) -> DataFrame:
    """Summarize primary key and not-null violations per table, with a ``passed`` flag.

    Each null or duplicate key is stored as a string with its table and ``occurrences``. Only key columns are shuffled.
    """

    def find_invalid_keys(table: Table) -> DataFrame:
        invalid_keys = check_primary_key(tables[table], [table.primary_key])
        return invalid_keys.selectExpr(
            f"'{table}' AS table_name",
            f"string({table.primary_key}) AS key",
            "occurrences",
        )

    def count_rows(table: Table) -> DataFrame:
        is_incomplete = " OR ".join(
            f"`{name}` IS NULL" for name in table.required_columns
        )
        labels = f"'{table}' AS table_name", f"'{table.primary_key}' AS key_column"
        return tables[table].selectExpr(
            *labels,
            "count(*) AS row_count",
            f"count_if({is_incomplete}) AS incomplete_rows",
        )

    violations = changes.replace(
        INVALID_KEYS, union_all(map(find_invalid_keys, tables))
    ).selectExpr(
        "table_name",
        "if(key IS NULL, occurrences, 0) AS null_keys",
        "if(key IS NULL, 0, 1) AS repeated_keys",
        "if(key IS NULL, 0, occurrences - 1) AS surplus_rows",
    )
    violation_columns = [*violations.columns[1:], "incomplete_rows"]
    sums = (
        zero_if_null(F.sum(name)).alias(name)
        for name in ("row_count", *violation_columns)
    )
    grouped = union_all([violations, *map(count_rows, tables)]).groupBy("table_name")
    summary = grouped.agg(F.max("key_column").alias("key_column"), *sums)
    return summary.withColumn("passed", F.greatest(*violation_columns) == 0)


def assert_sound(star: StarSchema, lines: DataFrame) -> None:
    """Raise :class:`IntegrityError` if a key constraint is violated or fact totals differ from the source ``lines``."""
    invalid_keys = key_usage(star.facts, star.dimension_keys()).filter(
        "definitions != 1 OR key IS NULL"
    )
    violations = union_all(
        [
            invalid_keys.selectExpr(
                "if(definitions = 0, 'foreign key ', 'primary key ') || column_name AS problem"
            ),
            check_primary_key(star.facts, ["sales_id"]).selectExpr(
                "'primary key sales_id' AS problem"
            ),
            find_duplicate_business_keys(star.dimensions).selectExpr(
                "'unique key of ' || table_name AS problem"
            ),
        ]
    )
    violation_rows, _ = run_concurrently(
        lines.sparkSession,
        violations.distinct().collect,
        lambda: assert_same_totals(lines, star.facts),
    )
    if violation_rows:
        raise IntegrityError(
            f"The star breaks its {', '.join(sorted(row.problem for row in violation_rows))}."
        )


def assert_same_totals(
    before: DataFrame, after: DataFrame, lines_per_row: Column | None = None
) -> None:
    """Raise if the line count, sales or profit totals differ. Pass ``lines_per_row`` if ``after`` is aggregated."""
    after_count = (
        F.count("*") if lines_per_row is None else zero_if_null(F.sum(lines_per_row))
    )
    inputs = (before, F.count("*")), (after, after_count)
    totals = union_all(
        df.agg(line_count.alias("lines"), *money_totals()) for df, line_count in inputs
    ).collect()
    if totals[0] != totals[1]:
        raise IntegrityError(f"Totals changed from {totals[0]} to {totals[1]}.")


@scratch_scope()
def enforce_constraints(star: StarSchema, changes: Transaction) -> DataFrame:
    """Write the rows that a database would accept if they were inserted in key order, and quarantine the rest.

    Returns one record per row rejected in this run; the quarantine tables also retain rows from previous runs. Facts
    that reference a rejected dimension row are rejected too.
    """

    def write_or_quarantine(table: Table, labeled: DataFrame) -> DataFrame:
        labels = ["reason", "column_name"]
        return changes.split(
            labeled,
            F.isnull("reason"),
            table,
            get_quarantine_table_name(table),
            labels,
            gather=True,
        )[1]

    def load_dimension(table: Table) -> DataFrame:
        df, is_duplicate = star[table], F.lit(False)
        if table.unique:
            df = mark_duplicates(df, table.primary_key, table.unique, nulls_equal=False)
            is_duplicate = F.isnotnull("duplicate_of")
        labels = {
            "reason": F.when(is_duplicate, "unique"),
            "column_name": F.lit(None).cast("string"),
        }
        return write_or_quarantine(table, df.withColumns(labels).drop("duplicate_of"))

    rejected = map_concurrently(changes.spark, DIMENSIONS, load_dimension)

    valid_dimensions = read_dimensions(changes)
    facts = flag_orphan_keys(
        star.facts,
        materialize(find_orphan_keys(StarSchema(star.facts, valid_dimensions))),
    )
    first_violation = F.coalesce(
        *(F.when(F.isnull(key), F.lit(["not_null", key])) for key in FOREIGN_KEYS),
        *(
            F.when(F.col(f"lost_{key}"), F.lit(["foreign_key", key]))
            for key in FOREIGN_KEYS
        ),
    )
    labels = first_violation[0].alias("reason"), first_violation[1].alias("column_name")
    rejected[SALES_FACT] = write_or_quarantine(
        SALES_FACT, facts.select(*SALES_FACT.columns, *labels)
    )

    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"{table.primary_key} AS row_key",
            "reason",
            "column_name",
        )
        for table, df in rejected.items()
    )
