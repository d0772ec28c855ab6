"""Compare DataFrames with DuckDB results: column names, types and every row."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb

from salesmart.operators import joins
from salesmart.plans import get_all_jobs

JOBS = get_all_jobs()

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
}


def get_expected_sql(job_name):
    """Return the reference SQL for a job's expected result, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _row_sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def collect_sorted_rows(df):
    """Collect the rows as plain tuples, sorted by their non-float values."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that the schema and rows match the DuckDB result: decimals exactly, doubles to 12 significant digits."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [str(column_type).lower() for column_type in expected.types]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, expected_types)
    ]

    sort_indices = [
        index for index, dtype in enumerate(expected_types) if dtype != "double"
    ]
    actual_rows = list(map(tuple, df.collect()))
    expected_rows = expected.fetchall()
    if not ordered:
        for rows in actual_rows, expected_rows:
            rows.sort(
                key=lambda row: _row_sort_key([row[index] for index in sort_indices])
            )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_scale_plans(spark):
    """Force large-scale query plans on small tables: no broadcasts, multiple partitions, and salted hot keys."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, conf_overrides), patch.multiple(
        joins, HOT_ROWS=3, SAMPLED_SHARE=1.0
    ):
        yield


@contextmanager
def rows_read(spark):
    """Yield a list that is filled on exit with the number of rows each stage in the block read from files."""
    sc, counts = spark.sparkContext, []

    def list_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        return (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )

    spark.range(1).collect()
    baseline_stage_id = list_stages().head().stageId()
    yield counts
    stages_newest_first = list_stages().iterator()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        counts.append(stage.inputRecords())
