"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

``data_dir`` holds the input tables, either as ``<table>.parquet`` or as the output of an upstream job. Jobs that write
also take an ``output_dir``; without one they do a dry run into scratch space, which lasts until the application ends.
Each job module has a companion ``*_sql`` module with equivalent DuckDB queries for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from salesmart.plans import (
    analytics,
    audit,
    integrity,
    learning,
    publishing,
    reports,
    staging,
    star,
    streams,
)

JOB_MODULES = (
    staging,
    star,
    integrity,
    reports,
    publishing,
    audit,
    analytics,
    streams,
    learning,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all warehouse jobs, keyed by name."""
    return discover_jobs(*JOB_MODULES)
