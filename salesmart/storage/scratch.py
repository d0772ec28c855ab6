"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from salesmart.storage import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("made_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
        if not scratch_root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
                )
            scratch_root = files.TemporaryFolder(
                spark, f"file:{tempfile.gettempdir()}"
            ).path
        if not checkpoint_dir:
            sc.setCheckpointDir(scratch_root)
    return scratch_root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application or enclosing :func:`scratch_scope` ends."""
    temp_dir = files.TemporaryFolder(spark, _get_scratch_root(spark))
    _scoped_folders.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block or decorated function so they do not accumulate.

    A DataFrame that outlives the scope must not read from them.
    """
    temp_dirs: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Cheaper than :func:`materialize` if it is read back in full."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. Spark uses these when
    planning joins, so it can broadcast a small side without first shuffling the other side.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
