"""A Parquet table store with atomic multi-table transactions.

Spark's overwrite mode deletes a table before rewriting it and is not atomic across tables, so an interrupted load
would leave the star schema partially updated. Here every write goes to a new sub-folder, and a small JSON manifest
then lists the sub-folders of each table. Readers see the previous version until that manifest exists. Nothing is deleted.

The folders are plain Parquet: ``spark.read.parquet(*store.folders(table))`` returns a table's current rows. A table
missing from the manifest is read from ``<name>.parquet``, so a plain folder of Parquet files is also a valid store, and
the output of any job can be the input of the next. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import posixpath
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from os import PathLike
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.model import Partitioning, Table
from salesmart.operators.relational import create_empty_df
from salesmart.session import setting
from salesmart.storage import files
from salesmart.storage.catalog import update_table_locations
from salesmart.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

COMPRESSION = "zstd"

_SPLIT_COLUMN = "split_side"
_EXPORTS_FOLDER = "_exports"

# Skip the shuffle if the output file count is at most this multiple of the number of tasks plus partitions.
_MAX_FILES_WITHOUT_SHUFFLE = 4


@dataclass(frozen=True)
class Partitions:
    """A subset of a table's partitions."""

    by: Partitioning
    values: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, partitioning: Partitioning) -> Partitions:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return cls(
            partitioning,
            frozenset(
                value
                for (value,) in df.selectExpr(partitioning.sql).distinct().collect()
            ),
        )

    def overlap(self, folder: str) -> bool:
        """Check whether the folder may hold rows of these partitions. Differently partitioned folders can't be pruned."""
        name, _, value = posixpath.basename(folder).partition("=")
        return bool(self.values) and (name != self.by.name or int(value) in self.values)


class Snapshot:
    """A point-in-time view of a store. Tables are identified by their ``Table`` definition, or by name if undeclared."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def names(self) -> list[str]:
        """Return the sorted names of the tables, exports and models in the manifest."""
        return sorted(self.manifest["tables"])

    def has(self, table: Table | str) -> bool:
        """Check whether the table exists, either in the manifest or as plain Parquet."""
        return str(table) in self.manifest["tables"] or files.exists(
            self.spark, f"{self.root}/{table}.parquet"
        )

    def folders(self, table: Table | str) -> list[str]:
        """Return the current folder paths of a table, export or model."""
        entry = self.manifest["tables"].get(str(table))
        paths = entry["folders"] if entry else [f"./{table}.parquet"]
        return [
            self.root + path[1:] if path.startswith("./") else path for path in paths
        ]

    def read(
        self, table: Table | str, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a table with its declared schema, falling back to the schema it was written with.

        If ``partitions`` is given, folders that do not overlap them are pruned.
        """
        schema = (
            table.schema if isinstance(table, Table) else self._written_schema(table)
        )
        return self._open(
            [
                path
                for path in self.folders(table)
                if not partitions or partitions.overlap(path)
            ],
            schema,
        )

    def read_all(self, *tables: Table | str) -> list[DataFrame]:
        """Read several tables, in the order given."""
        return [self.read(table) for table in tables]

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current state that is isolated from later writes."""
        return Snapshot(self.spark, self.root, copy.deepcopy(self.manifest))

    def note(self, name: str) -> str | None:
        """Return the metadata value that a committed transaction recorded under this name, if any."""
        return self.manifest["notes"].get(name)

    def _open(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _written_schema(self, table: str) -> StructType:
        if table not in self.manifest["tables"]:
            raise LookupError(
                f"No job has written a table named {table} to {self.root}."
            )
        return StructType.fromJson(self.manifest["tables"][table]["schema"])


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Reads see the transaction's own writes.

    A partitioned table is written with one folder per partition. This requires a shuffle, unless the caller passes
    ``arranged`` to indicate that the data is already clustered, with each task holding rows of only a few partitions.
    """

    def new_folder(self, name: Table | str, schema: StructType | None = None) -> str:
        """Register a new path under this name, replacing any existing entry, and return it for the caller to write to."""
        folder = self._unused_path(name)
        self._point(name, [folder], schema)
        return folder

    @contextmanager
    def fixed_folder(self, name: str) -> Iterator[str]:
        """Yield a staging path, then move it to ``<root>/<name>`` for readers that do not use the manifest.

        Any previous contents are archived and listed by :meth:`Store.superseded_folders`.
        """
        staging_path = self._unused_path(_EXPORTS_FOLDER)
        target_path = f"{self.root}/{name}"
        yield staging_path
        if files.exists(self.spark, target_path):
            files.move(self.spark, target_path, self._unused_path(_EXPORTS_FOLDER))
        files.move(self.spark, staging_path, target_path)
        self._point(name, [target_path], None)

    def replace(
        self, table: Table | str, df: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(
            table, df, _get_partitioning(table), beside=[], arranged=arranged
        )

    def append(
        self, table: Table | str, df: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Append ``df`` without rewriting existing files and return the newly written rows."""
        return self._write(
            table,
            df,
            _get_partitioning(table),
            beside=self._existing(table),
            arranged=arranged,
        )

    def accumulate(self, table: str, df: DataFrame) -> None:
        """Append only the rows that are not already in the table."""
        self.append(table, df.subtract(self.read(table)) if self.has(table) else df)

    def replace_within(
        self,
        table: Table | str,
        partitions: Partitions,
        df: DataFrame,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the rows that :meth:`read` returns for ``partitions`` with ``df``, and return the written rows."""
        retained_folders = [
            path for path in self._existing(table) if not partitions.overlap(path)
        ]
        return self._write(
            table, df, partitions.by, beside=retained_folders, arranged=arranged
        )

    def split(
        self,
        df: DataFrame,
        condition: Column,
        valid_table: Table | str,
        rejected_table: str,
        labels: Sequence[str],
        gather: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite ``valid_table`` with rows matching ``condition`` and ``rejected_table`` with the rest, in one pass.

        The ``labels`` columns hold rejection reasons and are excluded from the valid table. With ``gather``,
        ``rejected_table`` also retains rows from previous runs. Returns this run's valid and rejected rows.
        """
        folder = self._unused_path(valid_table)
        partitioning = _get_partitioning(valid_table)
        tagged_df = df.withColumn(
            _SPLIT_COLUMN, F.when(condition, "kept").otherwise("others")
        )
        _write_files(
            tagged_df,
            folder,
            partitioning
            and Partitioning(
                partitioning.name,
                f"if({_SPLIT_COLUMN} = 'kept', {partitioning.sql}, 0)",
            ),
            _SPLIT_COLUMN,
        )
        valid_folders, rejected_folders = (
            self._written(f"{folder}/{_SPLIT_COLUMN}={side}", partitioning)
            for side in ("kept", "others")
        )
        self._point(valid_table, valid_folders, df.drop(*labels).schema)
        rejected_df = self._open(rejected_folders, df.schema)
        if gather and self.has(rejected_table):
            self.accumulate(rejected_table, rejected_df)
        else:
            self._point(rejected_table, rejected_folders, df.schema)
        return self.read(valid_table), rejected_df

    def adopt(self, source: Snapshot, tables: Iterable[Table]) -> None:
        """Shallow-clone any of the tables that are missing here from ``source``, without copying their files."""
        for table in tables:
            if not self.has(table) and source.has(table):
                self._point(table, source.folders(table), table.schema)

    def record(self, name: str, value: str) -> None:
        """Record a metadata value for :meth:`Snapshot.note`, such as which input a step has consumed."""
        self.manifest["notes"][name] = value

    def _existing(self, table: Table | str) -> list[str]:
        return self.folders(table) if self.has(table) else []

    def _unused_path(self, name: Table | str) -> str:
        return f"{self.root}/{name}/v{self.manifest['version']:08d}-{uuid4().hex[:8]}"

    def _point(
        self, name: Table | str, folders: list[str], schema: StructType | None
    ) -> None:
        """Set a manifest entry. Paths under the root are stored as relative, so the store can be moved or copied."""
        paths = [
            f".{path[len(self.root) :]}" if path.startswith(f"{self.root}/") else path
            for path in folders
        ]
        self.manifest["tables"][str(name)] = {
            "folders": paths,
            "schema": schema and schema.jsonValue(),
        }

    def _written(self, folder: str, partitioning: Partitioning | None) -> list[str]:
        """Ensure ``folder`` exists and return its partition sub-folders, or the folder itself if it has none."""
        files.create_folder(self.spark, folder)
        return (
            partitioning
            and files.matching(self.spark, f"{folder}/{partitioning.name}=*")
        ) or [folder]

    def _write(
        self,
        table: Table | str,
        df: DataFrame,
        partitioning: Partitioning | None,
        beside: list[str],
        arranged: bool = False,
    ) -> DataFrame:
        folder = self._unused_path(table)
        _write_files(df, folder, partitioning, arranged=arranged)
        new_folders = self._written(folder, partitioning)
        if partitioning and beside and new_folders == [folder]:
            new_folders = []
        self._point(table, [*beside, *new_folders], df.schema)
        return self._open(new_folders, df.schema)


class Store(Snapshot):
    """The latest version of the store at ``root``. If ``root`` is omitted, a new store is created in scratch space."""

    def __init__(self, spark: SparkSession, root: str | PathLike | None = None):
        root = (
            create_scratch_folder(spark)
            if root is None
            else files.qualify_path(spark, str(root))
        )
        super().__init__(spark, root, {"version": 0, "tables": {}, "notes": {}})
        if version := self._latest_version():
            self.manifest = json.loads(
                files.read_text(spark, self._manifest_path(version))
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes on exit, then update catalog table locations. Commit nothing if the block raises.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        version = self.manifest["version"] + 1
        txn = Transaction(
            self.spark, self.root, {**copy.deepcopy(self.manifest), "version": version}
        )
        yield txn
        files.create_text_file(
            self.spark, self._manifest_path(version), json.dumps(txn.manifest)
        )
        previous, self.manifest = self.frozen(), txn.manifest
        if changed_tables := [
            name
            for name in self.names()
            if self.folders(name) != previous.folders(name)
        ]:
            log.info(
                "Published %s as version %d of %s.",
                ", ".join(changed_tables),
                version,
                self.root,
            )
            update_table_locations(
                self.spark,
                self.root,
                {name: self.folders(name) for name in changed_tables},
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced sub-folders from previous or interrupted runs, which can be deleted once nothing reads them."""
        current_paths = (
            path
            for entry in self.manifest["tables"].values()
            for path in entry["folders"]
        )
        in_use = {tuple(path.split("/")[1:3]) for path in current_paths}
        version_folders = files.matching(
            self.spark, f"{self.root}/*/v????????-????????"
        )
        return [
            path
            for path in version_folders
            if tuple(path.split("/")[-2:]) not in in_use
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, and a stream may create many."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )


def _get_partitioning(table: Table | str) -> Partitioning | None:
    return table.partitioned_by if isinstance(table, Table) else None


def is_clustered(df: DataFrame, partitioning: Partitioning) -> bool:
    """Check whether tasks span few enough table partitions to avoid many small files without a shuffle."""
    task_partitions_df = df.selectExpr(
        "spark_partition_id() AS task", f"{partitioning.sql} AS part"
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions_df.selectExpr(
        "count(*)", "count(DISTINCT task)", "count(DISTINCT part)"
    ).first()
    return num_files <= _MAX_FILES_WITHOUT_SHUFFLE * (num_tasks + num_partitions)


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write to several partition folders at once, avoiding a sort and spill of all its rows."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16")


def _write_files(
    df: DataFrame,
    folder: str,
    partitioning: Partitioning | None,
    *split_columns: str,
    arranged: bool = False,
) -> None:
    """Write Parquet files. Rebalancing limits files per partition while still spreading large partitions across tasks."""
    if partitioning:
        df = df.withColumn(partitioning.name, F.expr(partitioning.sql))
        df = df if arranged else df.hint("rebalance", partitioning.name)
    df.write.partitionBy(
        *split_columns, *([partitioning.name] if partitioning else [])
    ).parquet(folder, compression=COMPRESSION)
