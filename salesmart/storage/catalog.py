"""Register tables and views in the Spark SQL catalog.

Tables are registered as external, so catalog operations in this module never delete data files.

A registered table tracks the store that owns its files. Each store has a registry view in the ``salesmart_followers``
namespace listing the catalog tables whose locations must be updated when the store changes. Because the registry is
in the catalog, publishing does not write to the store, and loads in any session sharing the catalog can find it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import Table

_REGISTRY_SCHEMA = "salesmart_followers"
# Table property listing tracked stores in priority order. Once a store writes the table, later entries are dropped.
_STORES_PROPERTY = "salesmart.stores"

_registry_lock = threading.Lock()


def store_tag(root: str) -> str:
    """Return a short hash of a store's root path for use in catalog identifiers."""
    return hashlib.sha256(root.encode()).hexdigest()[:10]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str | None) -> str:
    return (
        "string(NULL)"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _location(paths: list[str]) -> str:
    """Return a table location as a SQL literal, combining multiple paths into a single glob pattern."""
    if len(paths) == 1:
        return _quote_literal(paths[0])
    parent = posixpath.commonprefix(paths).rpartition("/")[0] + "/"
    return _quote_literal(
        parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"
    )


def _point(
    spark: SparkSession, name: str, paths: list[str], roots: Sequence[str]
) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_STORES_PROPERTY}' = {_quote_literal(json.dumps(roots))})"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_location(paths)}")


def _registry_view_name(root: str) -> str:
    return f"{_REGISTRY_SCHEMA}.store_{store_tag(root)}"


def _get_registered_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Return a store's registered tables as a mapping from catalog name to store table name."""
    view = _registry_view_name(root)
    return dict(spark.table(view).collect()) if spark.catalog.tableExists(view) else {}


def _add_registered_tables(
    spark: SparkSession, root: str, new_tables: Mapping[str, str]
) -> None:
    with _registry_lock:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_REGISTRY_SCHEMA}")
        registry = {**_get_registered_tables(spark, root), **new_tables}
        rows = ", ".join(
            f"({_quote_literal(name)}, {_quote_literal(table)})"
            for name, table in registry.items()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_registry_view_name(root)} COMMENT {_quote_literal(root)} AS VALUES {rows}"
        )


def update_table_locations(
    spark: SparkSession, root: str, new_locations: Mapping[str, list[str]]
) -> None:
    """Apply ``new_locations`` to the catalog tables that still track this store."""
    for name, table in _get_registered_tables(spark, root).items():
        if table in new_locations and spark.catalog.tableExists(name):
            roots = json.loads(
                dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                    _STORES_PROPERTY, "[]"
                )
            )
            if root in roots:
                _point(
                    spark, name, new_locations[table], roots[: roots.index(root) + 1]
                )


@dataclass(frozen=True)
class Layer:
    """The catalog namespace for the staging or warehouse layer."""

    spark: SparkSession
    namespace: str

    def create(self, comment: str, location: str) -> None:
        """Create the namespace if it does not exist."""
        clauses = (
            f"COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.namespace)} {clauses}"
        )

    def qualify(self, table: Table | str) -> str:
        """Return the quoted, namespace-qualified name of a table or view."""
        name = table.short_name if isinstance(table, Table) else table
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"

    def read(self, table: Table | str) -> DataFrame:
        """Read one of this layer's tables or views from the catalog."""
        return self.spark.table(self.qualify(table))

    def contents(self) -> dict[str, str]:
        """Map the qualified name of each table and view to its type: MANAGED, EXTERNAL or VIEW."""
        entries = self.spark.catalog.listTables(_quote_identifier(self.namespace))
        return {
            self.qualify(entry.name): entry.tableType
            for entry in entries
            if not entry.isTemporary
        }

    def register(self, tables: Mapping[Table, tuple[list[str], list[str]]]) -> None:
        """Set each catalog table's location and register it to track the stores at the given roots.

        Missing tables are created with their schema and comments.
        """
        for table, (paths, roots) in tables.items():
            name = self.qualify(table)
            if not self.spark.catalog.tableExists(name):
                self._create_table(table, paths)
            elif self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table.")
            _point(self.spark, name, paths, roots)
        for root in {root for _, roots in tables.values() for root in roots}:
            _add_registered_tables(
                self.spark, root, {self.qualify(table): table.name for table in tables}
            )

    def _create_table(self, table: Table, paths: list[str]) -> None:
        column_defs = ", ".join(
            f"{_quote_identifier(field.name)} {field.type.simpleString()}"
            + (f" COMMENT {_quote_literal(field.comment)}" if field.comment else "")
            for field in table.fields
        )
        clauses = f"COMMENT {_quote_literal(table.comment)} LOCATION {_location(paths)}"
        self.spark.sql(
            f"CREATE TABLE {self.qualify(table)} ({column_defs}) USING parquet {clauses}"
        )

    def replace_view(self, name: str, query: str, comment: str) -> None:
        """Create or replace a view with the given query and comment."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualify(name)} COMMENT {_quote_literal(comment)} AS {query}"
        )

    def describe(self, table: Table) -> DataFrame:
        """Return one row per column, with comments from the catalog and row and null counts from the data."""
        df = self.read(table)
        table_comment = self.spark.catalog.getTable(self.qualify(table)).description
        column_structs = ", ".join(
            f"""struct({_quote_literal(table.layer)} AS layer, {_quote_literal(table.short_name)} AS table_name,
                {_quote_literal(field.name)} AS column_name, {position} AS position,
                count(*) AS row_count, count(*) - count({_quote_identifier(field.name)}) AS null_count,
                {_quote_literal(table_comment)} AS table_comment,
                {_quote_literal(field.metadata.get("comment"))} AS column_comment)"""
            for position, field in enumerate(df.schema, 1)
        )
        return df.selectExpr(f"array({column_structs}) AS columns").select(
            F.inline("columns")
        )


def reset_layers(spark: SparkSession, layers: Iterable[Layer]) -> None:
    """Drop all tables and views in the given layers.

    Raises ``ValueError`` before dropping anything if a table is managed, since dropping it would delete its data.
    """
    table_types = {
        name: table_type
        for layer in layers
        for name, table_type in layer.contents().items()
    }
    if managed := [
        name
        for name, table_type in table_types.items()
        if table_type not in ("EXTERNAL", "VIEW")
    ]:
        raise ValueError(f"A reset would delete the data of {', '.join(managed)}.")
    for name, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def require_read_only_query(spark: SparkSession, statement: str) -> None:
    """Raise ``ValueError`` unless the statement is a read-only query, since ``spark.sql`` runs commands eagerly."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException as error:
        raise ValueError(f"Expected one SELECT statement. {error}") from None
