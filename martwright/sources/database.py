"""Register warehouse tables in Spark's session catalog so that SQL can list, describe and query them."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from martwright.operators.checks import DataError
from martwright.operators.reshape import create_small_dataframe, union_all
from martwright.runtime import run_in_parallel
from martwright.sources.files import (
    exists,
    has_file_with_suffix,
    read_document,
    write_json,
)
from martwright.sources.warehouse import Warehouse

RelationKind = Literal["table", "view"]

# Parquet readers ignore files whose names start with an underscore.
_VIEW_METADATA_FILE = "_view.json"


def write_relation(
    warehouse: Warehouse, name: str, df: DataFrame, kind: RelationKind
) -> DataFrame:
    """Write ``df`` to the warehouse for later registration as a table or view, and return it read back from storage."""

    def write_files(directory: str) -> None:
        df.write.parquet(directory)
        if kind == "view":
            write_json(
                warehouse.spark, f"{directory}/{_VIEW_METADATA_FILE}", {"query": None}
            )

    return warehouse.spark.read.schema(df.schema).parquet(
        warehouse.publish(name, write_files)
    )


class Database:
    """A catalog database that exposes the current version of each warehouse table.

    The catalog points only at committed versions and switches between them atomically, so readers never see a
    partially written table. No metastore is required: the warehouse stores everything a later session needs to
    register the tables again with ``attach``. Tables are external, so dropping them deletes no files.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = _normalize_name(name)
        location = _quote_literal(warehouse.path("_catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {location}"
        )

    def publish(
        self, name: str, source: DataFrame | str, kind: RelationKind = "table"
    ) -> DataFrame:
        """Create or replace ``name`` from a DataFrame or a SQL query on this database, and return the result.

        A table is a snapshot of the rows. A view defined by a query reflects changes to its source tables, while a
        view defined by a DataFrame reads the rows stored when it was published.
        """
        if kind not in ("table", "view"):
            raise ValueError(
                f"a result is published as a table or a view, not as {kind!r}"
            )
        name = self._replaceable(name)
        is_query = isinstance(source, str)
        # A query that cannot be resolved fails here, before anything is committed.
        df = self.sql(source) if is_query else source
        if is_query and kind == "view":
            view_metadata = {"query": source}
            self.warehouse.publish(
                name,
                lambda directory: write_json(
                    self.spark, f"{directory}/{_VIEW_METADATA_FILE}", view_metadata
                ),
            )
        else:
            write_relation(self.warehouse, name, df, kind)
        self.attach([name])
        return self.table(name)

    def publish_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish several independent DataFrames in one release. If any write fails, no table changes."""
        names = list(map(self._replaceable, tables))
        self.warehouse.write_all(**dict(zip(names, tables.values(), strict=True)))
        self.attach(names)
        return list(map(self.table, names))

    def attach(self, names: Iterable[str] | None = None) -> None:
        """Register the current versions of ``names``, defaulting to all tables and views in the warehouse.

        Parquet-backed relations are registered first, followed by query-defined views in dependency order.
        """
        locations = {
            name: self.warehouse.location(name)
            for name in (self.warehouse.names() if names is None else names)
        }
        view_metadata = {
            name: self._view(directory) for name, directory in locations.items()
        }
        queries = {
            name: metadata["query"]
            for name, metadata in view_metadata.items()
            if metadata and metadata["query"]
        }
        materialized_names = (
            name
            for name in locations
            if name not in queries and self._holds_rows(locations[name])
        )
        run_in_parallel(
            self.spark,
            (
                partial(self._register, name, locations[name], view_metadata[name])
                for name in materialized_names
            ),
        )
        pending_views = {
            name: set(re.findall(r"\w+", query.lower())) - {name}
            for name, query in queries.items()
        }
        while pending_views:
            name = min(
                pending_views,
                key=lambda view_name: len(
                    pending_views[view_name] & pending_views.keys()
                ),
            )
            del pending_views[name]
            with self._as_current():
                self._register(name, locations[name], view_metadata[name])

    def table(self, name: str) -> DataFrame:
        """Return a table or view by name."""
        return self.spark.table(self._qualified(name))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database."""
        with self._as_current():
            return self.spark.sql(query)

    def listing(self) -> dict[str, RelationKind]:
        """Map each table and view name in this database to its kind."""
        tables = (
            table
            for table in self.spark.catalog.listTables(self.name)
            if not table.isTemporary
        )
        return {
            table.name: "view" if table.tableType == "VIEW" else "table"
            for table in tables
        }

    def describe(self) -> DataFrame:
        """Return a row per relation and column with kind, position, type, ``row_count`` and non-null ``value_count``."""
        descriptions = [
            self._describe(name, kind) for name, kind in self.listing().items()
        ]
        schema = """table_name string, column_name string, table_kind string, column_position int, data_type string,
            row_count bigint, value_count bigint"""
        return union_all(
            descriptions or [create_small_dataframe(self.spark, [], schema)]
        )

    def _describe(self, name: str, kind: RelationKind) -> DataFrame:
        columns = self.spark.catalog.listColumns(self._qualified(name))
        column_structs = ", ".join(
            f"""named_struct('table_name', '{name}', 'column_name', {_quote_literal(column.name)}, 'table_kind', '{kind}',
                'column_position', {position}, 'data_type', {_quote_literal(column.dataType)}, 'row_count', count(*),
                'value_count', count({_quote_identifier(column.name)}))"""
            for position, column in enumerate(columns, 1)
        )
        return (
            self.table(name)
            .selectExpr(f"array({column_structs}) AS columns")
            .selectExpr("inline(columns)")
        )

    def _register(self, name: str, directory: str, view_metadata: dict | None) -> None:
        qualified_name = self._qualified(name)
        existing_kind = self._kind(name)
        if view_metadata is not None:
            if existing_kind == "table":
                self.spark.sql(f"DROP TABLE {qualified_name}")
            query = (
                view_metadata["query"]
                or f"SELECT * FROM parquet.{_quote_identifier(directory)}"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
        elif (
            existing_kind == "table"
            and self.table(name).dtypes == self.spark.read.parquet(directory).dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(directory)}"
            )
        else:
            if existing_kind:
                self.spark.sql(f"DROP {existing_kind} {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} USING parquet LOCATION {_quote_literal(directory)}"
            )

    def _replaceable(self, name: str) -> str:
        self._kind(name)
        return _normalize_name(name)

    def _holds_rows(self, directory: str) -> bool:
        """Check for top-level Parquet files, which distinguish tables from the warehouse's models and exports."""
        return has_file_with_suffix(self.spark, directory, ".parquet")

    def _kind(self, name: str) -> RelationKind | None:
        """Return the relation's kind, if any. Raises for a managed table, since dropping it deletes files we don't own."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            return None
        table_type = self.spark.catalog.getTable(self._qualified(name)).tableType
        if table_type == "MANAGED":
            raise DataError(
                f"{self.name}.{name} is a managed table, which is never replaced"
            )
        return "view" if table_type == "VIEW" else "table"

    def _view(self, directory: str) -> dict | None:
        return (
            read_document(self.spark, f"{directory}/{_VIEW_METADATA_FILE}")
            if exists(self.spark, f"{directory}/{_VIEW_METADATA_FILE}")
            else None
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.name}`.`{_normalize_name(name)}`"

    @contextmanager
    def _as_current(self) -> Iterator[None]:
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)


def _normalize_name(name: str) -> str:
    """Validate an identifier and lowercase it to match the catalog."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name.lower()


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
