"""Warehouse of named Parquet tables and views, registered in a Spark catalog database."""

import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillbook.functions.text import sql_literal
from tillbook.sources import storage
from tillbook.sources.storage import VersionedOutput


class TableDescription(NamedTuple):
    """Catalog comments for a table or view and its columns."""

    summary: str
    columns: Mapping[str, str]


class Warehouse:
    """Manages the tables and views of one database, each in its own directory under `location`.

    Data, view definitions and descriptions are all stored in these directories and registered in the catalog on
    initialization, so no persistent metastore is needed. A table is replaced by publishing a new version, so it is
    always readable. The default database name is derived from the location to keep warehouses isolated.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location = storage.to_absolute_path(spark, location)
        self.database = (
            database or f"tillbook_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        self._entered: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_literal(location)}"
        )
        for name in storage.list_subdirs(spark, location):
            self._follow(name)

    @classmethod
    def private(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse at a unique temporary path in the shared directory."""
        return cls(spark, storage.make_temp_path(spark, "warehouse"))

    def has(self, name: str) -> bool:
        return self._generations(name).current() is not None

    def table(self, name: str) -> DataFrame:
        """Return the currently published version of a table or view."""
        return self.spark.table(self._follow(name))

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. The existing data is preserved if the write fails."""
        self._publish(name, self.stage(name, df), schema=df.schema.jsonValue())
        return self.spark.table(self.qualified(name))

    def stage(self, name: str, df: DataFrame) -> str:
        """Write the next version of a table without making it visible to readers, and return its directory."""
        folder = self._generations(name).next_folder()
        storage.write_files(df, folder)
        return folder

    def publish(self, name: str) -> None:
        """Publish the latest version of a table staged by any session. This operation is idempotent."""
        versions = self._generations(name)
        if (folder := versions.newest_written()) not in (None, versions.current()):
            self._publish(
                name, folder, schema=self.spark.read.parquet(folder).schema.jsonValue()
            )

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register external Parquet data as a table. The data is never copied or modified."""
        folder = self._generations(name).next_folder()
        schema_json = StructType.fromDDL(schema).jsonValue()
        self._publish(
            name,
            folder,
            schema=schema_json,
            path=storage.to_absolute_path(self.spark, path),
        )

    def define_view(self, name: str, sql: str) -> None:
        """Persist a view definition. In the Spark SQL, `{{name}}` references a table or view in this warehouse."""
        versions = self._generations(name)
        if (
            not (current_folder := versions.current())
            or versions.note(current_folder).get("sql") != sql
        ):
            self._publish(name, versions.next_folder(), sql=sql)

    def describe(self, name: str, description: TableDescription) -> None:
        """Persist the comments for a table or view. They are preserved when it is replaced."""
        if description != self._description(name):
            versions = self._generations(f"{name}/description")
            versions.publish(versions.next_folder(), description._asdict())
            self._entered.pop(name, None)
            self._follow(name)

    def _generations(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.location}/{name}")

    def _description(self, name: str) -> TableDescription:
        versions = self._generations(f"{name}/description")
        return (
            TableDescription(**versions.note(folder))
            if (folder := versions.current())
            else TableDescription("", {})
        )

    def _publish(self, name: str, folder: str, **metadata) -> None:
        self._generations(name).publish(folder, metadata)
        self._enter(name, folder, metadata)

    def _follow(self, name: str) -> str:
        """Sync the catalog with the published version of `name` and its dependencies, and return its qualified name."""
        versions = self._generations(name)
        if folder := versions.current():
            self._enter(name, folder, versions.note(folder))
        return self.qualified(name)

    def _enter(self, name: str, folder: str, metadata: dict) -> None:
        sql = re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: self._follow(match[1]),
            metadata.get("sql", ""),
        )
        if self._entered.get(name) == folder:
            return
        if sql:
            self._enter_view(self.qualified(name), sql, self._description(name))
        else:
            schema = StructType.fromJson(metadata["schema"]).toNullable()
            self._enter_table(
                self.qualified(name),
                metadata.get("path", folder),
                schema,
                self._description(name),
            )
        self._entered[name] = folder

    def _enter_view(self, view: str, sql: str, description: TableDescription) -> None:
        comment_clause = ""
        if description.summary:
            column_names = self.spark.sql(sql).columns
            column_ddl = ", ".join(
                f"{name} COMMENT {sql_literal(description.columns.get(name, ''))}"
                for name in column_names
            )
            comment_clause = (
                f"({column_ddl}) COMMENT {sql_literal(description.summary)}"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} {comment_clause} AS {sql}")

    def _enter_table(
        self,
        table: str,
        path: str,
        data_schema: StructType,
        description: TableDescription,
    ) -> None:
        """Register a table, altering only its location if possible so it stays available to other metastore clients."""
        comments = {
            name: {"comment": comment} for name, comment in description.columns.items()
        }
        schema = StructType(
            [
                StructField(
                    field.name, field.dataType, metadata=comments.get(field.name)
                )
                for field in data_schema
            ]
        )
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            existing_table = catalog.getTable(table)
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not a table of this warehouse, and dropping it would delete its data"
                )
            if (
                self.spark.table(table).schema == schema
                and (existing_table.description or "") == description.summary
            ):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(path)}")
                catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        catalog.createTable(table, path, "parquet", schema, description.summary)
