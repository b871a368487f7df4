"""Versioned Parquet tables with exactly-once batch writes.

Each batch is written to its own `version=N` partition and becomes visible when the write is committed.
Writes are idempotent: rewriting a committed version is a no-op, so a job that failed between two outputs
can safely retry the batch. Committed files are immutable.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.operators.matching import anti_join, semi_join
from tillbook.operators.ranking import first_per_key
from tillbook.sources import storage


class BatchLog:
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names

    def versions(self, before: int | None = None) -> list[int]:
        versions = (
            int(name.removeprefix("version="))
            for name in storage.list_committed_subdirs(self.spark, self.path)
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def append(self, version: int, df: DataFrame) -> None:
        if storage.is_committed(self.spark, self._folder(version)):
            # Force evaluation: a streaming query only commits its upstream state if `df` is computed.
            df.write.format("noop").mode("append").save()
        else:
            storage.write_atomically(
                df.select(self.columns), self._folder(version), *self.partition_by
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from versions earlier than `before`."""
        return self.read_versions(self.versions(before)).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame(
                [], f"{self.schema}, version bigint"
            ).limit(0)
        return self._reader().parquet(*map(self._folder, versions))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class DayPartitionedLog(BatchLog):
    """A log whose batches are partitioned by `day` to allow partition pruning."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, day int", ["day"])

    def read_near(self, version: int, margin: int) -> DataFrame:
        """Read rows from earlier versions that are within `margin` days of any `day` partition in `version`."""
        days = [
            int(name.removeprefix("day="))
            for name in storage.list_subdirs(self.spark, self._folder(version))
        ]
        days_to_read = ",".join(
            sorted(
                {
                    str(day + offset)
                    for day in days
                    for offset in range(-margin, margin + 1)
                }
            )
        )
        if not days_to_read:
            return self.read_versions([]).drop("version")
        df = self._reader().parquet(f"{self.path}/version=*/day={{{days_to_read}}}")
        return df.where(col("version") < version).drop("version")


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads return the latest row per key. A snapshot is written after `first_snapshot` batches and again each time
    the batch count doubles, so the total cost of the snapshots is at most twice that of the batches. Directories
    superseded by a snapshot are no longer read; expiring them is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        first_snapshot: int = 32,
    ):
        self.keys = list(keys)
        self.first_snapshot = first_snapshot
        self.changes = BatchLog(spark, f"{path}/changes", f"{schema}, deleted boolean")
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema)

    def next_version(self) -> int:
        return max(self.changes.versions(), default=-1) + 1

    def upsert(self, version: int, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert `df`, which must have unique keys. Rows that satisfy the `delete` condition are deleted instead."""
        if (
            version < max(self._written, default=version)
            and version not in self._written
        ):
            raise ValueError(
                f"Version {version} comes too late: version {max(self._written)} was written without it"
            )
        self.changes.append(
            version, df.withColumn("deleted", lit(False) if delete is None else delete)
        )
        self._written.add(version)
        quotient, remainder = divmod(len(self._written), self.first_snapshot)
        if not remainder and quotient.bit_count() == 1:
            self.snapshots.append(version, self.read(before=version + 1))

    def replace(self, version: int, matching: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows that match a row in `matching` with the rows in `df`."""
        if not self.changes.versions(before=version):
            self.upsert(version, df)
            return
        tombstones = self.read(version, matching).select(
            *self.keys, lit(True).alias("outdated")
        )
        changes = df.withColumn("outdated", lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        self.upsert(
            version,
            first_per_key(changes, self.keys, ["outdated"]),
            delete=col("outdated"),
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state prior to version `before`.

        `matching` contains a subset of the key columns and filters the rows before the latest row per key is selected.
        Without it, only the keys that changed since the base (the latest snapshot or first batch) are deduplicated.
        """
        snapshot_versions, change_versions = self._live_versions(before)
        if not snapshot_versions and not change_versions:
            return self.snapshots.read(before)
        if snapshot_versions:
            base = self.snapshots.read_versions(snapshot_versions).withColumn(
                "deleted", lit(False)
            )
        else:
            base = self.changes.read_versions(change_versions[:1])
            change_versions = change_versions[1:]
        if not change_versions:
            merged = base if matching is None else semi_join(base, matching)
        elif matching is None:
            changes = self.changes.read_versions(change_versions)
            merged = anti_join(base, changes.select(self.keys)).unionByName(
                self._latest(changes)
            )
        else:
            merged = self._latest(
                semi_join(
                    base.unionByName(self.changes.read_versions(change_versions)),
                    matching,
                )
            )
        return merged.where(~col("deleted")).select(self.snapshots.columns)

    @cached_property
    def _written(self) -> set[int]:
        """The committed versions. The table has a single writer, so its directory only needs to be listed once."""
        return set(self.changes.versions())

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df.withColumn("version", -col("version")), self.keys, ["version"]
        )

    def _live_versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions written after it."""
        snapshot = self.snapshots.versions(before)[-1:]
        return snapshot, [
            version
            for version in self.changes.versions(before)
            if not snapshot or version > snapshot[0]
        ]
