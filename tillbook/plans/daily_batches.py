"""Ingest each day's files as a separate batch.

Both inputs are partitioned by `drop_date=YYYY-MM-DD`. Silver and the rejects get one `batch_id=...`
partition per day, and an append-only ledger tracks completed batches. Multiple days are processed in
a single pass, with the batch id included in every key, so a backfill needs no more Spark jobs
than a single day.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    replace,
    size,
    substring_index,
)

from tillbook import schemas
from tillbook.operators import validation
from tillbook.operators.silver import build_silver, build_metadata
from tillbook.plans.ingest import checked_files
from tillbook.session import run_concurrently
from tillbook.sources import storage
from tillbook.sources.versioned import KeyedTable

_DAY_PARTITION_PREFIX = "drop_date="
_COUNT_COLUMNS = (
    "sales_written",
    "history_entries",
    "empty_histories",
    "rejected_lines",
    "orphan_statuses",
)
_LEDGER_SCHEMA = "batch_id string, finished boolean, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


def batch_id_of(day: date) -> str:
    return day.isoformat().replace("-", "") + "000000"


class DailyBatches:
    def __init__(
        self, spark: SparkSession, sales_root: str, status_root: str, output: str
    ):
        self.spark = spark
        self.roots = (sales_root, status_root)
        self.output = output
        self.ledger = KeyedTable(
            spark, f"{output}/ledger", _LEDGER_SCHEMA, ["batch_id"]
        )

    def days(self) -> list[date]:
        """Return the dates that have a partition in either input."""
        return sorted({day for root in self.roots for day in self._days_in(root)})

    def finished(self) -> DataFrame:
        """Return the record counts of each completed batch."""
        return self.ledger.read().where("finished").drop("finished")

    def silver(self) -> DataFrame:
        return self._read("silver", schemas.SILVER_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._read("rejects", validation.REJECTED_LINES_SCHEMA)

    def catch_up(self, days_per_pass: int = 31) -> list[date]:
        """Ingest and return the pending days. An interruption loses at most one pass of work."""
        finished_ids = {
            row.batch_id for row in self.finished().select("batch_id").collect()
        }
        pending = [day for day in self.days() if batch_id_of(day) not in finished_ids]
        for start in range(0, len(pending), days_per_pass):
            self.run(pending[start : start + days_per_pass])
        return pending

    def run(self, days: Iterable[date]) -> None:
        """Ingest the given days, overwriting only their partitions."""
        days = set(days)
        batch_ids = sorted(map(batch_id_of, days))
        batches = self.spark.range(1, numPartitions=1).select(
            explode(lit(batch_ids)).alias("batch_id")
        )
        zero_counts = batches.withColumns(
            {name: lit(0).cast("bigint") for name in _COUNT_COLUMNS}
        )
        if self.ledger.next_version() > 0:
            self._record(zero_counts, finished=False)

        inputs = (
            [
                f"{root}/{_DAY_PARTITION_PREFIX}{day}"
                for day in days & self._days_in(root)
            ]
            for root in self.roots
        )
        with checked_files(
            self.spark, *inputs, batch_id=_batch_id_of_file()
        ) as validated:
            sales = validation.filter_valid(validated.sales)
            statuses = validation.filter_valid(validated.statuses)
            silver = build_silver(
                sales, statuses, build_metadata(col("batch_id")), ["batch_id"]
            )
            run_concurrently(
                self.spark,
                lambda: self._replace_batches("silver", silver, batch_ids),
                lambda: self._replace_batches(
                    "rejects", validated.rejects(), batch_ids
                ),
            )
            self._record(self._count(zero_counts, statuses, batch_ids), finished=True)

    def _replace_batches(self, table: str, df: DataFrame, batch_ids: list[str]) -> None:
        path = f"{self.output}/{table}"
        # Dynamic partition overwrite skips batches with no rows in this run, so clear their existing partitions first.
        for subdir in {f"batch_id={batch_id}" for batch_id in batch_ids} & set(
            storage.list_subdirs(self.spark, path)
        ):
            storage.write_table(
                df.drop("batch_id").where(lit(False)), f"{path}/{subdir}"
            )
        writer = df.hint("rebalance", "batch_id").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite", partitionBy="batch_id")

    def _count(
        self, zero_counts: DataFrame, statuses: DataFrame, batch_ids: list[str]
    ) -> DataFrame:
        """Count the written records per batch. Valid statuses missing from all stored histories count as orphans."""
        history_size = size("status_history")
        count_dfs = (
            self.silver().select(
                "batch_id",
                lit(1).alias("sales_written"),
                history_size.alias("history_entries"),
                (history_size == 0).cast("int").alias("empty_histories"),
                (-history_size).alias("orphan_statuses"),
            ),
            self.rejects().select("batch_id", lit(1).alias("rejected_lines")),
            statuses.select("batch_id", lit(1).alias("orphan_statuses")),
        )
        counts = zero_counts
        for df in count_dfs:
            counts = counts.unionByName(
                df.where(col("batch_id").isin(batch_ids)), allowMissingColumns=True
            )
        return counts.groupBy("batch_id").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    def _record(self, counts: DataFrame, finished: bool) -> None:
        self.ledger.upsert(
            self.ledger.next_version(), counts.withColumn("finished", lit(finished))
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch_id string").parquet(
            f"{self.output}/{table}"
        )

    def _days_in(self, root: str) -> set[date]:
        partitions = (
            name
            for name in storage.list_subdirs(self.spark, root)
            if name.startswith(_DAY_PARTITION_PREFIX)
        )
        return {
            date.fromisoformat(name.removeprefix(_DAY_PARTITION_PREFIX))
            for name in partitions
        }


def _batch_id_of_file() -> Column:
    day = substring_index(
        substring_index("file_name", f"/{_DAY_PARTITION_PREFIX}", -1), "/", 1
    )
    return concat(replace(day, lit("-")), lit("000000"))
