"""Upsert new sales, corrected sales and late-arriving statuses from the sales and status feeds into silver."""

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, inline, size

from tillbook import schemas
from tillbook.functions.text import sql_literal
from tillbook.operators import silver, sizes, skew
from tillbook.operators.validation import (
    LOGS,
    REJECTED_RECORDS_SCHEMA,
    SALES,
    check_feed,
    filter_rejected,
    filter_valid,
)
from tillbook.schemas import STATUS_FIELDS
from tillbook.session import run_concurrently
from tillbook.sources.storage import (
    VersionedOutput,
    to_absolute_path,
    materialize,
    write_files,
)


@dataclass(frozen=True)
class MergeResult:
    """Output tables of a merge, read back from storage."""

    silver: DataFrame
    """All records with their `change` type. Bucketed by ID to avoid shuffling them in the next merge."""
    waiting: DataFrame
    """Statuses with no matching sale yet, to be passed to the next merge."""
    quarantine: DataFrame
    """Invalid records with their rejection reasons."""
    folder: str

    def summary(self) -> DataFrame:
        """Return one flat row per merged sale, showing whether it was inserted, updated or unchanged."""
        return self.silver.select(
            "id",
            "change",
            "store",
            "financials.*",
            size("status_history").alias("entries"),
            array_max("status_history.date").alias("last_date"),
            "metadata.batch_id",
        )


def merge_feeds(
    existing: DataFrame,
    sales_feed: DataFrame,
    status_feed: DataFrame,
    output: str,
    batch_id: str,
    unmatched_statuses: DataFrame | None = None,
) -> MergeResult:
    """Write the next generation of silver under `output` and publish it once all writes complete.

    Earlier generations are immutable, so `existing` may come from `read_latest_merge` on the same output, and an
    interrupted merge can be rerun. `existing` is scanned once, plus a second scan of its IDs if the statuses have hot keys.
    """
    spark = existing.sparkSession
    existing = existing.drop("change")
    sales, statuses = run_concurrently(
        spark,
        lambda: materialize(check_feed(sales_feed, SALES).drop("sku")),
        lambda: materialize(check_feed(status_feed, LOGS)),
    )
    events = filter_valid(statuses).select(*STATUS_FIELDS)
    if unmatched_statuses is not None:
        events = events.unionByName(unmatched_statuses)
    sale_ids = filter_valid(sales).select("transaction_id").union(existing.select("id"))
    events, hot_orphans, is_skewed = skew.split_off_hot_orphans(
        events, sale_ids, ["transaction_id"]
    )
    if is_skewed:
        silver.validate_history_lengths(events, ["transaction_id"])
    records = silver.upsert_sales(
        existing,
        silver.aggregate_updates(filter_valid(sales), events),
        silver.build_metadata(batch_id),
    )
    quarantine = filter_rejected(sales).unionByName(filter_rejected(statuses))
    return publish_generation(
        records, output, loose_statuses=hot_orphans.distinct(), quarantine=quarantine
    )


def publish_generation(
    records: DataFrame, output: str, **side_tables: DataFrame
) -> MergeResult:
    """Write and publish `records` and `side_tables`, which must include `loose_statuses` and `quarantine`."""
    spark = records.sparkSession
    buckets = sizes.shuffle_partitions(records)
    generations = VersionedOutput(spark, to_absolute_path(spark, output))
    folder = generations.next_folder()
    side_writes = (
        partial(write_files, df, f"{folder}/{name}") for name, df in side_tables.items()
    )
    run_concurrently(
        spark, partial(_write_records, records, folder, buckets), *side_writes
    )
    generations.publish(folder, {"buckets": buckets})
    return read_latest_merge(spark, output)


def read_latest_merge(spark: SparkSession, output: str) -> MergeResult | None:
    """Read the latest published generation under `output`, or return None if there is none."""
    generations = VersionedOutput(spark, to_absolute_path(spark, output))
    if not (folder := generations.current()):
        return None
    table = _table_name(folder)
    if not spark.catalog.tableExists(table):
        spark.sql(f"""
            CREATE TABLE {table} ({schemas.SILVER_SCHEMA}, change string, sold boolean) USING parquet PARTITIONED BY (sold)
            CLUSTERED BY (id) INTO {generations.note(folder)["buckets"]} BUCKETS
            LOCATION {sql_literal(folder + "/records")}
        """)
        spark.catalog.recoverPartitions(table)
    records = spark.table(table)
    unmatched_statuses = (
        records.where("NOT sold")
        .select("id", inline("status_history"))
        .toDF(*STATUS_FIELDS)
    )
    return MergeResult(
        records.where("sold").drop("sold"),
        unmatched_statuses.union(
            spark.read.schema(schemas.EVENTS_SCHEMA).parquet(f"{folder}/loose_statuses")
        ),
        spark.read.schema(REJECTED_RECORDS_SCHEMA).parquet(f"{folder}/quarantine"),
        folder,
    )


def _write_records(records: DataFrame, folder: str, buckets: int) -> None:
    """Write records bucketed by ID, with one bucket per task.

    Sales and unmatched statuses come from the same join and are separated only by the `sold` partition column.
    """
    repartitioned = records.repartition(buckets, "id")
    writer = repartitioned.withColumn(
        "sold", col("financials").isNotNull()
    ).write.partitionBy("sold")
    writer.bucketBy(buckets, "id").saveAsTable(
        _table_name(folder), "parquet", "overwrite", path=f"{folder}/records"
    )


def _table_name(folder: str) -> str:
    """Return a generation's table name. Each needs a table because Spark keeps bucket metadata only in the catalog."""
    return f"tillbook_silver_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
