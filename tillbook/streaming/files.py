"""Streaming jobs for incoming CSV files.

Both jobs accept either a text file stream (`text_files.stream_lines`) or a table of numbered lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.functions import history
from tillbook.operators import validation
from tillbook.operators.matching import semi_join
from tillbook.operators.silver import (
    build_silver,
    default_batch_id,
    build_nested_records,
    build_metadata,
)
from tillbook.operators.validation import (
    LOGS,
    SALES,
    validate_lines,
    is_from,
    is_valid,
    skip_headers,
)
from tillbook.sources import storage, text_files
from tillbook.sources.tables import build_file_stream_reader
from tillbook.streaming import state
from tillbook.streaming.job import StreamJob

_REJECTS_KIND = "rejects"
_VALID_KINDS_GLOB = f"kind={{{SALES.name},{LOGS.name}}}"
_VALIDATED_LINES_SCHEMA = f"""
    {validation.REJECTED_LINES_SCHEMA}, transaction_id string, store_id string, sku string, amount double, currency string,
    status_name string, status_date timestamp_ntz, kind string
"""


class FileIngest(StreamJob):
    """Appends every line to `lines`: parsed under `kind=sales` or `kind=logs`, or quarantined under `kind=rejects`.

    All three partitions are written in a single pass over each micro-batch and committed together.
    """

    def __init__(self, sales_lines: DataFrame, status_lines: DataFrame, output: str):
        validated_df = validate_lines(sales_lines, SALES).unionByName(
            validate_lines(status_lines, LOGS), allowMissingColumns=True
        )
        super().__init__(
            validated_df.withColumn(
                "kind", when(is_valid(), col("source")).otherwise(_REJECTS_KIND)
            ),
            output,
        )
        self.lines = self.log("lines", _VALIDATED_LINES_SCHEMA, "kind")

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        if "line_no" in batch_df.columns:
            self.lines.append(version, skip_headers(batch_df))
            return
        with storage.scratch_folder(self.spark) as temp_dir:
            self.lines.append(
                version, skip_headers(text_files.add_line_numbers(batch_df, temp_dir))
            )

    def sales(self) -> DataFrame:
        return self._stored(SALES.name, *SALES.fields)

    def statuses(self) -> DataFrame:
        return self._stored(LOGS.name, *LOGS.fields)

    def rejects(self) -> DataFrame:
        return self._stored(_REJECTS_KIND, "source", "reason", "raw")

    def follow_valid(self) -> DataFrame:
        """Return the valid lines as a streaming DataFrame for downstream jobs."""
        return (
            build_file_stream_reader(self.spark)
            .schema(_VALIDATED_LINES_SCHEMA)
            .parquet(f"{self.lines.path}/version=*/{_VALID_KINDS_GLOB}")
        )

    def result(self) -> DataFrame:
        """Return line counts by file and validation outcome, with a control total of valid sales amounts."""
        outcome = coalesce(validation.rule_name(), lit("valid")).alias("outcome")
        by_file = self.lines.read().groupBy("source", "file_name", outcome)
        return by_file.agg(
            count("*").alias("lines"), F.sum("amount").alias("total_amount")
        )

    def _stored(self, kind: str, *columns: str) -> DataFrame:
        return (
            self.lines.read()
            .where(col("kind") == kind)
            .select("file_name", "line_no", *columns)
        )


class SilverUpsert(StreamJob):
    """Upserts into `silver` using the same rules as the batch load, whether a sale or its statuses arrive first.

    The upstream `ingest` job numbers, validates and stores the lines, and this job streams its output. The state for
    each transaction holds its first sales line and a bounded multiset of statuses, from which a micro-batch rebuilds
    the affected records. Stored lines are re-read only for sales whose status count exceeds the state limit.
    """

    def __init__(self, sales_lines: DataFrame, status_lines: DataFrame, output: str):
        self.ingest = FileIngest(sales_lines, status_lines, f"{output}/ingest")
        sale = when(
            is_from(SALES),
            struct("file_name", "line_no", "store_id", "amount", "currency"),
        )
        status_entry = history.pack_entry(col("status_name"), col("status_date"))
        by_transaction = self.ingest.follow_valid().groupBy("transaction_id")
        super().__init__(
            by_transaction.agg(
                F.min(sale).alias("sale"),
                state.collect_value_counts(status_entry).alias("entries"),
            ),
            output,
        )
        self.silver = self.table("silver", schemas.SILVER_SCHEMA, "id")

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        ingest_queries = self.ingest.start(trigger_interval)
        if not trigger_interval:
            ingest_queries.pop().awaitTermination()
        return ingest_queries + super().start(trigger_interval)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        sales_df = storage.materialize(
            batch_df.where(col("sale").isNotNull()).select(
                "transaction_id", "sale.*", "entries"
            )
        )
        fits_in_state = col("entries").isNotNull()
        metadata = build_metadata(default_batch_id())
        silver_df = build_nested_records(
            sales_df.where(fits_in_state).withColumn(
                "entries", state.values(col("entries"))
            ),
            metadata,
        )
        if not (overflow_df := sales_df.where(~fits_in_state)).isEmpty():
            statuses_df = storage.materialize(
                semi_join(self.ingest.statuses(), overflow_df.select("transaction_id"))
            )
            silver_df = silver_df.union(
                build_silver(overflow_df, statuses_df, metadata)
            )
        self.silver.upsert(version, silver_df)

    def result(self) -> DataFrame:
        """Return one flattened row per sale."""
        return self.silver.read().select(
            "id",
            "store",
            "financials.*",
            size("status_history").alias("entries"),
            array_min("status_history.date").alias("first_date"),
            array_max("status_history.date").alias("last_date"),
            array_join("status_history.status", ",").alias("statuses"),
        )
