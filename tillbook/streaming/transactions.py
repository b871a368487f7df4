"""Streaming jobs that track each transaction through the status feed.

Statuses are partially aggregated on the map side before being merged into the transaction's state, so
the placeholder ID shuffles one row per input partition rather than one per status.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    when,
)

from tillbook.functions import times
from tillbook.operators.validation import feed_statuses
from tillbook.schemas import EVENTS_SCHEMA, STATUS_FIELDS, STATUSES
from tillbook.session import run_concurrently
from tillbook.sources.storage import materialize
from tillbook.streaming.job import StreamJob


def _if_status(column: str, *statuses: str) -> Column:
    return when(col("status_name").isin(*statuses), col(column))


class StatusLog(StreamJob):
    """Appends deduplicated status events to `events`, regardless of how often or how late they are redelivered."""

    def __init__(self, status_feed: DataFrame, output: str):
        super().__init__(
            feed_statuses(status_feed).select(*STATUS_FIELDS).dropDuplicates(), output
        )
        self.events = self.log("events", EVENTS_SCHEMA)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.events.append(version, batch_df)

    def result(self) -> DataFrame:
        return self.events.read()


class Lifecycles(StreamJob):
    """Upserts each transaction's current status and lifecycle facts into `transactions`."""

    def __init__(self, status_feed: DataFrame, output: str):
        # One timestamp column per status, rather than a struct, lets Spark use hash instead of sort aggregation.
        state_df = (
            feed_statuses(status_feed)
            .groupBy("transaction_id")
            .agg(
                F.min(_if_status("status_date", "CREATED")).alias("created_at"),
                F.min(_if_status("status_date", "COMPLETED")).alias("completed_at"),
                *(
                    F.max(_if_status("status_date", status)).alias(f"last_{status}")
                    for status in STATUSES
                ),
            )
        )
        latest_timestamp = greatest(*(f"last_{status}" for status in STATUSES))
        current_status = coalesce(
            *(
                when(col(f"last_{status}") == latest_timestamp, status)
                for status in reversed(STATUSES)
            )
        )
        lifecycle_columns = {
            "current_status": current_status,
            "current_since": latest_timestamp,
            "conversion_time_hours": times.rounded_hours_between(
                col("created_at"), col("completed_at")
            ),
            "is_refunded": col("last_REFUNDED").isNotNull(),
        }
        super().__init__(state_df.withColumns(lifecycle_columns), output)
        self.transactions = self.table(
            "transactions",
            """
            transaction_id string, current_status string, current_since timestamp_ntz, created_at timestamp_ntz,
            completed_at timestamp_ntz, conversion_time_hours double, is_refunded boolean
            """,
            "transaction_id",
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.transactions.upsert(version, batch_df)

    def result(self) -> DataFrame:
        return self.transactions.read()


class StalledTransactions(StreamJob):
    """Maintains `alerts` for transactions that were neither completed nor refunded by their deadline.

    The current time is the maximum `received_at` seen. A transaction stays in `watch_list` unless it is resolved
    on time, and is added to `alerts` once its deadline passes, even if it receives no further events.
    """

    ALLOWED = 48 * times.HOUR

    def __init__(self, status_feed: DataFrame, output: str):
        state_df = (
            feed_statuses(status_feed)
            .groupBy("transaction_id")
            .agg(
                F.min(_if_status("received_at", "CREATED")).alias("opened_at"),
                F.min(_if_status("received_at", "COMPLETED", "REFUNDED")).alias(
                    "resolved_at"
                ),
                F.max("received_at").alias("heard_at"),
            )
        )
        super().__init__(
            state_df.withColumn(
                "deadline", times.add_micros(col("opened_at"), self.ALLOWED)
            ),
            output,
        )
        schema = "transaction_id string, opened_at timestamp_ntz, deadline timestamp_ntz, resolved_at timestamp_ntz"
        self.watch_list = self.table("watch_list", schema, "transaction_id")
        self.alerts = self.table("alerts", schema, "transaction_id")
        self.clock = self.log("clock", "heard_at timestamp_ntz")

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        deadline = col("deadline")
        batch_keys_df = batch_df.select("transaction_id")
        unresolved_df = batch_df.where(
            deadline.isNotNull() & coalesce(col("resolved_at") > deadline, lit(True))
        )
        run_concurrently(
            self.spark,
            lambda: self.clock.append(
                version, batch_df.agg(F.max("heard_at").alias("heard_at"))
            ),
            lambda: self.watch_list.replace(version, batch_keys_df, unresolved_df),
        )
        previous_time, current_time = (
            self.clock.read(before).agg(F.max("heard_at")).scalar()
            for before in (version, version + 1)
        )
        newly_overdue_df = (
            self.watch_list.read(before=version)
            .where((deadline >= previous_time) & (deadline < current_time))
            .join(batch_keys_df, "transaction_id", "left_anti")
        )
        stalled_df = newly_overdue_df.unionByName(
            unresolved_df.where(deadline < current_time).drop("heard_at")
        )
        self.alerts.replace(version, batch_keys_df, stalled_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


class RetryBursts(StreamJob):
    """Detects retry bursts by sessionizing each transaction's PENDING records.

    Time buckets are as wide as the maximum gap, so records in one bucket always belong to the same session. The stream
    therefore stores only `spans`, one per transaction and bucket, and adjacent spans are merged into bursts on read.
    """

    LONGEST_GAP = 30 * times.MINUTE
    LEAST_RECORDS = 5

    def __init__(self, status_feed: DataFrame, output: str):
        retries_df = (
            feed_statuses(status_feed)
            .where(col("status_name") == "PENDING")
            .dropDuplicates(["record_id"])
        )
        time_bucket = times.floor_to(col("received_at"), self.LONGEST_GAP).alias("slot")
        spans_df = retries_df.groupBy("transaction_id", time_bucket).agg(
            F.min("received_at").alias("start"),
            F.max("received_at").alias("end"),
            count("*").alias("records"),
        )
        super().__init__(spans_df, output)
        schema = "transaction_id string, slot timestamp_ntz, start timestamp_ntz, end timestamp_ntz, records bigint"
        self.spans = self.table("spans", schema, "transaction_id", "slot")

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.spans.upsert(version, batch_df)

    def result(self) -> DataFrame:
        transaction_window = Window.partitionBy("transaction_id").orderBy("slot")
        gap = times.micros_between(lag("end").over(transaction_window), col("start"))
        by_burst = (
            self.spans.read()
            .withColumn("after_gap", gap > self.LONGEST_GAP)
            .withColumn("burst", count_if("after_gap").over(transaction_window))
            .groupBy("transaction_id", "burst")
        )
        bursts_df = by_burst.agg(
            F.min("start").alias("burst_start"),
            F.max("end").alias("burst_end"),
            F.sum("records").alias("records"),
        )
        return bursts_df.where(col("records") >= self.LEAST_RECORDS).drop("burst")
