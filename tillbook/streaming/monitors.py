"""Streaming aggregates and alerts for the sales and status feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    struct,
    when,
    window,
)

from tillbook.functions import times
from tillbook.operators.rates import to_usd, usable_rates
from tillbook.operators.validation import (
    LOGS,
    SALES,
    check_feed,
    feed_statuses,
    is_valid,
    get_valid_sales_records,
)
from tillbook.schemas import EVENTS_SCHEMA, RECORD_SCHEMA
from tillbook.session import run_concurrently
from tillbook.sources.storage import materialize
from tillbook.streaming.job import StreamJob


class HourlySales(StreamJob):
    """Aggregates valid sales records into `hourly` by hour received, store and currency."""

    def __init__(self, sales_feed: DataFrame, rates: DataFrame, output: str):
        hour_start = times.floor_to(col("received_at"), times.HOUR).alias("hour_start")
        by_hour = (
            get_valid_sales_records(sales_feed)
            .dropDuplicates(["record_id"])
            .groupBy(hour_start, "store_id", "currency")
        )
        super().__init__(
            by_hour.agg(
                count("*").alias("records"), F.sum("amount").alias("total_amount")
            ),
            output,
        )
        self.rates = rates
        self.hourly = self.table(
            "hourly",
            "hour_start timestamp_ntz, store_id string, currency string, records bigint, total_amount double",
            "hour_start",
            "store_id",
            "currency",
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.hourly.upsert(version, batch_df)

    def result(self) -> DataFrame:
        totals_df = self.hourly.read()
        return totals_df.join(usable_rates(self.rates), "currency", "left").select(
            *totals_df.columns, to_usd("total_amount").alias("total_usd")
        )


class RejectRate(StreamJob):
    """Tracks the reject rate over sliding one-hour windows in `periods`, and threshold breaches in `alerts`.

    An alert is retracted if later records bring its window back within the threshold.
    """

    LEAST_RECORDS = 20
    ALERT_ABOVE_ONE_IN = 10

    def __init__(self, sales_feed: DataFrame, status_feed: DataFrame, output: str):
        sales_df, statuses_df = (
            check_feed(feed, source).select("source", "received_at", "reason")
            for feed, source in ((sales_feed, SALES), (status_feed, LOGS))
        )
        record_count = col("records")
        reject_count = col("rejected")
        windowed_df = (
            sales_df.union(statuses_df)
            .groupBy("source", window("received_at", "60 minutes", "15 minutes"))
            .agg(count("*").alias("records"), count_if(~is_valid()).alias("rejected"))
            .withColumns(
                {
                    "period_start": col("window.start"),
                    "reject_share": reject_count / record_count,
                    "alert": (record_count >= self.LEAST_RECORDS)
                    & (reject_count * self.ALERT_ABOVE_ONE_IN > record_count),
                }
            )
        )
        super().__init__(windowed_df.drop("window"), output)
        schema = """
            source string, period_start timestamp_ntz,
            records bigint, rejected bigint, reject_share double, alert boolean
        """
        self.periods = self.table("periods", schema, "source", "period_start")
        self.alerts = self.table("alerts", schema, "source", "period_start")

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.periods.upsert(version, batch_df),
            lambda: self.alerts.replace(
                version, batch_df.select(self.alerts.keys), batch_df.where("alert")
            ),
        )

    def result(self) -> DataFrame:
        return self.periods.read()


class LateStatuses(StreamJob):
    """Counts statuses by event date in `counts`, and appends late or future-dated records to `untimely`.

    Lateness depends only on a record's own event and arrival times, so one bad timestamp never affects other records.
    """

    TOLERANCE = times.DAY

    def __init__(self, status_feed: DataFrame, output: str):
        delay = times.micros_between(col("status_date"), col("received_at"))
        timing = (
            when(delay > self.TOLERANCE, "late")
            .when(delay < -self.TOLERANCE, "future")
            .otherwise("on_time")
        )
        statuses_df = (
            feed_statuses(status_feed)
            .dropDuplicates(["record_id"])
            .withColumn("timing", timing)
        )
        # Each late or future-dated record also gets its own grouping key so it passes through the same aggregation.
        record_keys = when(col("timing") != "on_time", array(lit(None), struct("*")))
        grouped = statuses_df.withColumn("record", explode_outer(record_keys)).groupBy(
            col("status_date").cast("date").alias("event_date"), "status_name", "record"
        )
        count_exprs = (
            count_if(col("timing") == name).alias(name)
            for name in ("on_time", "late", "future")
        )
        super().__init__(grouped.agg(*count_exprs), output)
        self.untimely = self.log(
            "untimely", f"{RECORD_SCHEMA}, {EVENTS_SCHEMA}, timing string"
        )
        self.counts = self.table(
            "counts",
            "event_date date, status_name string, on_time bigint, late bigint, future bigint",
            "event_date",
            "status_name",
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(version, batch_df.where(col("record").isNull())),
            lambda: self.untimely.append(
                version, batch_df.where(col("record").isNotNull()).select("record.*")
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()
