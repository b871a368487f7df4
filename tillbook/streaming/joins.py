"""Streaming jobs that join the sales and status feeds, regardless of arrival order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    from_json,
    lit,
    sequence,
    struct,
    to_json,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions import times
from tillbook.operators import facts, validation
from tillbook.operators.matching import semi_join
from tillbook.operators.skew import join_skewed
from tillbook.operators.validation import LOGS, SALES, check_feed, is_from, is_valid
from tillbook.plans.refresh import GoldTable
from tillbook.schemas import RECORD_SCHEMA
from tillbook.session import run_concurrently
from tillbook.sources.storage import materialize
from tillbook.sources.versioned import DayPartitionedLog
from tillbook.streaming import state
from tillbook.streaming.job import StreamJob


def _validate_and_union_feeds(
    sales_feed: DataFrame, status_feed: DataFrame
) -> DataFrame:
    return check_feed(sales_feed, SALES).unionByName(
        check_feed(status_feed, LOGS), allowMissingColumns=True
    )


def _to_epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


class CompletionJoin(StreamJob):
    """Joins each sales record to the COMPLETED events received from one hour before it to one day after.

    Spark's stream-stream outer join requires a watermark and emits an unmatched sale only after it passes.
    Instead, both sides are written to a day-partitioned log, and each micro-batch reads only the partitions in its
    join window. New matches are appended to `pairs`, and a sale is reported as unmatched until it has one.
    """

    EARLIEST = -times.HOUR
    LATEST = times.DAY

    def __init__(self, sales_feed: DataFrame, status_feed: DataFrame, output: str):
        is_join_candidate = is_valid() & (
            is_from(SALES) | (col("status_name") == "COMPLETED")
        )
        records_df = (
            _validate_and_union_feeds(sales_feed, status_feed)
            .where(is_join_candidate)
            .drop("raw", "sku")
        )
        super().__init__(records_df.dropDuplicates(["source", "record_id"]), output)
        payload_schema = "source string, transaction_id string, store_id string, status_date timestamp_ntz"
        self.records = DayPartitionedLog(
            self.spark, f"{output}/records", f"{RECORD_SCHEMA}, {payload_schema}"
        )
        self.pairs = self.log(
            "pairs",
            """
            sale_record_id bigint, status_record_id bigint, transaction_id string, store_id string,
            completed_at timestamp_ntz, wait_seconds double
            """,
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.records.append(
            version,
            batch_df.withColumn("day", _to_epoch_day(col("received_at"))).hint(
                "rebalance", "day"
            ),
        )
        records_df = (
            self.records.read_versions([version])
            .drop("version")
            .withColumn("is_new", lit(True))
        )
        if version > 0:
            history_df = self.records.read_near(
                version, margin=math.ceil(self.LATEST / times.DAY)
            )
            candidates_df = materialize(
                semi_join(history_df, records_df.select("transaction_id"))
            )
            records_df = records_df.unionByName(
                candidates_df.withColumn("is_new", lit(False))
            )
        self.pairs.append(
            version,
            self._new_pairs(
                records_df.where(is_from(SALES)), records_df.where(is_from(LOGS))
            ),
        )

    def result(self) -> DataFrame:
        pairs_df = self.pairs.read()
        sales_df = (
            self.records.read()
            .where(is_from(SALES))
            .withColumnRenamed("record_id", "sale_record_id")
        )
        unmatched_df = sales_df.join(
            pairs_df.select("sale_record_id").distinct(), "sale_record_id", "left_anti"
        )
        return pairs_df.unionByName(unmatched_df, allowMissingColumns=True).select(
            pairs_df.columns
        )

    def _new_pairs(self, sales_df: DataFrame, completions_df: DataFrame) -> DataFrame:
        """Return new matches. Including the day in the join key avoids comparing records weeks apart for hot keys."""
        window_offsets = (self.EARLIEST, self.LATEST)
        first_day, last_day = (
            _to_epoch_day(times.add_micros(col("received_at"), micros))
            for micros in window_offsets
        )
        sale = struct("record_id", "received_at", "store_id", "is_new").alias("sale")
        completion = struct("record_id", "received_at", "status_date", "is_new").alias(
            "notice"
        )
        sales_df = sales_df.select(
            "transaction_id", explode(sequence(first_day, last_day)).alias("day"), sale
        )
        completions_df = completions_df.select("transaction_id", "day", completion)
        wait_micros = times.micros_between(
            col("sale.received_at"), col("notice.received_at")
        )
        return (
            join_skewed(sales_df, completions_df, ["transaction_id", "day"])
            .where(
                wait_micros.between(self.EARLIEST, self.LATEST)
                & (col("sale.is_new") | col("notice.is_new"))
            )
            .select(
                col("sale.record_id").alias("sale_record_id"),
                col("notice.record_id").alias("status_record_id"),
                "transaction_id",
                "sale.store_id",
                col("notice.status_date").alias("completed_at"),
                (wait_micros / times.SECOND).alias("wait_seconds"),
            )
        )


class GoldUpsert(StreamJob):
    """Incrementally updates the `gold` KPIs and writes invalid records to `quarantine`.

    The state for each transaction holds its KPI inputs (the first sales record and three lifecycle facts) and a
    bounded multiset of their source records. Each micro-batch recomputes the previous facts from these records, then
    retracts the old values of changed transactions from gold and applies the new ones. Previous facts are looked up
    in `counted` only for sales whose record count exceeds the state limit.
    """

    _NOTED = """
        batch bigint, record_id bigint, store_id string, currency string, amount double,
        status_name string, micros bigint
    """

    def __init__(
        self,
        sales_feed: DataFrame,
        status_feed: DataFrame,
        rates: DataFrame,
        output: str,
    ):
        records_df = _validate_and_union_feeds(sales_feed, status_feed).where(
            ~col("status_name").eqNullSafe("PENDING")
        )
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
        batch_timestamp = unix_micros(current_timestamp())
        records_df = records_df.withColumns(
            {"batch": batch_timestamp, "micros": times.to_micros(col("status_date"))}
        )
        # Give each rejected record its own grouping key so it passes through the same aggregation.
        reject_key = when(
            ~is_valid(),
            struct(
                "batch", *StructType.fromDDL(validation.REJECTED_RECORDS_SCHEMA).names
            ),
        )
        record_json = when(
            is_valid(), to_json(struct(*StructType.fromDDL(self._NOTED).names))
        )
        transactions_df = records_df.groupBy(
            "transaction_id", reject_key.alias("reject")
        ).agg(
            *self._facts(),
            state.collect_value_counts(record_json).alias("noted"),
            count("*").alias("records"),
        )
        super().__init__(transactions_df.withColumn("batch", batch_timestamp), output)
        self.quarantine = self.log("quarantine", validation.REJECTED_RECORDS_SCHEMA)
        self.counted = self.table("counted", facts.CHANGES_SCHEMA, "transaction_id")
        self.gold = GoldTable(f"{output}/gold", rates)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        duplicate_index = explode(sequence(lit(1), "records"))
        rejected_df = batch_df.where(col("reject").isNotNull()).select(
            "reject.*", duplicate_index
        )
        sales_df = batch_df.where(col("sale").isNotNull())
        changes_df = (
            materialize(self._changes(sales_df, version))
            if version > 0
            else facts.as_inserts(sales_df)
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(version, rejected_df),
            lambda: self.counted.upsert(version, changes_df),
            lambda: self.gold.revise(version, changes_df),
        )

    def result(self) -> DataFrame:
        return self.gold.read()

    @staticmethod
    def _facts() -> list[Column]:
        first_sale = F.min(when(col("amount").isNotNull(), facts.feed_sale_struct()))
        return [first_sale.alias("sale"), *facts.lifecycle_aggregates()]

    def _changes(self, sales_df: DataFrame, version: int) -> DataFrame:
        state_records_df = sales_df.select(
            "transaction_id", "batch", explode("noted.item").alias("record")
        )
        prior_records_df = (
            state_records_df.withColumn("record", from_json("record", self._NOTED))
            .where(col("record.batch") != col("batch"))
            .select(
                "transaction_id",
                "record.*",
                times.from_micros(col("record.micros")).alias("status_date"),
            )
        )
        prior_facts_df = (
            prior_records_df.groupBy("transaction_id")
            .agg(*self._facts())
            .select("transaction_id", facts.facts_struct())
        )
        overflow_keys_df = sales_df.where(col("noted").isNull()).select(
            "transaction_id"
        )
        if not overflow_keys_df.isEmpty():
            prior_facts_df = prior_facts_df.union(
                self.counted.read(version, matching=overflow_keys_df).select(
                    "transaction_id", "after"
                )
            )
        joined_df = (
            facts.as_inserts(sales_df)
            .drop("before")
            .join(
                prior_facts_df.toDF("transaction_id", "before"),
                "transaction_id",
                "left",
            )
        )
        return joined_df.where(~col("after").eqNullSafe(col("before")))
