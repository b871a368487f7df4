"""Backfill silver with sales that exist only in a legacy landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tillbook.functions import history
from tillbook.functions.text import null_to_empty, trim
from tillbook.operators import silver, skew, staging
from tillbook.operators.sizes import repartition_if_small
from tillbook.operators.validation import MISSING_FIELD
from tillbook.plans.upsert import MergeResult, publish_generation
from tillbook.schemas import CURRENCIES, EVENTS_SCHEMA, STATUSES
from tillbook.sources.storage import materialize

SOURCE = "landing"
UNREADABLE_HISTORIES = "unreadable_histories"


def backfill(
    existing: DataFrame,
    landing: DataFrame,
    output_dir: str,
    batch_id: str,
    pending_statuses: DataFrame | None = None,
) -> MergeResult:
    """Publish the next generation of silver to `output_dir`: `existing` unchanged, plus each new id with a valid row.

    Sale fields come from the id's most recently processed valid row, and its history is merged from all of its rows.
    Invalid rows are quarantined. Rows with an unparseable history are listed in `UNREADABLE_HISTORIES`, loaded or not.
    `pending_statuses` are carried forward to the next merge.
    """
    validated = materialize(_validate_landing(landing))
    valid_rows = validated.where(col("reason").isNull()).fillna("", "store_id")
    sale = struct(
        "processed_at", col("raw_amount").alias("amount"), "currency", "store_id"
    )
    latest_sales = (
        valid_rows.groupBy("transaction_id")
        .agg(F.max(sale).alias("sale"))
        .select("transaction_id", "sale.*")
    )

    entries = (
        validated.select("transaction_id", inline("entries"))
        .dropna()
        .where(col("status").isin(*STATUSES))
    )
    entries, _, is_skewed = skew.split_off_hot_orphans(
        entries, valid_rows, ["transaction_id"]
    )
    if is_skewed:
        silver.validate_history_lengths(entries.distinct(), ["transaction_id"])
    packed_entries = collect_set(history.pack_entry(col("status"), col("date"))).alias(
        "entries"
    )
    histories = entries.groupBy("transaction_id").agg(packed_entries)
    candidates = silver.build_nested_records(
        latest_sales.join(histories, "transaction_id", "left"),
        silver.build_metadata(batch_id),
    )

    unchanged = existing.withColumn("change", lit("unchanged"))
    return publish_generation(
        unchanged.unionByName(
            candidates.join(existing, "id", "left_anti").withColumn(
                "change", lit("inserted")
            )
        ),
        output_dir,
        loose_statuses=(
            existing.sparkSession.createDataFrame([], EVENTS_SCHEMA).limit(0)
            if pending_statuses is None
            else pending_statuses
        ),
        quarantine=validated.where(col("reason").isNotNull()).select(
            lit(SOURCE).alias("source"), "reason", "raw"
        ),
        **{
            UNREADABLE_HISTORIES: validated.where(col("entries").isNull()).select(
                "transaction_id", "reason", "raw"
            )
        },
    )


def describe(merge_result: MergeResult) -> DataFrame:
    """Return one flat row per sale, with an `origin` showing whether it was already in silver or came from landing."""
    return merge_result.silver.select(
        "id",
        when(col("change") == "inserted", SOURCE).otherwise("silver").alias("origin"),
        "store",
        "financials.*",
        array_join("status_history.status", ",").alias("statuses"),
        array_min("status_history.date").alias("first_date"),
        array_max("status_history.date").alias("last_date"),
    )


def _validate_landing(landing: DataFrame) -> DataFrame:
    """Stage rows with their `entries` and any rejection `reason`. Keep `raw` for rejects and unparseable histories."""
    currency = null_to_empty(col("currency"))
    reason = (
        when(
            null_to_empty(trim(col("transaction_id"))) == "",
            MISSING_FIELD.format("transaction_id"),
        )
        .when(~currency.isin(*CURRENCIES), concat(lit("Invalid currency: "), currency))
        .when(
            ~coalesce(col("raw_amount") > 0, lit(False)),
            "Financial anomaly: no amount above 0",
        )
    )
    staged = staging.stage_sales(
        repartition_if_small(landing).withColumn("raw", struct(*landing.columns)), "raw"
    )
    validated = staged.withColumns(
        {"reason": reason, "entries": history.parse_history(col("status_history"))}
    )
    has_errors = col("reason").isNotNull() | col("entries").isNull()
    return validated.withColumn("raw", when(has_errors, to_json("raw"))).drop(
        "status_history", "batch_id"
    )
