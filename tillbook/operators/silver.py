"""The silver layer: one nested record per validated sale, with its ordered status history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    struct,
    when,
)

from tillbook.functions import history, times
from tillbook.functions.columns import built_once, block_filter_pushdown
from tillbook.operators.rates import with_usd
from tillbook.operators.skew import split_off_hot_orphans
from tillbook.operators.validation import (
    deduplicate_sales_lines,
    deduplicate_sales_records,
)

_MAX_HISTORY_LENGTH_CONF = ("spark.tillbook.longestHistory", "5000000")


def default_batch_id() -> str:
    return f"{times.utc_now():%Y%m%d%H%M%S}"


def build_metadata(
    batch_id: Column | str, processed_at: datetime | None = None
) -> Column:
    """Build the `metadata` struct for the records written by a run."""
    return struct(
        times.timestamp_literal(processed_at or times.utc_now()).alias("processed_at"),
        lit(batch_id).alias("batch_id"),
    )


def _financials() -> Column:
    return struct(col("amount").alias("raw_amount"), "currency")


def _pack_statuses(statuses: DataFrame, *keys: str) -> DataFrame:
    return statuses.select(
        *keys, history.pack_entry(col("status_name"), col("status_date")).alias("entry")
    )


def _or_empty_array(entries: Column) -> Column:
    return coalesce(entries, array().cast("array<bigint>"))


def build_silver(
    sales: DataFrame,
    statuses: DataFrame,
    metadata: Column,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Nest valid status lines, including duplicates, under the first valid sales line of their transaction.

    `scope_cols` are additional join keys and are kept in the result. Statuses with a hot key and no
    matching sale, such as those with the placeholder id, are filtered out before the shuffle.
    """
    keys = [*scope_cols, "transaction_id"]
    deduplicated = deduplicate_sales_lines(
        sales.select(*keys, "file_name", "line_no", "store_id", "amount", "currency"),
        scope_cols,
    )
    entries, _, is_skewed = split_off_hot_orphans(
        _pack_statuses(statuses, *keys), sales, keys
    )
    if is_skewed:
        validate_history_lengths(entries, keys)
    else:
        # Map-side partial aggregation needs an extra sort, which is only worthwhile for very long histories.
        entries = entries.repartition(*keys)
    histories = entries.groupBy(*keys).agg(collect_list("entry").alias("entries"))
    return build_nested_records(
        deduplicated.join(histories, keys, "left"), metadata, scope_cols
    )


def build_nested_records(
    sales: DataFrame, metadata: Column, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Build silver records from one row per sale. The packed `entries` may be unsorted or null."""
    return sales.select(
        col("transaction_id").alias("id"),
        col("store_id").alias("store"),
        _financials().alias("financials"),
        history.unpack_sorted(_or_empty_array(col("entries"))).alias("status_history"),
        metadata.alias("metadata"),
        *scope_cols,
    )


def validate_history_lengths(statuses: DataFrame, keys: Sequence[str]) -> None:
    """Raise an error identifying a sale whose history is too long for one row, rather than run out of memory."""
    max_length = int(statuses.sparkSession.conf.get(*_MAX_HISTORY_LENGTH_CONF))
    if (
        oversized := statuses.groupBy(*keys)
        .count()
        .where(col("count") > max_length)
        .first()
    ):
        raise ValueError(
            f"Sale {oversized.transaction_id} has {oversized['count']} statuses; {_MAX_HISTORY_LENGTH_CONF[0]} is {max_length}"
        )


def aggregate_updates(sales: DataFrame, statuses: DataFrame) -> DataFrame:
    """Aggregate valid feed records per `id` into the first sale (`sent`) and packed `entries`. Either may be null."""
    incoming_sales = deduplicate_sales_records(
        sales, "store_id", "amount", "currency"
    ).select(
        "transaction_id",
        struct(col("store_id").alias("store"), _financials().alias("financials")).alias(
            "sent"
        ),
    )
    histories = (
        _pack_statuses(statuses, "transaction_id")
        .groupBy("transaction_id")
        .agg(collect_set("entry"))
    )
    return incoming_sales.join(histories, "transaction_id", "full").toDF(
        "id", "sent", "entries"
    )


def upsert_sales(
    existing: DataFrame, updates: DataFrame, metadata: Column
) -> DataFrame:
    """Upsert `updates` into `existing` and add each record's `change` type. Only changed records get the new `metadata`.

    An incoming sale overwrites store and financials. A status is added to a history once, unless already present.
    Statuses with no matching sale are returned in a record whose `financials` are null.
    """
    incoming_sale = col("sent")
    existing_entries = col("known")
    new_entries = col("added")
    is_new = col("financials").isNull()
    has_new_entries = array_size(new_entries) > 0
    is_corrected = incoming_sale != struct("store", "financials")
    merged_history = when(
        has_new_entries, history.unpack_sorted(concat(existing_entries, new_entries))
    )
    return (
        existing.join(updates, "id", "full")
        .withColumn(
            "known",
            when(
                col("entries").isNotNull(),
                _or_empty_array(history.pack_all(col("status_history"))),
            ),
        )
        .withColumn("added", array_except("entries", existing_entries))
        .withColumn(
            "change",
            when(is_new, "inserted")
            .when(is_corrected | has_new_entries, "updated")
            .otherwise("unchanged"),
        )
        .select(
            "id",
            coalesce("sent.store", "store").alias("store"),
            coalesce("sent.financials", "financials").alias("financials"),
            coalesce(merged_history, "status_history", array()).alias("status_history"),
            when(col("change") == "unchanged", col("metadata"))
            .otherwise(metadata)
            .alias("metadata"),
            "change",
        )
    )


def flat_sales(silver: DataFrame) -> DataFrame:
    """Flatten silver records into financial and lifecycle columns. Spark prunes any that are unused."""
    return silver.select(
        "id",
        "store",
        "financials.currency",
        "financials.raw_amount",
        "status_history",
        *_lifecycle_columns(),
    )


@built_once
def _lifecycle_columns() -> list[Column]:
    entries = col("status_history")
    return [
        history.first_date(entries, "CREATED").alias("created_at"),
        history.first_date(entries, "COMPLETED").alias("completed_at"),
        history.first_date(entries, "REFUNDED").alias("refunded_at"),
        history.has_status(entries, "REFUNDED").alias("is_refunded"),
    ]


def dated_sales(silver: DataFrame) -> DataFrame:
    """Return flattened sales that have a CREATED entry, with the date of the earliest one as `sale_date`."""
    sales = block_filter_pushdown(flat_sales(silver), "created_at").where(
        col("created_at").isNotNull()
    )
    return sales.withColumn("sale_date", col("created_at").cast("date"))


def priced_sales(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the `dated_sales` that have a positive amount and rate, adding `rate_to_usd` and `usd`."""
    return with_usd(
        dated_sales(silver).where(col("raw_amount") > 0), rates, "raw_amount"
    )
