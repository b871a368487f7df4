"""The warehouse models between the landing table, which holds JSON strings, and the gold tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    to_json,
)

from tillbook import schemas
from tillbook.functions import history, times
from tillbook.functions.columns import built_once, block_filter_pushdown
from tillbook.functions.text import parse_json, parse_number, trim
from tillbook.operators.rates import to_usd, with_rate
from tillbook.operators.sizes import repartition_if_small
from tillbook.operators.skew import with_group_totals

_NESTED_SCHEMAS = {
    "financials": schemas.FINANCIALS_TYPE,
    "status_history": schemas.STATUS_HISTORY_TYPE,
    "metadata": schemas.METADATA_TYPE,
}
# Spark's default format would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_landing(silver: DataFrame) -> DataFrame:
    """Serialize the nested columns of silver records as JSON strings."""
    return silver.select(
        "id",
        "store",
        *(
            to_json(name, _JSON_TIMESTAMP_OPTIONS).alias(name)
            for name in _NESTED_SCHEMAS
        ),
    )


def describe_landing(landing: DataFrame) -> DataFrame:
    """Return rows written by `to_landing` alongside the values parsed from their JSON columns."""
    # Timestamps are read as strings and cast, which is much faster than parsing them with a format pattern.
    string_schemas = {
        name: schema.replace("timestamp_ntz", "string")
        for name, schema in _NESTED_SCHEMAS.items()
    }
    parsed = landing.withColumns(
        {
            f"read_{name}": from_json(name, string_schemas[name]).cast(schema)
            for name, schema in _NESTED_SCHEMAS.items()
        }
    )
    return parsed.select(
        *landing.columns,
        "read_financials.*",
        array_size("read_status_history").alias("entries"),
        array_max("read_status_history.date").alias("last_date"),
        "read_metadata.*",
    )


def stage_sales(landing: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten landing rows into typed columns, followed by `passthrough_cols`. Unparseable values become null."""
    json_exprs, trim_exprs, typed_cols = _build_staging_exprs()
    return (
        landing.withColumns(json_exprs)
        .withColumns(trim_exprs)
        .select(*typed_cols, *passthrough_cols)
    )


@built_once
def _build_staging_exprs() -> tuple[dict[str, Column], dict[str, Column], list[Column]]:
    json_exprs = {
        "financials": parse_json(
            col("financials"), "struct<raw_amount: string, currency: string>"
        ),
        "metadata": parse_json(
            col("metadata"), "struct<processed_at: string, batch_id: string>"
        ),
    }
    trim_exprs = {
        "amount": trim(col("financials.raw_amount")),
        "time": trim(col("metadata.processed_at")),
    }
    typed_cols = [
        col("id").alias("transaction_id"),
        col("store").alias("store_id"),
        parse_number(col("amount")).alias("raw_amount"),
        col("financials.currency"),
        times.parse_clock(col("time"), times.LENIENT_TIMESTAMP_PATTERN).alias(
            "processed_at"
        ),
        col("metadata.batch_id"),
        col("status_history"),
    ]
    return json_exprs, trim_exprs, typed_cols


@built_once
def _parse_history_entries() -> Column:
    return history.parse_history(col("status_history"))


def parse_histories(landing: DataFrame) -> DataFrame:
    """Add the parsed history as `entries` (null if unparseable) and a flag for whether it was `repaired`."""
    history_exprs = {
        "entries": _parse_history_entries(),
        "repaired": history.is_python_repr(col("status_history")),
    }
    return block_filter_pushdown(
        repartition_if_small(landing).withColumns(history_exprs), "entries"
    )


def enrich_sales(staged: DataFrame) -> DataFrame:
    """Replace the status history with derived lifecycle columns.

    An id that was loaded twice may have part of its history in each row, so lifecycle values are aggregated
    per id. Each row is reduced to three values first; the history string is never shuffled.
    """
    entries = col("entries")
    dated_entries = col("dated")
    lifecycle_exprs = {
        "created_at": history.first_date(dated_entries, "CREATED"),
        "completed_at": history.first_date(dated_entries, "COMPLETED"),
        "is_refunded": history.has_status(entries, "REFUNDED"),
    }
    parsed = staged.withColumn("entries", _parse_history_entries()).withColumn(
        "dated", history.drop_undated(entries)
    )
    row_lifecycles = parsed.withColumns(lifecycle_exprs).drop(
        "status_history", "entries", "dated"
    )
    merged_lifecycles = with_group_totals(
        row_lifecycles,
        "transaction_id",
        created_at=F.min("created_at"),
        completed_at=F.min("completed_at"),
        is_refunded=F.max("is_refunded"),
    )
    return merged_lifecycles.select(
        *(name for name in row_lifecycles.columns if name != "is_refunded"),
        times.rounded_hours_between(col("created_at"), col("completed_at")).alias(
            "conversion_time_hours"
        ),
        coalesce("is_refunded", lit(False)).alias("is_refunded"),
    )


def with_amount_usd(staged: DataFrame, rates: DataFrame) -> DataFrame:
    return with_rate(staged, rates).select(
        *staged.columns, to_usd("raw_amount").alias("amount_usd")
    )


def convert_sales(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Return every enriched sale with its unrounded USD amount and its sale date."""
    return with_amount_usd(enriched, rates).select(
        "transaction_id",
        "store_id",
        "currency",
        "raw_amount",
        "amount_usd",
        col("created_at").cast("date").alias("sale_date"),
        "conversion_time_hours",
        "is_refunded",
    )
