"""Per-transaction facts needed by the KPIs: the sale and three lifecycle fields.

Facts have a fixed size and can be merged in any order. Gold can therefore be updated incrementally
without building status histories, and the statuses of a hot transaction id are aggregated map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions import times
from tillbook.operators.silver import flat_sales
from tillbook.operators.validation import deduplicate_sales_records

FACTS_SCHEMA = """struct<
    sale: struct<record_id: bigint, store_id: string, currency: string, raw_amount: double>,
    created_at: timestamp_ntz, completed_at: timestamp_ntz, is_refunded: boolean
>"""
CHANGES_SCHEMA = f"transaction_id string, before {FACTS_SCHEMA}, after {FACTS_SCHEMA}"

_LIFECYCLE_COLUMNS = ("created_at", "completed_at", "is_refunded")


def from_silver(silver: DataFrame) -> DataFrame:
    """Extract facts from silver sales. Their ids are unique, so no shuffle is needed."""
    null_record_id = lit(None).cast("bigint").alias("record_id")
    sale = struct(
        null_record_id, col("store").alias("store_id"), "currency", "raw_amount"
    )
    return flat_sales(silver).select(
        col("id").alias("transaction_id"), sale.alias("sale"), *_LIFECYCLE_COLUMNS
    )


def feed_sale_struct() -> Column:
    return struct(
        "record_id", "store_id", "currency", col("amount").alias("raw_amount")
    )


def lifecycle_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a transaction's valid status records to its lifecycle fields."""
    status = col("status_name")
    return [
        F.min(when(status == "CREATED", col("status_date"))).alias("created_at"),
        F.min(when(status == "COMPLETED", col("status_date"))).alias("completed_at"),
        bool_or(status.eqNullSafe("REFUNDED")).alias("is_refunded"),
    ]


def aggregate_lifecycles(statuses: DataFrame) -> DataFrame:
    return (
        statuses.where(col("status_name") != "PENDING")
        .groupBy("transaction_id")
        .agg(*lifecycle_aggregates())
    )


def from_records(sales: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build facts from valid feed records. A transaction's `sale` is its first sales record, or null if it has none."""
    deduped = deduplicate_sales_records(sales, "store_id", "currency", "amount").select(
        "transaction_id", feed_sale_struct().alias("sale")
    )
    return deduped.join(
        aggregate_lifecycles(statuses), "transaction_id", "full"
    ).fillna(False, "is_refunded")


def facts_struct() -> Column:
    return struct("sale", *_LIFECYCLE_COLUMNS)


def as_inserts(facts: DataFrame) -> DataFrame:
    """Convert facts to insert records in `CHANGES_SCHEMA`, with a null `before`."""
    return facts.select(
        "transaction_id",
        lit(None).cast(FACTS_SCHEMA).alias("before"),
        facts_struct().alias("after"),
    )


def changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `before` and `after` facts for transactions changed by `updates`. A new sale replaces the existing one."""
    new, before = col("new"), col("before")
    combiners = {
        "sale": coalesce,
        "created_at": least,
        "completed_at": least,
        "is_refunded": greatest,
    }
    after = struct(
        *(
            combine(new[name], before[name]).alias(name)
            for name, combine in combiners.items()
        )
    )
    return (
        updates.select("transaction_id", facts_struct().alias("new"))
        .join(
            existing.select("transaction_id", facts_struct().alias("before")),
            "transaction_id",
            "left",
        )
        .select("transaction_id", before, after.alias("after"))
        .where(~col("after").eqNullSafe(before))
    )


def as_enriched(facts: DataFrame) -> DataFrame:
    """Convert facts to enriched sales, dropping those without a sale."""
    hours = times.rounded_hours_between(col("created_at"), col("completed_at"))
    return facts.where(col("sale").isNotNull()).select(
        "*", "sale.*", hours.alias("conversion_time_hours")
    )


def as_signed_sales(changes_df: DataFrame) -> DataFrame:
    """Convert the output of `changes` to enriched sales, with `sign` -1 for `before` and 1 for `after`."""
    versions = array(
        col("before").withField("sign", lit(-1)), col("after").withField("sign", lit(1))
    )
    return as_enriched(changes_df.select("transaction_id", inline(versions)))
