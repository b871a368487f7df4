"""Data quality reports for the landing table and product SKUs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    regexp_replace,
    struct,
    translate,
)

from tillbook.operators import staging
from tillbook.operators.skew import join_lookup
from tillbook.operators.validation import feed_sales
from tillbook.sources.storage import materialize


def count_malformed_landing_rows(landing: DataFrame) -> DataFrame:
    """Count the rows per batch with a repaired history, an unparseable history or incomplete financials.

    Repairing a history drops the seconds from its timestamps.
    """
    is_parseable = col("entries").isNotNull()
    return (
        staging.parse_histories(staging.stage_sales(landing))
        .groupBy("batch_id")
        .agg(
            count("*").alias("landed_rows"),
            count_if(is_parseable & col("repaired")).alias("salvaged_histories"),
            count_if(~is_parseable).alias("unreadable_histories"),
            count_if(col("raw_amount").isNull() | col("currency").isNull()).alias(
                "unreadable_financials"
            ),
        )
    )


def find_sku_variants(sales_feed: DataFrame) -> DataFrame:
    """Map SKUs that differ only in ASCII case, spaces or punctuation to their best-selling variant."""
    normalized_sku = translate(
        regexp_replace("sku", r"[ \p{Punct}]", ""), ascii_uppercase, ascii_lowercase
    )
    sku_counts = (
        feed_sales(sales_feed, "sku").groupBy("sku").agg(count("*").alias("sales"))
    )
    skus = materialize(sku_counts.withColumn("folded", normalized_sku))
    canonical_sku = F.min(struct(-col("sales"), "sku"))["sku"]
    variant_groups = (
        skus.groupBy("folded")
        .agg(
            canonical_sku.alias("usual_sku"),
            F.max("sales").alias("usual_sku_sales"),
            count("*").alias("names"),
        )
        .where(col("names") > 1)
    )
    return (
        join_lookup(skus, materialize(variant_groups), ["folded"])
        .where(col("sku") != col("usual_sku"))
        .select("sku", "sales", "usual_sku", "usual_sku_sales")
    )
