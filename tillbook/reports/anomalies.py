"""Anomaly detection for individual sales and daily store activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode_outer,
    first,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillbook.functions import history, times
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.silver import dated_sales, flat_sales
from tillbook.operators.skew import join_lookup
from tillbook.operators.validation import feed_sales
from tillbook.sources.storage import materialize

# The median absolute deviation of a standard normal distribution (Iglewicz and Hoaglin, 1993).
_NORMAL_MAD = 0.6745


def find_invalid_histories(silver: DataFrame) -> DataFrame:
    """Find missing or inconsistent status histories, returning one row per sale and violation."""
    created_at = col("created_at")
    completed_at = col("completed_at")
    refunded_at = col("refunded_at")
    entry_count = size("status_history")
    violations = {
        "no_history": entry_count == 0,
        "no_created": (entry_count > 0) & created_at.isNull(),
        "created_twice": history.last_date(col("status_history"), "CREATED")
        > created_at,
        "completed_before_created": completed_at < created_at,
        "refunded_before_completed": refunded_at < completed_at,
        "refunded_without_completed": refunded_at.isNotNull() & completed_at.isNull(),
    }
    violation_names = array(
        *(when(condition, name) for name, condition in violations.items())
    )
    return (
        flat_sales(silver)
        .select(
            "id", violation_names.alias("shown"), "store", entry_count.alias("entries")
        )
        .select("id", explode_outer("shown").alias("violation"), "store", "entries")
        .where(col("violation").isNotNull())
    )


def find_double_charges(silver: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find likely duplicate charges: sales at most `within_seconds` after one with the same store, currency and amount.

    `first_id` identifies the first sale in the chain of duplicates, regardless of the chain's length.
    """
    keys = ["store", "currency", "raw_amount"]
    sale = struct("created_at", "id")
    sales = (
        dated_sales(silver).where(col("store") != "").select(*keys, "created_at", "id")
    )
    gap_micros = times.micros_between(col("previous.created_at"), col("created_at"))
    is_duplicate = coalesce(gap_micros <= within_seconds * times.SECOND, lit(False))
    return (
        OrderedGroups.of(sales, keys, ["created_at", "id"])
        .lag("previous", sale)
        .running_max("first", when(~is_duplicate, sale))
        .rows()
        .where(is_duplicate)
        .select(
            "id",
            *keys,
            col("previous.id").alias("previous_id"),
            (gap_micros / times.SECOND).alias("gap_seconds"),
            col("first.id").alias("first_id"),
        )
    )


def find_amount_outliers(
    sales_feed: DataFrame, min_sales: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Find outlier amounts per product and currency by modified z-score, based on the median absolute deviation."""
    keys = ["sku", "currency"]
    sales = materialize(feed_sales(sales_feed, *keys, "amount").drop("record_id"))
    medians = exact_percentiles(sales, keys, "amount", {"median_amount": 50}).where(
        col("size") >= min_sales
    )
    deviation = F.abs(col("amount") - col("median_amount"))
    with_deviation = join_lookup(
        sales, materialize(medians.drop("size")), keys
    ).withColumn("deviation", deviation)
    mad_stats = exact_percentiles(
        with_deviation, [*keys, "median_amount"], "deviation", {"mad": 50}
    ).where(col("mad") > 0)
    score = _NORMAL_MAD * (col("amount") - col("median_amount")) / col("mad")
    return (
        join_lookup(sales, materialize(mad_stats), keys)
        .select(
            "transaction_id",
            *keys,
            "amount",
            "median_amount",
            "mad",
            score.alias("score"),
        )
        .where(F.abs("score") > threshold)
    )


def _daily_sales(silver: DataFrame) -> DataFrame:
    return (
        dated_sales(silver).groupBy("store", "sale_date").agg(count("*").alias("sales"))
    )


def find_reporting_gaps(silver: DataFrame, min_days: int = 2) -> DataFrame:
    """Find gaps between sale dates in which a known store reported no sales for at least `min_days` days."""
    store_window = Window.partitionBy("store").orderBy("sale_date")
    next_sale_date = lead("sale_date").over(store_window)
    return (
        _daily_sales(silver.where(col("store") != ""))
        .select(
            "store",
            (col("sale_date") + 1).alias("gap_start"),
            (next_sale_date - 1).alias("gap_end"),
            (datediff(next_sale_date, "sale_date") - 1).alias("silent_days"),
            col("sales").alias("sales_before"),
            lead("sales").over(store_window).alias("sales_after"),
        )
        .where(col("silent_days") >= min_days)
    )


def find_daily_anomalies(
    silver: DataFrame, baseline_days: int = 28, threshold: float = 3
) -> DataFrame:
    """Find anomalous daily sales counts per store by z-score against a trailing baseline. Days without sales count as 0.

    A baseline with no sales has zero variance, so the z-score is undefined. Gaps are therefore only filled for
    `baseline_days` days, and a sale dated centuries off adds no more rows than any other.
    """
    daily = materialize(_daily_sales(silver))
    day = col("sale_date")
    sales = col("sales").cast("decimal(14,0)")
    store_window = Window.partitionBy("store").orderBy(unix_date(day))
    fill_until = least(
        day + baseline_days,
        lead(day).over(store_window) - 1,
        daily.agg(F.max(day)).scalar(),
    )
    date_spine = (
        daily.withColumns(
            {"last_judged": fill_until, "opened": first(day).over(store_window)}
        )
        .select(
            "store",
            "opened",
            "sales",
            posexplode(sequence(day, "last_judged")).alias("offset", "sale_date"),
        )
        .withColumn("sales", when(col("offset") == 0, col("sales")).otherwise(0))
    )
    total, sum_squares = (
        F.sum(value).over(store_window.rangeBetween(-baseline_days, -1))
        for value in (sales, sales * sales)
    )
    variance = (baseline_days * sum_squares - total * total).cast("double") / (
        baseline_days * (baseline_days - 1)
    )
    return (
        date_spine.withColumns(
            {
                "baseline_mean": total.cast("double") / baseline_days,
                "baseline_sd": sqrt(variance),
            }
        )
        .withColumn(
            "z_score", try_divide(col("sales") - col("baseline_mean"), "baseline_sd")
        )
        .where(
            (datediff(day, "opened") >= baseline_days)
            & (F.abs(F.round("z_score", 6)) > threshold)
        )
        .select(
            "store", "sale_date", "sales", "baseline_mean", "baseline_sd", "z_score"
        )
    )
