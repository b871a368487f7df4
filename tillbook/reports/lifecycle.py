"""Reports on the sale lifecycle, from creation to completion and refund."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    least,
    posexplode,
    posexplode_outer,
    product,
    sequence,
    size,
    try_divide,
    when,
)

from tillbook.functions import history, money, times
from tillbook.functions.columns import block_filter_pushdown, integer_divide
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.rates import aggregate_usd_totals
from tillbook.operators.silver import dated_sales, flat_sales, priced_sales
from tillbook.sources.storage import materialize


def funnel(silver: DataFrame) -> DataFrame:
    """Count the sales that reached each status after its prerequisite status, per store and currency."""
    entries = col("since_created")
    last_refunded_at = history.last_date(entries, "REFUNDED")
    return (
        flat_sales(silver)
        .withColumn(
            "since_created",
            history.filter_since(col("status_history"), col("created_at")),
        )
        .withColumn("pending_at", history.first_date(entries, "PENDING"))
        .withColumn("completed_at", history.first_date(entries, "COMPLETED"))
        .withColumn(
            "refunded_at",
            when(last_refunded_at >= col("completed_at"), last_refunded_at),
        )
        .groupBy("store", "currency")
        .agg(
            count("*").alias("sales"),
            *(
                count(f"{stage}_at").alias(stage)
                for stage in ("created", "pending", "completed", "refunded")
            ),
        )
        .withColumn("completion_rate", try_divide(100 * col("completed"), "created"))
    )


def transitions(silver: DataFrame) -> DataFrame:
    """Return the frequency and duration of each status transition, per currency."""
    sorted_history = col("ordered")
    entry = col("step.entry")
    next_entry = col("step.following")
    # Each sale also emits its distinct transitions once, with no duration. Counting these avoids shuffling all IDs.
    steps = concat(
        history.steps(sorted_history), history.distinct_transitions(sorted_history)
    )
    seconds = (
        history.unpack_micros(next_entry) - history.unpack_micros(entry)
    ) / times.SECOND
    statuses = history.unpack_status(entry).alias("from_status"), history.unpack_status(
        next_entry
    ).alias("to_status")
    return (
        silver.select(
            "financials.currency",
            history.pack_sorted_distinct(col("status_history")).alias("ordered"),
        )
        .withColumns({"timed_steps": size(sorted_history), "steps": steps})
        .select(
            "currency", "timed_steps", posexplode_outer("steps").alias("index", "step")
        )
        .where(next_entry.isNotNull())
        .withColumn("seconds", when(col("index") < col("timed_steps"), seconds))
        .groupBy("currency", *statuses)
        .agg(
            count("seconds").alias("transitions"),
            count_if(col("seconds").isNull()).alias("sales"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("currency", "from_status")),
        )
    )


def open_backlog(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the count and USD value of sales still open at the end of each day, per store.

    Each sale adds a positive delta on its sale date and a negative delta on its closing date. The backlog is their
    running sum, so the cost does not grow with how long sales stay open.
    """
    closed_on = least("completed_at", "refunded_at").cast("date")
    exit_date = when(col("closed_on").isNotNull(), greatest("closed_on", "sale_date"))
    events = (
        priced_sales(silver, rates)
        .withColumn("closed_on", closed_on)
        .select(
            "store",
            "rate_to_usd",
            "raw_amount",
            posexplode(array("sale_date", exit_date)).alias("out", "day"),
        )
        .where(col("day").isNotNull())
    )
    sign = 1 - 2 * col("out")
    daily_deltas = materialize(
        aggregate_usd_totals(
            events,
            ["store", "day"],
            counts={"sold": 1 - col("out"), "change": sign},
            amounts={"change_usd": sign * col("raw_amount")},
        )
    )
    last_sale_day = daily_deltas.where(col("sold") > 0).agg(F.max("day")).scalar()
    store_window = Window.partitionBy("store").orderBy("day")
    balances = daily_deltas.where(col("day") <= last_sale_day).select(
        "store",
        "day",
        least(lead("day").over(store_window) - 1, last_sale_day).alias(
            "unchanged_until"
        ),
        F.sum("change").over(store_window).alias("open_sales"),
        money.total(col("change_usd"), over=store_window).alias("open_usd"),
    )
    return (
        balances.where(col("open_sales") > 0)
        .withColumn("open_usd", money.round_to_cents(col("open_usd")))
        .withColumn("backlog_date", explode(sequence("day", "unchanged_until")))
        .select("store", "backlog_date", "open_sales", "open_usd")
    )


def aging(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the sales open as of `cutoff` with their age, using only status entries before that time."""
    cutoff_ts = times.timestamp_literal(cutoff)
    prior_entries = F.filter("status_history", lambda entry: entry["date"] < cutoff_ts)
    sales = silver.select(
        "id",
        "store",
        "financials.currency",
        "financials.raw_amount",
        prior_entries.alias("seen"),
    )
    snapshot = sales.withColumns(
        {
            "status": history.latest_status(col("seen")),
            "opened_at": array_min("seen.date"),
        }
    )
    age = col("age_days")
    return (
        block_filter_pushdown(snapshot.drop("seen"), "status", "opened_at")
        .where(col("status").isin("CREATED", "PENDING"))
        .withColumn(
            "age_days",
            integer_divide(
                times.micros_between(col("opened_at"), cutoff_ts), times.DAY
            ).cast("int"),
        )
        .withColumn(
            "age_band",
            when(age <= 1, "0-1")
            .when(age <= 7, "2-7")
            .when(age <= 30, "8-30")
            .otherwise("31+"),
        )
    )


def cohorts(silver: DataFrame) -> DataFrame:
    """Return cumulative refund rates by weeks since sale, per currency and weekly sales cohort."""
    lag_days = datediff(col("refunded_at").cast("date"), "sale_date")
    lag_weeks = when(lag_days < 0, 0).otherwise(integer_divide(lag_days, 7)).cast("int")
    cohort_window = Window.partitionBy("currency", "cohort_week")
    cumulative_refunds = F.sum("refunds").over(cohort_window.orderBy("lag_weeks"))
    return (
        dated_sales(silver)
        .groupBy(
            "currency",
            times.week_start("sale_date").alias("cohort_week"),
            lag_weeks.alias("lag_weeks"),
        )
        .agg(count("*").alias("refunds"))
        .select(
            "currency",
            "cohort_week",
            "lag_weeks",
            F.sum("refunds").over(cohort_window).alias("cohort_sales"),
            "refunds",
        )
        .where(col("lag_weeks").isNotNull())
        .withColumn("cumulative_rate", 100 * cumulative_refunds / col("cohort_sales"))
    )


def conversion_percentiles(silver: DataFrame) -> DataFrame:
    """Return the exact median and tail percentiles of hours from creation to completion, per store."""
    sales = flat_sales(silver).select(
        "store",
        (
            times.micros_between(col("created_at"), col("completed_at")) / times.HOUR
        ).alias("hours"),
    )
    converted = materialize(
        block_filter_pushdown(sales, "hours").where(col("hours") >= 0)
    )
    percentiles = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100}
    return exact_percentiles(
        converted, ["store"], "hours", percentiles
    ).withColumnRenamed("size", "conversions")


def survival_curve(silver: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of sales not yet completed after each hour, per currency.

    Sales that are still open are right-censored at the latest status timestamp in the table.
    """
    observed_until = silver.agg(F.max(array_max("status_history.date"))).scalar()
    ended_at = coalesce("completed_at", observed_until)
    hour = integer_divide(
        times.micros_between(col("created_at"), ended_at) + times.HOUR - 1, times.HOUR
    )
    currency_window = Window.partitionBy("currency")
    return (
        block_filter_pushdown(dated_sales(silver), "completed_at")
        .where(ended_at >= col("created_at"))
        .withColumn("hour", hour)
        .groupBy("currency", "hour")
        .agg(count("*").alias("ended"), count("completed_at").alias("completions"))
        .withColumn(
            "at_risk", F.sum("ended").over(currency_window.orderBy(desc("hour")))
        )
        .where(col("completions") > 0)
        .withColumn(
            "still_open",
            product(1 - col("completions") / col("at_risk")).over(
                currency_window.orderBy("hour")
            ),
        )
        .select("currency", "hour", "at_risk", "completions", "still_open")
    )
