"""USD revenue reports on silver sales, by store and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    hour,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    trunc,
    try_divide,
    unix_date,
    weekday,
)

from tillbook.functions import money, times
from tillbook.operators.ranking import top_per_group
from tillbook.operators.rates import (
    aggregate_usd_totals,
    to_usd,
    usable_rates,
    with_dated_rate,
)
from tillbook.operators.silver import dated_sales, flat_sales, priced_sales
from tillbook.sources.storage import materialize


def at_dated_rates(
    silver: DataFrame, rate_history: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each sale to USD at both the rate effective on its sale date and the fixed rate."""
    sales = flat_sales(silver).withColumn("sale_date", col("created_at").cast("date"))
    return (
        with_dated_rate(sales, rate_history)
        .join(usable_rates(rates), "currency", "left")
        .select(
            "id",
            "currency",
            "sale_date",
            "rate_date",
            to_usd("raw_amount", "dated_rate").alias("usd_dated"),
            to_usd("raw_amount").alias("usd_fixed"),
        )
    )


def rollup(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute KPIs per currency, store and month, with subtotals.

    Sales are pre-aggregated so that only daily totals are expanded to the four rollup levels.
    """
    daily_totals = (
        priced_sales(silver, rates)
        .groupBy("currency", "store", "sale_date")
        .agg(
            count("*").alias("sales"),
            F.sum("usd").alias("usd"),
            count_if("is_refunded").alias("refunds"),
        )
        .withColumn("month", trunc("sale_date", "month"))
    )
    level = lit(["month", "store", "currency", "total"])[bit_count(grouping_id())]
    totals = daily_totals.rollup("currency", "store", "month").agg(
        F.sum("sales").alias("transactions"),
        count_distinct("sale_date").alias("active_days"),
        F.sum("usd").alias("total_usd"),
        (F.sum("usd") / F.sum("sales")).alias("ticket_usd"),
        (100 * F.sum("refunds") / F.sum("sales")).alias("refund_rate"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def rolling_sales(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily revenue per store with rolling seven-calendar-day and month-to-date totals."""
    date_window = Window.partitionBy("store").orderBy(unix_date("sale_date"))
    month_window = Window.partitionBy("store", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    return (
        priced_sales(silver, rates)
        .groupBy("store", "sale_date")
        .agg(count("*").alias("transactions"), F.sum("usd").alias("day_usd"))
        .withColumn("usd_7d", F.sum("day_usd").over(date_window.rangeBetween(-6, 0)))
        .withColumn("month_to_date_usd", F.sum("day_usd").over(month_window))
    )


def weekly_growth(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each store's weekly revenue with its previous calendar week and the chain-wide total."""
    weekly_totals = materialize(
        priced_sales(silver, rates)
        .groupBy("store", times.week_start("sale_date").alias("week_start"))
        .agg(F.sum("usd").alias("week_usd"))
    )
    # Safe to broadcast: one row per calendar week, regardless of the number of stores.
    chain_totals = broadcast(
        weekly_totals.groupBy("week_start").agg(F.sum("week_usd").alias("chain_usd"))
    )
    prev_week_window = (
        Window.partitionBy("store")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_totals.withColumn(
            "previous_usd", coalesce(F.sum("week_usd").over(prev_week_window), lit(0.0))
        )
        .join(chain_totals, "week_start")
        .select(
            "store",
            "week_start",
            "week_usd",
            "previous_usd",
            try_divide("week_usd", "previous_usd").alias("growth_ratio"),
            try_divide("week_usd", "chain_usd").alias("chain_share"),
        )
    )


def top_stores(silver: DataFrame, rates: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` stores by revenue, excluding unknown stores and breaking ties by name."""
    sales = priced_sales(silver.where(col("store") != ""), rates)
    totals = aggregate_usd_totals(
        sales,
        ["sale_date", "store"],
        {"transactions": lit(1)},
        {"usd": col("raw_amount")},
    )
    rounded = totals.withColumn("total_usd", money.round_to_cents(col("usd")))
    ranked = top_per_group(rounded, ["sale_date"], [desc("total_usd"), "store"], top_n)
    return ranked.select("sale_date", "rank", "store", "transactions", "total_usd")


def net_revenue(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute net revenue per store and day as gross sales minus the refunds paid that day."""
    booking = posexplode(array("sale_date", "refund_date")).alias(
        "refund", "booking_date"
    )
    bookings = (
        priced_sales(silver, rates)
        .withColumn("refund_date", col("refunded_at").cast("date"))
        .select("store", "rate_to_usd", "raw_amount", booking)
        .where(col("booking_date").isNotNull())
    )
    refund_flag = col("refund")
    amount = col("raw_amount")
    totals = aggregate_usd_totals(
        bookings,
        ["store", "booking_date"],
        counts={"sales": 1 - refund_flag, "refunds": refund_flag},
        amounts={"gross": (1 - refund_flag) * amount, "refunded": refund_flag * amount},
    )
    gross = col("gross")
    refunded = col("refunded")
    return totals.withColumns(
        {
            "gross_usd": money.round_to_cents(gross),
            "refunded_usd": money.round_to_cents(refunded),
            "net_usd": money.round_to_cents(money.subtract(gross, refunded)),
        }
    ).drop("gross", "refunded")


def compute_hourly_demand(silver: DataFrame) -> DataFrame:
    """Compute each store's sales distribution by weekday (1 is Monday) and hour, and flag its peak hour."""
    store_window = Window.partitionBy("store")
    return (
        dated_sales(silver)
        .groupBy(
            "store",
            (weekday("sale_date") + 1).alias("weekday"),
            hour("created_at").alias("hour"),
        )
        .agg(count("*").alias("sales"))
        .withColumn("store_share", col("sales") / F.sum("sales").over(store_window))
        .withColumn(
            "is_peak",
            row_number().over(store_window.orderBy(desc("sales"), "weekday", "hour"))
            == 1,
        )
    )


def estimate_ticket_quantiles(
    silver: DataFrame, rates: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate ticket size quantiles per currency, both by month and across all months.

    The relative rank error is at most 1/`accuracy`.
    """
    quantiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    estimates = percentile_approx("usd", list(quantiles.values()), accuracy)
    return (
        priced_sales(silver, rates)
        .withColumn("month", trunc("sale_date", "month"))
        .groupingSets([["currency", "month"], ["currency"]], "currency", "month")
        .agg(
            count("*").alias("sales"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
