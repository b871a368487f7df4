"""Conversion of local currency amounts to US dollars. Rates are expressed in local units per dollar."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    max_by,
    sequence,
    try_divide,
    when,
)

from tillbook.functions import money
from tillbook.operators.skew import join_lookup
from tillbook.schemas import CURRENCIES
from tillbook.sources.storage import make_temp_path, write_table


def with_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_to_usd` by exact match on currency, or null if there is no match. Accepts unvalidated currencies."""
    return join_lookup(df, rates, ["currency"], "left")


def usable_rates(rates: DataFrame) -> DataFrame:
    """Return the positive rates for supported currencies, broadcast because there are at most three rows."""
    return broadcast(
        rates.where(col("currency").isin(*CURRENCIES) & (col("rate_to_usd") > 0))
    )


def to_usd(amount_col: str, rate_col: str = "rate_to_usd") -> Column:
    """Convert an amount to USD without rounding. Return null if the rate is missing or zero."""
    return try_divide(amount_col, col(rate_col).cast("double"))


def with_usd(sales: DataFrame, rates: DataFrame, amount_col: str) -> DataFrame:
    """Add `rate_to_usd` and `usd` to validated sales, dropping those without a positive rate."""
    return sales.join(usable_rates(rates), "currency").withColumn(
        "usd", to_usd(amount_col)
    )


def aggregate_usd_totals(
    sales: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum `counts` and local currency `amounts` per group, converting the amounts to exact decimal USD.

    Amounts are pre-aggregated by rate, so there is one decimal division per group and rate, not per sale.
    """
    totals_by_rate = sales.groupBy(*keys, "rate_to_usd").agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        *(
            money.total(money.of(amount)).alias(name)
            for name, amount in amounts.items()
        ),
    )
    converted = totals_by_rate.withColumns(
        {name: money.divide(col(name), col("rate_to_usd")) for name in amounts}
    )
    return converted.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts),
        *(money.total(col(name)).alias(name) for name in amounts),
    )


def with_dated_rate(sales: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Add the `dated_rate` in effect on each `sale_date`, and its effective date as `rate_date`.

    Rates for the three supported currencies are forward-filled into a daily calendar, which turns
    the as-of join into an equi-join. Sales after a currency's latest rate date use that date as the join key.
    """
    rate_versions = (
        rate_history.dropna()
        .where(col("currency").isin(*CURRENCIES) & (col("rate_to_usd") > 0))
        .groupBy("currency", col("valid_from").alias("rate_date"))
        .agg(max_by("rate_to_usd", "revision_id").alias("dated_rate"))
    )
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = rate_versions.withColumn(
        "last_day", coalesce(next_rate_date - 1, "rate_date")
    ).select(
        "currency",
        "rate_date",
        "dated_rate",
        explode(sequence("rate_date", "last_day")).alias("day"),
    )
    # One outlier date makes the calendar far larger than the history. Unlike a checkpoint, a table has size statistics.
    calendar = write_table(
        daily_rates, make_temp_path(sales.sparkSession, "rate-calendar")
    )
    latest_dates = broadcast(
        calendar.groupBy("currency").agg(F.max("day").alias("newest"))
    )
    lookup_date = when(col("sale_date") > col("newest"), col("newest")).otherwise(
        col("sale_date")
    )
    keyed_sales = sales.join(latest_dates, "currency", "left").withColumn(
        "day", lookup_date
    )
    return join_lookup(keyed_sales, calendar, ["currency", "day"], "left").drop(
        "newest", "day"
    )
