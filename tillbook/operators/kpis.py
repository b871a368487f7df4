"""Gold KPIs per store, day and currency.

Sales are first aggregated into totals, from which the KPIs are derived. The totals are exact counts
and sums, so a changed sale can be retracted from one group and added to another without rereading
any other sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, rint

from tillbook.functions import money
from tillbook.functions.columns import built_once
from tillbook.operators.rates import with_rate

GROUP_KEYS = ("store_id", "sale_date", "currency")
KPI_COLUMNS = (
    "total_transactions",
    "total_sales_usd",
    "avg_conversion_time",
    "refund_rate",
    "ticket_promedio_usd",
)

_COUNT_COLUMNS = (
    "total_transactions",
    "priced",
    "converted",
    "hundredths_of_hours",
    "refunded",
)

KPIS_WITH_TOTALS_SCHEMA = f"""
    store_id string, sale_date date, currency string, total_transactions bigint,
    total_sales_usd double, avg_conversion_time double, refund_rate double, ticket_promedio_usd double,
    priced bigint, converted bigint, hundredths_of_hours bigint, refunded bigint, local_total {money.SCHEMA}
"""


def aggregate_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched sales into totals per store, day and currency."""
    return aggregate_signed_totals(enriched.withColumn("sign", lit(1)))


def aggregate_signed_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched sales into net totals, adding rows with `sign` 1 and subtracting rows with `sign` -1."""
    return enriched.groupBy(
        "store_id", col("created_at").cast("date").alias("sale_date"), "currency"
    ).agg(*_signed_sum_exprs())


@built_once
def _signed_sum_exprs() -> list[Column]:
    sign = col("sign")
    hours = col("conversion_time_hours")
    counts = {
        "total_transactions": col("transaction_id").isNotNull(),
        "priced": col("raw_amount").isNotNull(),
        "converted": hours.isNotNull(),
        "hundredths_of_hours": coalesce(rint(hours * 100), lit(0)),
        "refunded": col("is_refunded"),
    }
    return [
        *(
            F.sum(sign * count.cast("bigint")).alias(name)
            for name, count in counts.items()
        ),
        money.total(money.of(sign * col("raw_amount"))).alias("local_total"),
    ]


def merge_totals(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    combined = existing.select(deltas.columns).unionByName(deltas)
    return combined.groupBy(*GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        money.total(col("local_total")).alias("local_total"),
    )


def drop_zero_deltas(deltas: DataFrame) -> DataFrame:
    """Drop groups on which a batch of changes has no net effect."""
    measure_cols = [*_COUNT_COLUMNS, "local_total.exact", "local_total.rest"]
    return deltas.where(greatest(*(col(name) != 0 for name in measure_cols)))


def with_kpis(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the KPI columns. Each group has one currency, so rates are joined to the totals rather than to every sale."""
    usd, avg_ticket, kpis = _build_kpi_exprs()
    converted = (
        with_rate(totals, rates).withColumn("usd", usd).withColumn("ticket", avg_ticket)
    )
    return converted.withColumns(kpis).drop("rate_to_usd", "usd", "ticket")


@built_once
def _build_kpi_exprs() -> tuple[Column, Column, dict[str, Column]]:
    kpis = {
        "total_sales_usd": money.round_to_cents(col("usd")),
        "avg_conversion_time": money.divide_hundredths(
            col("hundredths_of_hours"), col("converted")
        ),
        "refund_rate": money.percentage(col("refunded"), col("total_transactions")),
        "ticket_promedio_usd": money.round_to_cents(col("ticket")),
    }
    return (
        money.divide(col("local_total"), col("rate_to_usd")),
        money.divide(col("usd"), col("priced")),
        kpis,
    )


def sales_kpis(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute USD revenue, conversion time, refund rate and average ticket. Refunded sales still count as revenue."""
    return with_kpis(aggregate_totals(enriched), rates).select(
        *GROUP_KEYS, *KPI_COLUMNS
    )


def local_revenue(staged: DataFrame) -> DataFrame:
    """Compute the transaction count and local-currency revenue per store and currency."""
    totals = staged.groupBy("store_id", "currency").agg(
        F.count("transaction_id").alias("total_transactions"),
        money.total(money.of(col("raw_amount"))).alias("total_revenue"),
    )
    return totals.withColumn(
        "total_revenue", money.to_unrounded_double(col("total_revenue"))
    )
