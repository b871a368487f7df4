"""Report entry points that read their input tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import (
    anomalies,
    deliveries,
    feeds,
    lifecycle,
    products,
    revenue,
    upkeep,
)
from tillbook.sources.storage import make_temp_path, write_table
from tillbook.sources.tables import read_table, read_tables

MONTH_END_CLOSE = datetime(2025, 12, 1)


def file_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, valid and rejected lines in each delivered file."""
    return deliveries.line_accounting(
        *read_tables(spark, data_dir, "sales_csv_lines", "status_csv_lines")
    )


def reject_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected lines by delivery date, source and validation rule."""
    return deliveries.reject_trend(
        *read_tables(spark, data_dir, "sales_csv_lines", "status_csv_lines")
    )


def orphan_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid statuses that are excluded from silver because they have no matching valid sale."""
    return deliveries.find_orphan_transactions(
        *read_tables(spark, data_dir, "sales_csv_lines", "status_csv_lines")
    )


def cross_day_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per delivery date, statuses that a daily load would drop because their sale arrived on another day."""
    return deliveries.statuses_across_drops(
        *read_tables(spark, data_dir, "sales_csv_lines", "status_csv_lines")
    )


def conflicting_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and the line that silver retains after deduplication."""
    return deliveries.find_duplicate_sales(
        read_table(spark, data_dir, "sales_csv_lines")
    )


def landing_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaired and unparseable landing rows per batch to identify batches that need reloading."""
    return upkeep.count_malformed_landing_rows(read_table(spark, data_dir, "raw_sales"))


def sku_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that differ only in case or punctuation and may split a single product's metrics."""
    return upkeep.find_sku_variants(read_table(spark, data_dir, "sales_feed"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feeds' string columns for nulls, blanks, padding, lengths and dominant values."""
    return feeds.profile_columns(
        {
            name: read_table(spark, data_dir, name)
            for name in ("sales_feed", "status_feed")
        }
    )


def feed_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status arrival latency, which indicates when a day's KPIs become reliable."""
    return feeds.arrival_delay(read_table(spark, data_dir, "status_feed"))


def approx_noisy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction IDs that are hot keys in the status feed."""
    return feeds.find_hot_transactions(read_table(spark, data_dir, "status_feed"))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver sales with a missing or invalid status history."""
    return anomalies.find_invalid_histories(read_table(spark, data_dir, "silver_sales"))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that appear to be the same purchase charged again under a new ID."""
    return anomalies.find_double_charges(read_table(spark, data_dir, "silver_sales"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amount is an outlier for the product."""
    return anomalies.find_amount_outliers(read_table(spark, data_dir, "sales_feed"))


def store_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store reported no sales."""
    return anomalies.find_reporting_gaps(read_table(spark, data_dir, "silver_sales"))


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a store's sales deviate sharply from the preceding four weeks."""
    return anomalies.find_daily_anomalies(read_table(spark, data_dir, "silver_sales"))


def sales_at_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale to USD at both the rate effective on its sale date and the fixed rate."""
    tables = read_tables(
        spark, data_dir, "silver_sales", "exchange_rate_history", "ref_exchange_rates"
    )
    return revenue.at_dated_rates(*tables)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, average ticket size and refund rate per store and month, with subtotals."""
    return revenue.rollup(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store with rolling seven-day and month-to-date totals."""
    return revenue.rolling_sales(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def store_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's weekly revenue with its previous week and the chain-wide total."""
    return revenue.weekly_growth(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def top_stores_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by USD revenue for each day."""
    return revenue.top_stores(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue, booking refunds on the day they were paid."""
    return revenue.net_revenue(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales distribution by weekday and hour."""
    return revenue.compute_hourly_demand(read_table(spark, data_dir, "silver_sales"))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket size per currency and month."""
    return revenue.estimate_ticket_quantiles(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def top_skus_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by USD revenue for each store."""
    return products.top_products(
        *read_tables(spark, data_dir, "sales_feed", "ref_exchange_rates")
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative share of revenue."""
    return products.abc_classes(
        *read_tables(spark, data_dir, "sales_feed", "ref_exchange_rates")
    )


def sku_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completions and refunds per product."""
    return products.refund_rates(
        *read_tables(spark, data_dir, "sales_feed", "status_feed")
    )


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly sketches of the products sold and use them to estimate distinct SKUs per store."""
    sketches = products.weekly_sketches(read_table(spark, data_dir, "sales_feed"))
    return products.estimate_distinct_products(
        write_table(sketches, make_temp_path(spark, "product-sketches"))
    )


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales per store that progress from created to completed to refunded."""
    return lifecycle.funnel(read_table(spark, data_dir, "silver_sales"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and their durations."""
    return lifecycle.transitions(read_table(spark, data_dir, "silver_sales"))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of open sales per store and day."""
    return lifecycle.open_backlog(
        *read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
    )


def open_sales_aging(
    spark: SparkSession, data_dir: str, cut_off: datetime = MONTH_END_CLOSE
) -> DataFrame:
    """Return the sales that were open at the month-end close `cut_off`, with their age."""
    return lifecycle.aging(read_table(spark, data_dir, "silver_sales"), cut_off)


def refund_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative refunds by week for each weekly sales cohort."""
    return lifecycle.cohorts(read_table(spark, data_dir, "silver_sales"))


def conversion_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of creation-to-completion time per store."""
    return lifecycle.conversion_percentiles(read_table(spark, data_dir, "silver_sales"))


def conversion_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of sales not yet completed after each hour, treating open sales as censored."""
    return lifecycle.survival_curve(read_table(spark, data_dir, "silver_sales"))


def amount_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each store for distribution drift between incoming and stored amounts."""
    return feeds.amount_drift(
        *read_tables(spark, data_dir, "silver_sales", "sales_feed")
    )
