"""Entry points that run each model on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    assortment,
    forecast,
    outcomes,
    predictions,
    sampling,
    segments,
    spend_index,
    unusual,
)
from tillbook.sources.tables import read_table, read_tables

FIRST_SCORED_DAY = date(2025, 12, 1)
ASSORTMENT_KNOWN_UNTIL = datetime(2026, 1, 26)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 sales per store, with sampling weights."""
    return sampling.stratified_sample(read_table(spark, data_dir, "silver_sales"))


def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stores with the most similar product mix for each store."""
    return assortment.find_peer_stores(read_table(spark, data_dir, "sales_feed"))


def store_sku_recommendations(
    spark: SparkSession, data_dir: str, known_until: datetime = ASSORTMENT_KNOWN_UNTIL
) -> DataFrame:
    """Recommend ten products for each store that it has not yet sold but is likely to sell."""
    return assortment.recommend(read_table(spark, data_dir, "sales_feed"), known_until)


def status_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probabilities of eventual completion and of eventual refund, per store and status."""
    return outcomes.outcome_probabilities(read_table(spark, data_dir, "silver_sales"))


def store_spend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an index of each store's revenue per sale, adjusted for product mix."""
    return spend_index.spend_index(
        *read_tables(spark, data_dir, "sales_feed", "ref_exchange_rates")
    )


def refund_risk_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on sales before `first_scored_day` and predict the refund probability of sales on or after it."""
    return predictions.refund_risk(
        *_read_silver_and_rates(spark, data_dir), first_scored_day
    )


def conversion_time_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on sales before `first_scored_day` and predict the hours to completion of sales on or after it."""
    return predictions.conversion_time(
        *_read_silver_and_rates(spark, data_dir), first_scored_day
    )


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's daily sales count forecast on the latest two weeks, returning forecasts and actuals."""
    return forecast.backtest(read_table(spark, data_dir, "silver_sales"))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by ticket size, refunds, completion and trading hours."""
    return segments.segment_stores(*_read_silver_and_rates(spark, data_dir))


def unusual_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined anomaly score for each sale's amount, hour and history."""
    return unusual.score_sales(*_read_silver_and_rates(spark, data_dir))


def _read_silver_and_rates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "silver_sales", "ref_exchange_rates")
