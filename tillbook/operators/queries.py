"""Read-only queries that run the parsing, validation and staging steps on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import staging
from tillbook.operators.sizes import repartition_if_small
from tillbook.operators.validation import (
    LOGS,
    SALES,
    Source,
    validate_lines,
    parse_lines,
    skip_headers,
)
from tillbook.sources.tables import read_table


def parse_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sales line into five string fields and a `parsed` flag."""
    return _parse_source_lines(read_table(spark, data_dir, "sales_csv_lines"), SALES)


def parse_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each status line into three string fields and a `parsed` flag."""
    return _parse_source_lines(read_table(spark, data_dir, "status_csv_lines"), LOGS)


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line as a cleaned, typed record, or with the first validation rule it fails."""
    return _validate_source_lines(read_table(spark, data_dir, "sales_csv_lines"), SALES)


def validate_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status line as a cleaned, typed record, or with the first validation rule it fails."""
    return _validate_source_lines(read_table(spark, data_dir, "status_csv_lines"), LOGS)


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing table's JSON into typed columns."""
    return staging.stage_sales(read_table(spark, data_dir, "raw_sales"))


def int_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged sales with creation and completion timestamps, conversion time in hours and a refund flag."""
    return staging.enrich_sales(
        staging.stage_sales(
            repartition_if_small(read_table(spark, data_dir, "raw_sales"))
        )
    )


def sales_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert enriched sales to USD at the fixed exchange rates and add the sale date."""
    rates = read_table(spark, data_dir, "ref_exchange_rates")
    return staging.convert_sales(int_sales_enriched(spark, data_dir), rates)


def _parse_source_lines(lines: DataFrame, source: Source) -> DataFrame:
    return parse_lines(skip_headers(lines), source).select(
        "file_name", "line_no", "parsed", *source.fields
    )


def _validate_source_lines(lines: DataFrame, source: Source) -> DataFrame:
    return validate_lines(skip_headers(lines), source).select(
        "file_name", "line_no", "reason", *source.fields
    )
