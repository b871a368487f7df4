"""Data quality tests for the warehouse models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators import checks, staging
from tillbook.plans.marts import ENRICHED, RATES, SALES_FACT, STAGED, enriched_sales
from tillbook.schemas import CURRENCIES
from tillbook.sources.storage import materialize
from tillbook.sources.warehouse import Warehouse

REPORT_TABLE = "data_test_report"

STAGING_CHECKS = (
    *checks.not_null(STAGED, "transaction_id", "store_id", "raw_amount", "currency"),
    checks.unique(STAGED, "transaction_id"),
    checks.accepted_values(STAGED, "currency", CURRENCIES),
)

POSITIVE_USD_CHECK = checks.positive(ENRICHED, "amount_usd")

ALL_CHECKS = (
    *STAGING_CHECKS,
    *checks.not_null(ENRICHED, "transaction_id", "is_refunded"),
    checks.unique(ENRICHED, "transaction_id"),
    POSITIVE_USD_CHECK,
    *checks.not_null(
        SALES_FACT, "store_id", "sale_date", "total_sales_usd", "total_transactions"
    ),
    *checks.not_null(RATES, "currency", "rate_to_usd"),
    checks.unique(RATES, "currency"),
    checks.accepted_values(RATES, "currency", CURRENCIES),
)


@dataclass(frozen=True)
class Verdict:
    """The stored report, with one row per test, and whether all tests passed."""

    report: DataFrame
    passed: bool


def run_data_tests(warehouse: Warehouse, enriched: DataFrame | None = None) -> Verdict:
    """Run all tests without stopping on failures, and write the report.

    The materialized `enriched` DataFrame has one row per staged sale and includes all tested staging columns,
    so it is used to test both the staged and enriched models.
    """
    enriched = materialize(enriched_sales(warehouse)) if enriched is None else enriched
    rates = warehouse.table(RATES)
    models = {
        STAGED: enriched,
        ENRICHED: staging.with_amount_usd(enriched, rates),
        SALES_FACT: warehouse.table(SALES_FACT),
        RATES: rates,
    }
    report = warehouse.replace(REPORT_TABLE, checks.count_failures(models, ALL_CHECKS))
    return Verdict(report, report.where(~col("passed")).isEmpty())


def failing_staged_rows(staged: DataFrame) -> DataFrame:
    """Return the failing staged rows for remediation, with each row repeated once per failed test."""
    projected = staged.select(
        "transaction_id", "store_id", "raw_amount", "currency", "batch_id"
    )
    return checks.failing_rows(projected, STAGING_CHECKS)


def sales_without_dollar_value(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the staged sales whose USD amount is null, zero or negative."""
    converted = staging.with_amount_usd(
        staged.select("transaction_id", "raw_amount", "currency"), rates
    )
    return converted.where(POSITIVE_USD_CHECK.suspects_row())
