"""End-to-end daily pipeline: CSV ingestion, silver, the landing table, gold and data tests."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from tillbook.operators.silver import default_batch_id
from tillbook.plans import marts
from tillbook.plans.data_tests import Verdict, run_data_tests
from tillbook.plans.ingest import ingest, read_silver, silver_path
from tillbook.sources import storage
from tillbook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Patience:
    """Retry and polling settings for pipeline stages. Durations are in seconds."""

    retries: int = 3
    retry_delay: float = 120
    silver_timeout: float = 120
    silver_poll: float = 10

    def attempt(self, stage: Callable[..., Result], *args) -> Result:
        _log.info("Starting %s", stage.__name__)
        for _ in range(self.retries):
            try:
                return stage(*args)
            except Exception:
                _log.warning(
                    "%s failed; trying again in %s s",
                    stage.__name__,
                    self.retry_delay,
                    exc_info=True,
                )
                time.sleep(self.retry_delay)
        return stage(*args)


@dataclass(frozen=True)
class Consolidation:
    batch_id: str
    gold: DataFrame
    tests: Verdict


def build_tested_gold(warehouse: Warehouse) -> tuple[DataFrame, Verdict]:
    """Build the gold KPIs and run the data tests, parsing the landing table once for both."""
    enriched = storage.materialize(marts.enriched_sales(warehouse))
    return marts.build_sales_fact(warehouse, enriched), run_data_tests(
        warehouse, enriched
    )


def consolidate(
    warehouse: Warehouse,
    sales_path: str,
    status_path: str,
    output: str,
    batch_id: str | None = None,
    patience: Patience = Patience(),
) -> Consolidation:
    """Load one batch into a warehouse with seeded exchange rates, writing silver and the audit to `output`.

    Each stage reads the previous stage's committed output and overwrites its own, so an interrupted
    run is safe to restart. Data test failures are reported but do not roll back gold.
    """
    spark = warehouse.spark
    silver_dir = silver_path(output)
    batch_id = batch_id or default_batch_id()
    if not warehouse.has(marts.RATES):
        raise LookupError(
            f"{warehouse.location} holds no exchange rates; seed them first"
        )

    patience.attempt(ingest, spark, sales_path, status_path, output, batch_id)
    patience.attempt(
        storage.await_complete,
        spark,
        silver_dir,
        patience.silver_timeout,
        patience.silver_poll,
    )
    patience.attempt(marts.load_landing, warehouse, read_silver(spark, output))
    gold, test_result = patience.attempt(build_tested_gold, warehouse)

    if not test_result.passed:
        _log.warning("Batch %s was loaded, but some data tests failed", batch_id)
    return Consolidation(batch_id, gold, test_result)
