"""Entry points for running the batch jobs against a data directory.

Jobs that write output use a new path in the shared directory and return the result read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators import staging, validation
from tillbook.operators.silver import default_batch_id
from tillbook.plans import (
    archive,
    backfill,
    data_tests,
    dictionary,
    histories,
    marts,
    upsert,
)
from tillbook.plans.consolidation import build_tested_gold
from tillbook.plans.ingest import CheckedDrop, silver_path
from tillbook.plans.reconciliation import reconcile
from tillbook.plans.refresh import IncrementalGold
from tillbook.plans.replay import replay_rejects
from tillbook.plans.star import StarSchema
from tillbook.session import run_concurrently
from tillbook.sources.storage import materialize, make_temp_path, write_table
from tillbook.sources.tables import read_table, read_tables, create_warehouse
from tillbook.sources.warehouse import Warehouse

FEED_BATCH_ID = "20260202000000"


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into a landing table and return the raw JSON alongside its parsed values."""
    landing = marts.load_landing(
        Warehouse.private(spark), read_table(spark, data_dir, "silver_sales")
    )
    return staging.describe_landing(landing)


def fct_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold KPIs per store, day and currency from the landing table."""
    return marts.build_sales_fact(
        create_warehouse(spark, data_dir, marts.LANDING, marts.RATES)
    )


def fct_sales_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold KPIs directly from silver, bypassing the landing table."""
    silver = read_table(spark, data_dir, "silver_sales")
    return marts.build_sales_fact_from_silver(
        create_warehouse(spark, data_dir, marts.RATES), silver
    )


def sales_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold local-currency revenue per store and currency from the landing table."""
    return marts.build_sales_metrics(create_warehouse(spark, data_dir, marts.LANDING))


def data_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, run all data tests and return the failure count per test."""
    _, test_result = build_tested_gold(
        create_warehouse(spark, data_dir, marts.LANDING, marts.RATES)
    )
    return test_result.report


def dq_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail not-null, uniqueness or accepted-values tests."""
    return data_tests.failing_staged_rows(
        staging.stage_sales(read_table(spark, data_dir, marts.LANDING))
    )


def dq_amount_usd_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales whose USD amount is null, zero or negative."""
    landing, rates = read_tables(spark, data_dir, marts.LANDING, marts.RATES)
    return data_tests.sales_without_dollar_value(staging.stage_sales(landing), rates)


def repair_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landing table's histories into entries, repairing those stored in the legacy non-JSON format."""
    return histories.repair_histories(
        read_table(spark, data_dir, marts.LANDING), make_temp_path(spark, "histories")
    )


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status validity intervals for each transaction in the status feed."""
    statuses = validation.feed_statuses(read_table(spark, data_dir, "status_feed"))
    return write_table(
        histories.build_status_intervals(statuses), make_temp_path(spark, "intervals")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines through silver and the landing table to gold, then reconcile the layers."""
    lines = CheckedDrop.of_lines(
        *read_tables(spark, data_dir, "sales_csv_lines", "status_csv_lines")
    )
    sales = lines.sales.drop("sku", "raw")
    statuses = lines.statuses.select("reason", *validation.LOGS.fields)
    validated = CheckedDrop(
        *run_concurrently(
            spark, lambda: materialize(sales), lambda: materialize(statuses)
        )
    )
    output = make_temp_path(spark, "load")
    warehouse = create_warehouse(spark, data_dir, marts.RATES)
    marts.load_landing(warehouse, write_table(validated.silver(), silver_path(output)))
    marts.build_sales_fact(warehouse)
    return reconcile(validation.filter_valid(validated.sales), output, warehouse)


def silver_upsert_job(
    spark: SparkSession, data_dir: str, batch_id: str = FEED_BATCH_ID
) -> DataFrame:
    """Upsert both feeds into a new version of silver and return the merge outcome of each sale."""
    inputs = read_tables(spark, data_dir, "silver_sales", "sales_feed", "status_feed")
    return upsert.merge_feeds(
        *inputs, make_temp_path(spark, "merge"), batch_id
    ).summary()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, batch_id: str = FEED_BATCH_ID
) -> DataFrame:
    """Build gold from silver, then incrementally refresh the groups affected by the feeds."""
    return _build_refreshed_gold(spark, data_dir, batch_id).read()


def gold_restatement_report(
    spark: SparkSession, data_dir: str, batch_id: str = FEED_BATCH_ID
) -> DataFrame:
    """Return the published gold metrics that the feeds changed."""
    return _build_refreshed_gold(spark, data_dir, batch_id).restatements(int(batch_id))


def _build_refreshed_gold(
    spark: SparkSession, data_dir: str, batch_id: str
) -> IncrementalGold:
    silver, *feeds = read_tables(
        spark, data_dir, "silver_sales", "sales_feed", "status_feed"
    )
    gold = IncrementalGold(
        make_temp_path(spark, "gold"), read_table(spark, data_dir, marts.RATES)
    )
    gold.build(silver)
    gold.refresh(*feeds, batch_id)
    return gold


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and revalidate the rejected sales lines, and return the outcome of each."""
    lines = validation.skip_headers(read_table(spark, data_dir, "sales_csv_lines"))
    replayed = replay_rejects(
        validation.validate_lines(lines, validation.SALES),
        make_temp_path(spark, "replay"),
    )
    return replayed.select(
        "file_name", "line_no", "outcome", "transaction_id", "amount", "currency"
    )


def silver_archive_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive silver partitioned by sale month and currency, and return control totals per partition."""
    output = make_temp_path(spark, "archive")
    archive.write_archive(read_table(spark, data_dir, "silver_sales"), output)
    return archive.describe_archive(archive.read_archive(spark, output))


def landing_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the landing table's sales into a new version of silver and return the origin of each sale."""
    inputs = read_tables(spark, data_dir, "silver_sales", marts.LANDING)
    return backfill.describe(
        backfill.backfill(
            *inputs, make_temp_path(spark, "backfill"), default_batch_id()
        )
    )


def sales_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and then the CSV lines into a star schema, and return the sales joined to their dimensions."""
    star = StarSchema(
        make_temp_path(spark, "star"), read_table(spark, data_dir, marts.RATES)
    )
    feeds = read_tables(spark, data_dir, "sales_feed", "status_feed")
    star.load(
        1,
        *map(validation.check_feed, feeds, (validation.SALES, validation.LOGS)),
        first_by=["record_id"],
    )
    validated = CheckedDrop.of_lines(
        *read_tables(spark, data_dir, "sales_csv_lines", "status_csv_lines")
    )
    star.load(2, validated.sales, validated.statuses, first_by=["file_name", "line_no"])
    return star.sales()


def warehouse_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, rebuild it from silver, and return the control totals a new reader sees in each phase."""
    warehouse = _build_warehouse(spark, data_dir)

    def snapshot_totals(phase: str) -> DataFrame:
        reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_{phase}")
        return materialize(
            dictionary.control_totals(reopened).select(lit(phase).alias("phase"), "*")
        )

    built_totals = snapshot_totals("built")
    marts.load_landing(warehouse, read_table(spark, data_dir, "silver_sales"))
    marts.stage_gold(warehouse)
    staged_totals = snapshot_totals("staged")
    marts.publish_gold(warehouse)
    return built_totals.union(staged_totals).union(snapshot_totals("published"))


def warehouse_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and document a warehouse, and return its data dictionary."""
    return dictionary.build_data_dictionary(_build_warehouse(spark, data_dir))


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.private(spark)
    for name in (marts.LANDING, marts.RATES):
        warehouse.replace(name, read_table(spark, data_dir, name))
    marts.stage_gold(warehouse)
    marts.publish_gold(warehouse)
    return warehouse
