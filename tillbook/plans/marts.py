"""Load the warehouse and build its gold tables. Every step is a full refresh of its table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first

from tillbook import schemas
from tillbook.operators import facts, kpis, staging
from tillbook.operators.sizes import repartition_if_small
from tillbook.plans import views
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

LANDING = "raw_sales"
RATES = "ref_exchange_rates"
STAGED = "stg_sales"
ENRICHED = "int_sales_enriched"
SALES_FACT = "fct_sales"
SALES_METRICS = "sales_metrics"


def load_landing(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Load silver into the landing table, serializing nested columns as JSON."""
    return warehouse.replace(LANDING, staging.to_landing(silver))


def seed_rates(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Load the hand-kept file `currency,rate_to_usd` as it is; judging the rates is left to the data tests.

    A line that does not fit the types fails the load before the stored rates are touched.
    """
    reader = warehouse.spark.read.options(
        header=True, enforceSchema=False, multiLine=True, escape='"', nullValue="\\N"
    )
    return warehouse.replace(
        RATES, reader.csv(csv_path, schemas.RATES_SCHEMA, mode="FAILFAST")
    )


def create_views(warehouse: Warehouse) -> None:
    """Create the staged and enriched sales views, which always reflect the current landing table."""
    warehouse.define_view(STAGED, views.staged_sales_sql("{{" + LANDING + "}}"))
    warehouse.define_view(ENRICHED, views.enriched_sales_sql("{{" + STAGED + "}}"))


def enriched_sales(warehouse: Warehouse) -> DataFrame:
    """Compute the enriched columns for gold and the data tests in one scan. Materialize the result if both read it."""
    staged = staging.stage_sales(repartition_if_small(warehouse.table(LANDING)))
    return staging.enrich_sales(staged.drop("processed_at", "batch_id"))


def build_sales_fact(
    warehouse: Warehouse, enriched: DataFrame | None = None
) -> DataFrame:
    """Write the KPIs per store, day and currency, and create the upstream views.

    Returns the KPIs sorted by date and USD sales, both descending.
    """
    fact, _ = run_concurrently(
        warehouse.spark,
        lambda: _publish_sales_fact(
            warehouse, enriched_sales(warehouse) if enriched is None else enriched
        ),
        lambda: create_views(warehouse),
    )
    return fact


def build_sales_fact_from_silver(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Build the sales fact from silver without the JSON round trip, in one scan and one shuffle of aggregates."""
    return _publish_sales_fact(warehouse, facts.as_enriched(facts.from_silver(silver)))


def _publish_sales_fact(warehouse: Warehouse, enriched: DataFrame) -> DataFrame:
    fact = warehouse.replace(
        SALES_FACT, kpis.sales_kpis(enriched, warehouse.table(RATES))
    )
    return fact.orderBy(
        desc_nulls_first("sale_date"), desc_nulls_first("total_sales_usd")
    )


def build_sales_metrics(warehouse: Warehouse) -> DataFrame:
    """Write local-currency revenue per store and currency, and return it sorted by revenue descending."""
    return warehouse.replace(SALES_METRICS, _local_revenue(warehouse)).orderBy(
        desc_nulls_first("total_revenue")
    )


def stage_gold(warehouse: Warehouse) -> None:
    """Stage new versions of both gold tables. Readers see the previous versions until `publish_gold` is called."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            SALES_FACT,
            kpis.sales_kpis(enriched_sales(warehouse), warehouse.table(RATES)),
        ),
        lambda: warehouse.stage(SALES_METRICS, _local_revenue(warehouse)),
        lambda: create_views(warehouse),
    )


def publish_gold(warehouse: Warehouse) -> None:
    for name in (SALES_FACT, SALES_METRICS):
        warehouse.publish(name)


def _local_revenue(warehouse: Warehouse) -> DataFrame:
    return kpis.local_revenue(staging.stage_sales(warehouse.table(LANDING)))
