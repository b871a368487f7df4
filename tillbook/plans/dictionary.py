"""Table and column descriptions, the data dictionary and control totals for the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tillbook.plans.data_tests import ALL_CHECKS
from tillbook.plans.marts import (
    ENRICHED,
    LANDING,
    RATES,
    SALES_FACT,
    SALES_METRICS,
    STAGED,
)
from tillbook.sources.warehouse import TableDescription, Warehouse

DICTIONARY_TABLE = "data_dictionary"

_STORE_DOCS = {"store_id": "The store that made the sale; empty if it is unknown."}
_CURRENCY_DOCS = {"currency": "The ISO code of the local money: CLP, PEN or ARS."}
_COUNT_DOCS = {
    "total_transactions": "The number of sales that have an id, refunded ones included."
}
_SALE_DOCS = {
    "transaction_id": "The id of the sale.",
    **_STORE_DOCS,
    "raw_amount": "The price paid, in local money.",
    **_CURRENCY_DOCS,
    "processed_at": "The clock reading at which a load last wrote the sale.",
    "batch_id": "The id of that load, as yyyyMMddHHmmss.",
}

DESCRIPTIONS = {
    LANDING: TableDescription(
        "The sales as they were loaded from silver, with their nested parts as text.",
        {
            "id": _SALE_DOCS["transaction_id"],
            "store": _STORE_DOCS["store_id"],
            "financials": "A JSON object with the price paid and its currency.",
            "status_history": "A JSON array of statuses and their dates; older loads wrote a printed list instead.",
            "metadata": "A JSON object with the time and the id of the load.",
        },
    ),
    RATES: TableDescription(
        "The hand-kept fixed exchange rates, one per currency.",
        {
            **_CURRENCY_DOCS,
            "rate_to_usd": "Local units for one US dollar, so dollars are the amount divided by it.",
        },
    ),
    STAGED: TableDescription(
        "Every landed row with its JSON read into typed columns; what cannot be read is null.",
        {**_SALE_DOCS, "status_history": "The history's text as it was landed."},
    ),
    ENRICHED: TableDescription(
        "Every staged sale with the lifecycle that the histories of its id tell.",
        {
            **_SALE_DOCS,
            "created_at": "The date of the earliest CREATED status.",
            "completed_at": "The date of the earliest COMPLETED status.",
            "conversion_time_hours": "The hours from creation to completion, to two decimals.",
            "is_refunded": "Whether the sale has a REFUNDED status.",
        },
    ),
    SALES_FACT: TableDescription(
        "The KPIs in US dollars per store, day and currency.",
        {
            **_STORE_DOCS,
            "sale_date": "The day on which the sales were created; null for those without a CREATED status.",
            **_CURRENCY_DOCS,
            **_COUNT_DOCS,
            "total_sales_usd": "The revenue in dollars, to the cent, refunded sales included.",
            "avg_conversion_time": "The mean hours from creation to completion, of the sales that have both.",
            "refund_rate": "The percentage of the sales that were refunded, from 0 to 100.",
            "ticket_promedio_usd": "The average ticket: the mean dollars per sale.",
        },
    ),
    SALES_METRICS: TableDescription(
        "The number of sales and the revenue in local money per store and currency.",
        {
            **_STORE_DOCS,
            **_CURRENCY_DOCS,
            **_COUNT_DOCS,
            "total_revenue": "The sum of the prices paid, in local money.",
        },
    ),
}

SOURCES = {
    STAGED: [LANDING],
    ENRICHED: [STAGED],
    SALES_FACT: [ENRICHED, RATES],
    SALES_METRICS: [STAGED],
}
_AMOUNT_COLUMNS = {
    STAGED: "raw_amount",
    ENRICHED: "raw_amount",
    SALES_FACT: "total_sales_usd",
    SALES_METRICS: "total_revenue",
}


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Store the descriptions and rebuild the data dictionary, one row per column, from the current catalog and data."""
    for name, description in DESCRIPTIONS.items():
        warehouse.describe(name, description)
    return warehouse.replace(
        DICTIONARY_TABLE,
        reduce(
            DataFrame.union,
            (_profile_relation(warehouse, name) for name in DESCRIPTIONS),
        ),
    )


def _profile_relation(warehouse: Warehouse, name: str) -> DataFrame:
    """Profile all columns of a relation in a single scan."""
    relation = warehouse.table(name)
    description = warehouse.spark.catalog.getTable(
        warehouse.qualified(name)
    ).description
    entries = []
    for position, column in enumerate(relation.schema, start=1):
        tests = sorted(
            check.test
            for check in ALL_CHECKS
            if (check.model, check.column) == (name, column.name)
        )
        entry = {
            "relation": name,
            "column_name": column.name,
            "position": position,
            "data_type": column.dataType.simpleString(),
            "relation_description": description,
            "column_description": column.metadata.get("comment"),
            "depends_on": ",".join(SOURCES.get(name, [])),
            "tests": ",".join(tests),
            "row_count": count("*"),
            "null_rows": count_if(col(column.name).isNull()),
        }
        entries.append(
            struct(*(lit(value).alias(field) for field, value in entry.items()))
        )
    return relation.agg(array(*entries).alias("entries")).select(inline("entries"))


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the type, row count and total amount (where applicable) of each currently published relation."""

    def compute_totals(name: str) -> DataFrame:
        relation = warehouse.table(name)
        is_view = (
            warehouse.spark.catalog.getTable(warehouse.qualified(name)).tableType
            == "VIEW"
        )
        total = (
            F.sum(_AMOUNT_COLUMNS[name])
            if name in _AMOUNT_COLUMNS
            else lit(None).cast("double")
        )
        return relation.agg(
            lit(name), lit("view" if is_view else "table"), count("*"), total
        )

    return reduce(DataFrame.union, map(compute_totals, DESCRIPTIONS)).toDF(
        "relation", "kind", "row_count", "total"
    )
