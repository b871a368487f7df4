"""Star schema for BI tools: a transaction-grain sales fact table with store and product dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.ranking import first_per_key
from tillbook.operators.rates import to_usd, with_rate
from tillbook.operators.skew import join_lookup
from tillbook.operators.validation import filter_rejected, filter_valid
from tillbook.session import run_concurrently
from tillbook.sources.storage import materialize
from tillbook.sources.versioned import BatchLog, KeyedTable

_FACT_SCHEMA = """
    transaction_id string, load_no int, store_key bigint, product_key bigint, sale_date date, currency string,
    amount_usd double
"""


class Dimension(BatchLog):
    """Dimension table that maps each distinct `value` to a stable surrogate `key`."""

    def __init__(self, spark: SparkSession, path: str, key: str, value: str):
        super().__init__(spark, path, f"{key} bigint, {value} string")
        self.key = key
        self.value = value

    def extend(self, load_no: int, sales: DataFrame) -> None:
        """Append new values, assigning surrogate keys in sorted order after the current maximum key."""
        existing = self.read(before=load_no)
        new_values = materialize(
            sales.select(self.value).distinct().join(existing, self.value, "left_anti")
        )
        numbered = (
            OrderedGroups.of(new_values, [], [self.value]).row_number("number").rows()
        )
        max_key = existing.agg(F.max(self.key)).first()[0] or 0
        self.append(load_no, numbered.withColumn(self.key, col("number") + max_key))


class StarSchema:
    """Incrementally loaded sales fact and dimension tables.

    Load numbers must increase. Writes are idempotent per load, so an interrupted or completed load can be rerun.
    """

    def __init__(self, path: str, rates: DataFrame):
        self.spark = spark = rates.sparkSession
        self.rates = rates
        self.stores = Dimension(spark, f"{path}/dim_store", "store_key", "store_id")
        self.products = Dimension(spark, f"{path}/dim_product", "product_key", "sku")
        self.facts = KeyedTable(
            spark, f"{path}/fact_sale", _FACT_SCHEMA, ["transaction_id"]
        )
        self.creations = BatchLog(
            spark, f"{path}/creations", "transaction_id string, created_on date"
        )
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", "source string, reason string, raw string"
        )

    def load(
        self,
        load_no: int,
        sales: DataFrame,
        statuses: DataFrame,
        first_by: Sequence[str],
    ) -> None:
        """Load validated sales and statuses, keeping the first sale in `first_by` order for each new transaction ID.

        The sale date comes from the earliest CREATED status across all loads, so a load may backdate existing sales.
        """
        sales, statuses = run_concurrently(
            self.spark, lambda: materialize(sales), lambda: materialize(statuses)
        )
        existing_facts = self.facts.read(before=load_no)
        new_sales = first_per_key(filter_valid(sales), ["transaction_id"], first_by)
        new_sales = materialize(
            new_sales.join(existing_facts, "transaction_id", "left_anti")
        )
        created = statuses.where(col("status_name") == "CREATED").withColumn(
            "created_on", to_date("status_date")
        )
        run_concurrently(
            self.spark,
            lambda: self.stores.extend(load_no, new_sales),
            lambda: self.products.extend(load_no, new_sales),
            lambda: self.creations.append(load_no, _earliest_creation_dates(created)),
            lambda: self.quarantine.append(
                load_no, filter_rejected(sales).unionByName(filter_rejected(statuses))
            ),
        )

        new_facts = with_rate(new_sales, self.rates).withColumns(
            {"load_no": lit(load_no), "amount_usd": to_usd("amount")}
        )
        for dimension in (self.stores, self.products):
            new_facts = join_lookup(
                new_facts, dimension.read(before=load_no + 1), [dimension.value], "left"
            )
        all_facts = existing_facts.unionByName(
            new_facts, allowMissingColumns=True
        ).select(existing_facts.columns)
        dated = all_facts.join(
            _earliest_creation_dates(self.creations.read(before=load_no + 1)),
            "transaction_id",
            "left",
        )
        changed = dated.where(
            (col("load_no") == load_no)
            | ~col("created_on").eqNullSafe(col("sale_date"))
        )
        self.facts.upsert(load_no, changed.withColumn("sale_date", col("created_on")))
        self._check_keys(self.facts.changes.read_versions([load_no]))

    def sales(self) -> DataFrame:
        """Return the fact table joined to the store and product dimensions."""
        facts = self.facts.read()
        for dimension in (self.stores, self.products):
            facts = join_lookup(facts, dimension.read(), [dimension.key])
        keys = (
            "transaction_id",
            "load_no",
            *self.stores.columns,
            *self.products.columns,
        )
        return facts.select(*keys, "sale_date", "currency", "amount_usd")

    def _check_keys(self, facts: DataFrame) -> None:
        for dimension in (self.stores, self.products):
            foreign_keys = facts.select(dimension.key).distinct()
            if orphan := foreign_keys.join(
                dimension.read(), dimension.key, "left_anti"
            ).first():
                raise LookupError(
                    f"A fact has the {dimension.key} {orphan[0]}, which is not in {dimension.path}"
                )


def _earliest_creation_dates(creations: DataFrame) -> DataFrame:
    return creations.groupBy("transaction_id").agg(
        F.min("created_on").alias("created_on")
    )
