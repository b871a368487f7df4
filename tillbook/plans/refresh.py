"""Incremental refresh of the gold aggregates, with reporting of restated metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillbook.operators import facts, kpis, validation
from tillbook.sources.storage import materialize
from tillbook.sources.versioned import KeyedTable

_PUBLISHED_METRICS = {
    "transactions": "total_transactions",
    "sales_usd": "total_sales_usd",
    "refund_rate": "refund_rate",
}


class GoldTable:
    """KPIs per store, day and currency, stored with the totals they are derived from.

    Each update aggregates only the changed sales and writes only the affected groups. Updates have
    increasing version numbers and are idempotent per version. Exchange rates must stay constant
    for the lifetime of the table.
    """

    def __init__(self, path: str, rates: DataFrame):
        self.rates = rates
        self.table = KeyedTable(
            rates.sparkSession, path, kpis.KPIS_WITH_TOTALS_SCHEMA, kpis.GROUP_KEYS
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.table.read(before).select(*kpis.GROUP_KEYS, *kpis.KPI_COLUMNS)

    def revise(self, version: int, changes: DataFrame) -> None:
        """Apply `facts.changes` output by subtracting old values and adding new ones. Empty groups are deleted."""
        totals = kpis.drop_zero_deltas(
            kpis.aggregate_signed_totals(facts.as_signed_sales(changes))
        )
        if version > 0:
            deltas = materialize(totals)
            totals = kpis.merge_totals(
                self.table.read(version, matching=deltas.select(*kpis.GROUP_KEYS)),
                deltas,
            )
        self.table.upsert(
            version,
            kpis.with_kpis(totals, self.rates),
            delete=col("total_transactions") == 0,
        )

    def restatements(self, version: int) -> DataFrame:
        """Return the groups whose published metrics changed in `version`.

        Dates after the previous version's latest sale date had not been published, so they are not restatements.
        """
        previous = self.read(before=version)
        was_published = col("sale_date").isNull() | (
            col("sale_date") <= previous.agg(F.max("sale_date")).scalar()
        )
        group_key = struct(*kpis.GROUP_KEYS).alias("group")
        metrics = struct(*_PUBLISHED_METRICS.values())
        old, new = col("old"), col("new")
        change_type = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
        )
        sides = ("old", "new")
        metric_cols = [
            col(side)[kpi].alias(f"{side}_{name}")
            for name, kpi in _PUBLISHED_METRICS.items()
            for side in sides
        ]
        return (
            self.table.changes.read_versions([version])
            .where(was_published)
            .select(group_key, when(~col("deleted"), metrics).alias("new"))
            .join(previous.select(group_key, metrics.alias("old")), "group", "left")
            .where(~old.eqNullSafe(new))
            .select("group.*", change_type.alias("change"), *metric_cols)
        )


class IncrementalGold(GoldTable):
    """A gold table that mirrors the changes `upsert.merge_feeds` makes to silver, without rescanning silver.

    Incoming records are compared with the per-transaction state in `counted`, so replaying a feed is a no-op, even
    under a different batch id. Each batch is committed to that state table before it is applied to the aggregates;
    if a run fails between the two steps, the next run applies the pending batch.
    """

    def __init__(self, path: str, rates: DataFrame):
        super().__init__(path, rates)
        self.counted = KeyedTable(
            rates.sparkSession,
            f"{path}/counted",
            facts.CHANGES_SCHEMA,
            ["transaction_id"],
        )

    def is_built(self) -> bool:
        return self.table.next_version() > 0

    def build(
        self, silver: DataFrame, pending_statuses: DataFrame | None = None
    ) -> None:
        """Write version 0 from all of silver, plus any `pending_statuses` that a merge could not match to a sale."""
        initial = facts.from_silver(silver)
        if pending_statuses is not None:
            initial = initial.unionByName(
                facts.aggregate_lifecycles(pending_statuses), allowMissingColumns=True
            )
        self._count(0, facts.as_inserts(initial))

    def refresh(
        self, sales_feed: DataFrame, status_feed: DataFrame, batch_id: str
    ) -> None:
        """Apply the feeds of a merge incrementally, using the batch id as the version."""
        version = int(batch_id)
        sales = validation.get_valid_sales_records(sales_feed)
        updates = materialize(
            facts.from_records(sales, validation.feed_statuses(status_feed))
        )
        existing = self.counted.read(
            version, matching=updates.select("transaction_id")
        ).select("transaction_id", "after.*")
        self._count(version, facts.changes(existing, updates))

    def _count(self, version: int, changes: DataFrame) -> None:
        self.counted.upsert(version, changes)
        for state_version in self.counted.changes.versions():
            if state_version >= self.table.next_version():
                self.revise(
                    state_version, self.counted.changes.read_versions([state_version])
                )
