"""Tests that merges, refreshes and partition overwrites are idempotent and change only the affected data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, lit, raise_error, when

from tests.support import (
    DEFINITIONS,
    diff_tables,
    make_df,
    run_sql,
    collect_rows,
    collect_sorted,
)
from tillbook import schemas
from tillbook.operators.validation import LOGS, SALES, check_feed
from tillbook.plans import archive, backfill
from tillbook.plans.refresh import IncrementalGold
from tillbook.plans.star import StarSchema
from tillbook.plans.upsert import read_latest_merge, merge_feeds
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.versioned import KeyedTable


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "silver_sales", "sales_feed", "status_feed")


@pytest.fixture(scope="module")
def merged(inputs, tmp_path_factory):
    return merge_feeds(*inputs, str(tmp_path_factory.mktemp("merge")), "20260202000000")


def test_merge_accounts_for_every_record(merged, awkward_dir):
    pending_sql = f"""
        SELECT DISTINCT transaction_id, status_name, status_date
        FROM ({DEFINITIONS["feed_statuses"]}) ANTI JOIN ({DEFINITIONS["merged_sales"]}) USING (transaction_id)
    """
    invalid_sql = " UNION ALL ".join(
        f"SELECT record_id, reason FROM ({DEFINITIONS[feed]}) WHERE reason IS NOT NULL"
        for feed in ("checked_sales_feed", "checked_status_feed")
    )
    assert not diff_tables(
        merged.summary().toArrow(),
        run_sql(DEFINITIONS["silver_upsert_job"], awkward_dir),
    )
    assert not diff_tables(merged.waiting.toArrow(), run_sql(pending_sql, awkward_dir))
    assert not diff_tables(
        merged.quarantine.select("record_id", "reason").toArrow(),
        run_sql(invalid_sql, awkward_dir),
    )
    assert all(
        dates == sorted(dates)
        for (dates,) in collect_rows(merged.silver.select("status_history.date"))
    )


def test_in_place_merge_is_idempotent_after_failure(
    spark, inputs, tmp_path, as_if_large
):
    first_run = merge_feeds(*inputs, str(tmp_path), "1")
    expected_silver = collect_sorted(
        first_run.silver.withColumn("change", lit("unchanged"))
    )
    expected_pending = collect_sorted(first_run.waiting)
    failing_col = when(
        col("id") == expected_silver[-1][0], raise_error("made-up outage")
    ).otherwise(col("store"))
    with pytest.raises(Exception, match="made-up outage"):
        merge_feeds(
            first_run.silver.withColumn("store", failing_col),
            *inputs[1:],
            str(tmp_path),
            "2",
            first_run.waiting,
        )

    recovered = read_latest_merge(spark, str(tmp_path))
    assert recovered.folder == first_run.folder
    rerun = merge_feeds(
        recovered.silver, *inputs[1:], str(tmp_path), "2", recovered.waiting
    )
    assert (collect_sorted(rerun.silver), collect_sorted(rerun.waiting)) == (
        expected_silver,
        expected_pending,
    )


def test_pending_statuses_are_applied_to_late_arriving_sales(
    spark, awkward_dir, inputs, merged, tmp_path
):
    silver, sales, statuses = inputs
    first_run = merge_feeds(silver, sales.limit(0), statuses, str(tmp_path), "1")
    second_run = merge_feeds(
        first_run.silver,
        sales,
        statuses.limit(0),
        str(tmp_path),
        "2",
        first_run.waiting,
    )
    assert collect_sorted(
        second_run.silver.drop("metadata", "change")
    ) == collect_sorted(merged.silver.drop("metadata", "change"))

    gold = IncrementalGold(
        str(tmp_path / "gold"), read_table(spark, awkward_dir, "ref_exchange_rates")
    )
    gold.build(first_run.silver, first_run.waiting)
    gold.refresh(sales, statuses.limit(0), "2")
    assert not diff_tables(
        gold.read().toArrow(),
        run_sql(DEFINITIONS["gold_incremental_refresh"], awkward_dir),
    )


def test_replaying_feeds_with_new_batch_id_writes_no_gold_rows(
    spark, awkward_dir, inputs, tmp_path, monkeypatch
):
    def open_gold() -> IncrementalGold:
        return IncrementalGold(
            str(tmp_path), read_table(spark, awkward_dir, "ref_exchange_rates")
        )

    def simulate_failure(*args):
        raise OSError("made-up outage between the facts and the groups")

    open_gold().build(inputs[0])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(IncrementalGold, "revise", simulate_failure)
        open_gold().refresh(*inputs[1:], "1")
    for batch_id in ("2", "2", "3"):
        (gold := open_gold()).refresh(*inputs[1:], batch_id)

    expected = run_sql(DEFINITIONS["gold_incremental_refresh"], awkward_dir)
    assert not diff_tables(gold.read().toArrow(), expected)
    first_count, *later_counts = (
        gold.table.changes.read_versions([version]).count() for version in (1, 2, 3)
    )
    assert 0 < first_count < len(expected) / 2 and later_counts == [0, 0]


def test_backfill_accounts_for_every_landing_row_and_is_idempotent(
    spark, awkward_dir, inputs, tmp_path
):
    def make_landing_row(
        sale_id: str | None, amount: int, currency: str, history: str | None
    ) -> tuple:
        return (
            sale_id,
            None,
            f'{{"raw_amount": {amount}, "currency": "{currency}"}}',
            history,
            None,
        )

    history_json = '[{"status": "CREATED", "date": "2025-06-01"}]'
    rows = [
        make_landing_row("L1", 5, "PEN", "[{"),
        make_landing_row("L1", 9, "USD", history_json),
        make_landing_row(" ", 1, "PEN", "[]"),
    ]
    landing_df = make_df(
        spark, [*rows, make_landing_row("L2", 0, "CLP", None)], schemas.LANDING_SCHEMA
    )
    first_run = backfill.backfill(inputs[0], landing_df, str(tmp_path), "7")

    inserted_df = first_run.silver.where("change = 'inserted'")
    assert collect_rows(
        inserted_df.select(
            "id", "store", "financials.*", "status_history.status", "metadata.batch_id"
        )
    ) == [("L1", "", 5.0, "PEN", ["CREATED"], "7")]
    assert collect_sorted(
        first_run.quarantine.select("reason", get_json_object("raw", "$.id"))
    ) == [
        ("Financial anomaly: no amount above 0", "L2"),
        ("Invalid currency: USD", "L1"),
        ("Missing required field: transaction_id", " "),
    ]
    unreadable_df = spark.read.parquet(
        f"{first_run.folder}/{backfill.UNREADABLE_HISTORIES}"
    )
    assert collect_sorted(unreadable_df.select("transaction_id")) == [("L1",), ("L2",)]
    rerun = backfill.backfill(first_run.silver, landing_df, str(tmp_path), "8")
    assert collect_sorted(rerun.silver.drop("change")) == collect_sorted(
        first_run.silver.drop("change")
    )


def test_star_schema_surrogate_keys_are_stable_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_load(
        load_no: int, sales: list[tuple], created_dates: list[tuple]
    ) -> StarSchema:
        star = StarSchema(
            str(tmp_path), read_table(spark, awkward_dir, "ref_exchange_rates")
        )
        records = [
            (record_id, None, *sale, "5", "PEN") for record_id, sale in enumerate(sales)
        ]
        sales = make_df(spark, records, schemas.SALES_FEED_SCHEMA)
        statuses = make_df(
            spark,
            [(0, None, sale_id, "CREATED", day) for sale_id, day in created_dates],
            schemas.STATUS_FEED_SCHEMA,
        )
        star.load(
            load_no, check_feed(sales, SALES), check_feed(statuses, LOGS), ["record_id"]
        )
        return star

    def simulate_failure(*args):
        raise OSError("made-up outage between the dimensions and the facts")

    first_sales = [("A", "TACNA", "tea"), ("B", "LIMA", "tea"), ("X", "NONE", "")]
    run_load(1, first_sales, [("A", "2026-03-05"), ("C", "2026-03-06")])
    second_batch = [("C", "CUSCO", "oil"), ("A", "OTHER", "salt")], [
        ("A", "2026-03-01"),
        ("B", "never"),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", simulate_failure)
        run_load(2, *second_batch)
    run_load(2, *second_batch)
    star = run_load(2, *second_batch)
    assert collect_sorted(
        star.sales()
        .withColumn("sale_date", F.day("sale_date"))
        .drop("currency", "amount_usd")
    ) == [
        ("A", 1, 2, "TACNA", 1, "tea", 1),
        ("B", 1, 1, "LIMA", 1, "tea", None),
        ("C", 2, 3, "CUSCO", 2, "oil", 6),
    ]
    assert collect_sorted(star.quarantine.read().select("source")) == [
        ("logs",),
        ("sales",),
    ]


def test_rewrite_month_leaves_other_archive_partitions_unchanged(
    spark, inputs, tmp_path
):
    def list_files() -> set[Path]:
        return set(tmp_path.glob("archive/*/*/*.parquet"))

    silver = inputs[0]
    archive.write_archive(silver, str(tmp_path))
    files_before = list_files()
    assert len(files_before) == len({file.parent for file in files_before})
    assert collect_sorted(
        archive.read_archive(spark, str(tmp_path)).select(silver.columns)
    ) == collect_sorted(silver)

    archive.rewrite_month(
        silver.where("financials.currency = 'PEN'"), str(tmp_path), "2025-11"
    )
    month_dir = tmp_path / "archive/sale_month=2025-11"
    assert files_before - list_files() == {
        file for file in files_before if file.is_relative_to(month_dir)
    }
    assert [file.parent for file in list_files() - files_before] == [
        month_dir / "currency=PEN"
    ]
    with pytest.raises(ValueError):
        archive.rewrite_month(silver, str(tmp_path), "../2025-11")
