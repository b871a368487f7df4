"""Tests for query plan properties that affect performance at scale."""

import re
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from tillbook.catalog import QUERIES
from tillbook.operators import facts, kpis
from tillbook.operators.silver import (
    build_silver,
    aggregate_updates,
    upsert_sales,
    build_metadata,
)
from tillbook.operators.validation import (
    feed_statuses,
    get_valid_sales_records,
    filter_valid,
)
from tillbook.plans.ingest import CheckedDrop
from tillbook.plans.upsert import merge_feeds
from tillbook.reports.anomalies import find_daily_anomalies
from tillbook.schemas import SILVER_SCHEMA
from tillbook.sources.storage import write_table
from tillbook.sources.tables import read_tables
from tillbook.sources.versioned import DayPartitionedLog


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        plan_text = capsys.readouterr().out
        assert not re.search(
            "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan_text
        )
        return plan_text

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    "name", ["validate_sales", "validate_statuses", "stg_sales", "lifecycle_violations"]
)
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, plan, name):
    assert count_shuffles(plan(QUERIES[name](spark, awkward_dir))) == 0


def test_silver_parses_and_shuffles_each_input_once(
    spark, awkward_dir, plan, as_if_large
):
    batch = CheckedDrop.of_lines(
        *read_tables(spark, awkward_dir, "sales_csv_lines", "status_csv_lines")
    )
    plan_text = plan(
        build_silver(
            filter_valid(batch.sales), filter_valid(batch.statuses), build_metadata("1")
        )
    )
    assert (
        count_shuffles(plan_text)
        == plan_text.count("FileScan")
        == plan_text.count("split(line")
        == 2
    )


def test_gold_from_silver_shuffles_only_partial_aggregates(spark, awkward_dir, plan):
    silver, rates = read_tables(
        spark, awkward_dir, "silver_sales", "ref_exchange_rates"
    )
    plan_text = plan(
        kpis.sales_kpis(facts.as_enriched(facts.from_silver(silver)), rates)
    )
    assert (
        count_shuffles(plan_text) == 1
        and "partial_sum" in plan_text
        and "metadata" not in plan_text
    )


def test_unused_json_columns_are_pruned(spark, awkward_dir, plan):
    plan_text = plan(QUERIES["dq_amount_usd_positive"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<id:string,financials:string>" in plan_text
        and plan_text.count("from_json") == 1
    )


def test_filters_and_window_group_limit_are_pushed_down(spark, awkward_dir, plan):
    plan_text = plan(QUERIES["top_stores_per_day"](spark, awkward_dir))
    assert (
        "Not(EqualTo(store,))" in plan_text
        and "GreaterThan(financials.raw_amount,0.0)" in plan_text
    )
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan_text)


def test_daily_anomalies_handle_far_future_sale_without_expanding_date_range(spark):
    def make_sale(store: str, day: date) -> tuple:
        return (
            None,
            store,
            None,
            [{"status": "CREATED", "date": datetime.combine(day, time())}],
            None,
        )

    days = [date(2026, 2, 1) + timedelta(offset) for offset in range(28)]
    baseline_sales = [
        make_sale(f"S{store}", day)
        for store in range(50)
        for day in days
        for _ in range(4 + day.day % 2)
    ]
    anomalies_df = find_daily_anomalies(
        make_df(
            spark,
            [*baseline_sales, make_sale("late", date(9999, 12, 31))],
            SILVER_SCHEMA,
        )
    )
    # The zero-sales days after the four-week baseline count only because the future sale extends the date range.
    # The first three are flagged in all 50 stores.
    actual = anomalies_df.groupBy(
        "sale_date", "sales", F.round("baseline_mean", 3), F.round("z_score", 2)
    ).count()
    expected = {1: (4.5, -8.84), 2: (4.321, -4.39), 3: (4.179, -3.27)}
    assert sorted(collect_rows(actual)) == [
        (date(2026, 3, day), 0, *metrics, 50) for day, metrics in expected.items()
    ]


def test_day_partitioned_log_reads_only_partitions_near_batch(spark, tmp_path):
    log = DayPartitionedLog(spark, str(tmp_path), "note string")
    for version, days in enumerate([[1, 2, 9], [4, 20], [3]]):
        log.append(
            version,
            make_df(spark, [("a", day) for day in days], "note string, day int"),
        )
    nearby_df = log.read_near(2, margin=1)
    assert sorted(collect_rows(nearby_df)) == [("a", 2), ("a", 4)]
    assert {file.split("/")[-2] for file in nearby_df.inputFiles()} == {
        "day=2",
        "day=3",
        "day=4",
    }


def test_upsert_scans_bucketed_silver_once_without_shuffling_it(
    spark, awkward_dir, tmp_path, plan, as_if_large
):
    silver, sales, statuses = read_tables(
        spark, awkward_dir, "silver_sales", "sales_feed", "status_feed"
    )
    merged_df = merge_feeds(
        silver, sales.limit(0), statuses.limit(0), str(tmp_path), "1"
    ).silver.drop("change")
    updates_df = write_table(
        aggregate_updates(get_valid_sales_records(sales), feed_statuses(statuses)),
        str(tmp_path / "news"),
    )
    plan_text = plan(upsert_sales(merged_df, updates_df, build_metadata("2")))
    assert (
        plan_text.count("FileScan") == 2
        and count_shuffles(plan_text) == 1
        and "Bucketed: true" in plan_text
    )
