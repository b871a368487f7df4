"""Test the approximate reports and the audit sample against exact results."""

import numpy as np
import pytest

from tests.support import run_reference_query, collect_sorted
from tillbook.catalog import QUERIES
from tillbook.functions.text import WHITE_SPACE
from tillbook.models.sampling import stratified_sample
from tillbook.sources.tables import read_table


def test_approx_distinct_skus_are_within_five_percent(spark, either_dir):
    sales = run_reference_query("checked_sales_feed", either_dir).dropna(subset="sku")
    sales_with_week = sales.assign(
        week=sales["received_at"].dt.to_period("W").dt.start_time.dt.date
    )
    groups = dict(list(sales_with_week.groupby(["store_id", "week"])["sku"]))
    groups |= {(store, None): skus for store, skus in sales.groupby("store_id")["sku"]}
    for store, week, row_count, estimate in QUERIES["approx_distinct_skus"](
        spark, either_dir
    ).collect():
        skus = groups.pop((store, week))
        assert row_count == len(skus) and estimate == pytest.approx(
            skus.nunique(), rel=0.05
        )
    assert not groups


def test_ticket_quantile_rank_error_is_within_half_a_percent(spark, either_dir):
    sales = run_reference_query("priced_sales", either_dir)
    sales_with_month = sales.assign(
        month=[day.replace(day=1) for day in sales["sale_date"]]
    )
    groups = dict(list(sales_with_month.groupby(["currency", "month"])["usd"]))
    groups |= {
        (currency, None): usd for currency, usd in sales.groupby("currency")["usd"]
    }
    for currency, month, row_count, *estimates in QUERIES["approx_ticket_quantiles"](
        spark, either_dir
    ).collect():
        usd = groups.pop((currency, month))
        assert row_count == len(usd) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (usd < estimate * (1 - 1e-9)).sum() <= (
                quantile + 0.005
            ) * row_count + 1
            assert (usd <= estimate * (1 + 1e-9)).sum() >= (
                quantile - 0.005
            ) * row_count - 1
    assert not groups


def test_noisy_transactions_match_exact_heavy_hitters(spark, either_dir):
    ids = (
        read_table(spark, either_dir, "status_feed")
        .toArrow()["transaction_id"]
        .to_pandas()
        .str.strip(WHITE_SPACE)
    )
    counts = ids[ids != ""].value_counts()
    total = int(counts.sum())
    expected = [
        (key, count, total) for key, count in counts.items() if count * 1000 >= total
    ]
    assert (
        collect_sorted(QUERIES["approx_noisy_transactions"](spark, either_dir))
        == collect_sorted(expected)
        != []
    )


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, either_dir):
    silver_df = read_table(spark, either_dir, "silver_sales")
    sample_df = stratified_sample(silver_df)
    assert collect_sorted(
        stratified_sample(silver_df.repartition(5))
    ) == collect_sorted(sample_df)

    sales = run_reference_query("flat_sales", either_dir).set_index("id", drop=False)
    sampled_sales = sample_df.toArrow().to_pandas()
    stratum_sizes = sales["store"].value_counts()
    assert sampled_sales["id"].is_unique
    assert (
        sampled_sales["store"].value_counts().to_dict()
        == stratum_sizes.clip(upper=20).to_dict()
    )
    assert sampled_sales.groupby("store")["weight"].sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    for column in ("id", "raw_amount"):
        percentile_ranks = (sales.groupby("store")[column].rank() - 0.5) / sales[
            "store"
        ].map(stratum_sizes)
        assert abs(percentile_ranks[sampled_sales["id"]].mean() - 0.5) <= 1.5 / np.sqrt(
            len(sampled_sales)
        )
