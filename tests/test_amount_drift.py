"""Test amount drift against a brute-force reference and check its shuffle volume. All sales data is synthetic."""

import math
import random
from bisect import bisect_right
from collections import defaultdict

import pytest

from tests.support import make_df, collect_sorted, collect_with_shuffle_count
from tillbook.reports import feeds
from tillbook.schemas import SALES_FEED_SCHEMA, SILVER_SCHEMA


def make_silver_rows(sales: list[tuple]) -> list[tuple]:
    return [
        (f"old {index}", store, {"raw_amount": amount, "currency": currency}, [], None)
        for index, (store, currency, amount) in enumerate(sales)
    ]


def make_feed_rows(sales: list[tuple]) -> list[tuple]:
    return [
        (index, None, f"new {index}", store, "tea", str(amount), currency)
        for index, (store, currency, amount) in enumerate(sales)
    ]


def run_amount_drift(spark, silver_rows: list[tuple], feed_rows: list[tuple]):
    return feeds.amount_drift(
        make_df(spark, silver_rows, SILVER_SCHEMA),
        make_df(spark, feed_rows, SALES_FEED_SCHEMA),
    )


def brute_force_drift(old_sales: list[tuple], new_sales: list[tuple]) -> list[tuple]:
    """Run a two-sample Kolmogorov-Smirnov test per currency and store, plus an all-stores rollup per currency.

    Null amounts sort first and NaN sorts last. A null store shares the rollup row, so its sales count twice there.
    """
    samples_by_group = defaultdict(lambda: ([], []))
    for side, sales in enumerate([old_sales, new_sales]):
        for store, currency, amount in sales:
            for group_key in [(currency, store), (currency, None)]:
                samples_by_group[group_key][side].append(
                    -math.inf
                    if amount is None
                    else math.inf if math.isnan(amount) else amount
                )

    def compute_ks_metrics(old: list[float], new: list[float]) -> tuple:
        if not old or not new:
            return len(old), len(new), None, None, False
        distance = max(
            abs(bisect_right(old, x) / len(old) - bisect_right(new, x) / len(new))
            for x in old + new
        )
        threshold = 1.63 * math.sqrt(1 / len(old) + 1 / len(new))
        return len(old), len(new), distance, threshold, distance > threshold

    return collect_sorted(
        [
            (*group_key, *compute_ks_metrics(*map(sorted, samples)))
            for group_key, samples in samples_by_group.items()
        ]
    )


def count_shuffles_per_sale(
    spark, sales: list[tuple], extra_new_sales: list[tuple]
) -> float:
    """Return the shuffle records per sale, excluding the one shuffle needed to join on ID.

    Half of `sales` go into silver; the other half and `extra_new_sales` go into the feed.
    """
    sales = random.Random(1).sample(sales, len(sales))
    old = sales[::2]
    new = sales[1::2] + extra_new_sales
    rows, shuffle_count = collect_with_shuffle_count(
        spark,
        lambda: run_amount_drift(spark, make_silver_rows(old), make_feed_rows(new)),
    )
    assert collect_sorted(rows) == brute_force_drift(old, new)
    return shuffle_count / (len(old) + len(new)) - 1


def make_store_sales(stores: int, prices: int) -> list[tuple]:
    return [
        (f"S{store}", "PEN", price + 0.5)
        for store in range(stores)
        for price in range(prices)
    ]


@pytest.fixture(autouse=True)
def ids_are_not_broadcast(configure) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(params=[True, False], ids=["counted", "uncounted"])
def either_way(request, monkeypatch) -> None:
    monkeypatch.setattr(feeds, "_counting_pays", lambda df: request.param)


def test_amounts_unique_within_store_are_shuffled_once(spark):
    assert (
        count_shuffles_per_sale(spark, make_store_sales(stores=80, prices=50), []) < 1.2
    )


def test_low_cardinality_amounts_are_aggregated_before_shuffle(spark):
    assert (
        count_shuffles_per_sale(spark, make_store_sales(stores=8, prices=5) * 100, [])
        < 0.2
    )


def test_hot_key_in_feed_is_aggregated_before_shuffle(spark, configure):
    configure({"spark.tillbook.hotKeyRows": 100})
    assert (
        count_shuffles_per_sale(
            spark, make_store_sales(stores=80, prices=50), [("S1", "PEN", 7.5)] * 4000
        )
        < 0.6
    )


@pytest.mark.parametrize("large", [False, True])
def test_handles_nulls_ties_and_duplicate_ids_with_and_without_preaggregation(
    spark, request, either_way, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)
    stores = ["WEB"] * 6 + ["", "north", "North"]
    silver_choices = [
        [*stores, None],
        ["PEN", "CLP", None],
        [None, math.nan, -0.0, 0.0, -1.0, *map(float, range(1, 20))],
    ]
    old = [tuple(map(rng.choice, silver_choices)) for _ in range(150)] + [
        ("closed", "PEN", 1.0),
        (None, "ARS", None),
    ]
    new = [
        tuple(map(rng.choice, [stores, ["PEN", "CLP"], range(1, 20)]))
        for _ in range(60)
    ]
    old += [("steady", "PEN", 4.0)] * 3 + [
        ("odd", "PEN", amount) for amount in (None, None, math.nan, math.nan, 2.0)
    ]
    new += [("steady", "PEN", 4.0)] * 2 + [("odd", "PEN", 2.0), ("opened", "CLP", 1.0)]
    silver_rows = make_silver_rows(old)
    feed_rows = make_feed_rows(new)
    silver_rows += silver_rows[:5] + [(None, "north", None, None, None)]
    feed_rows += feed_rows[:5] + [
        (900, None, "new 0", "resent", "tea", "99", "PEN"),
        (901, None, " old 0 ", "stored", "tea", "99", "PEN"),
        (902, None, None, "no id", "tea", "99", "PEN"),
        (903, None, "mended", "north", "tea", None, "PEN"),
        (904, None, "mended", None, "tea", " 3 ", "PEN"),
    ]
    expected = brute_force_drift(
        old + old[:5] + [("north", None, None)], new + [("", "PEN", 3.0)]
    )
    assert collect_sorted(run_amount_drift(spark, silver_rows, feed_rows)) == expected


@pytest.mark.parametrize(
    ("old", "new"),
    [([], []), (make_store_sales(2, 2), []), ([], make_store_sales(2, 2))],
)
def test_distance_is_null_when_either_sample_is_empty(spark, old, new):
    assert collect_sorted(
        run_amount_drift(spark, make_silver_rows(old), make_feed_rows(new))
    ) == brute_force_drift(old, new)
