"""Tests that compare the operators for skewed and very large groups with plain joins, windows and NumPy."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    length,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import make_df, collect_rows, collect_sorted
from tillbook.operators import matching, sizes, skew
from tillbook.operators.graphs import connected_components
from tillbook.operators.kmeans import with_cluster
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.percentiles import exact_percentiles
from tillbook.sources.storage import make_temp_path, write_table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(60)}"])
        for _ in range(600)
    ]
    rows = [
        (key, position, rng.randrange(-50, 50)) for position, key in enumerate(keys)
    ]
    return make_df(spark, rows, "key string, place int, value int").repartition(12)


def largest_task_share(df) -> float:
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def test_fits_broadcast_compares_measured_size_to_threshold(spark, configure):
    configure({"spark.tillbook.broadcastBytes": 100_000})
    df = spark.range(1000).select(repeat(lit("x"), col("id").cast("int")).alias("text"))
    assert not sizes.fits_broadcast(df)
    assert sizes.fits_broadcast(df.where(length("text") < 100))


def test_hot_key_in_single_compressed_file_is_repartitioned_not_broadcast(
    spark, tmp_path, configure
):
    configure(
        {"spark.tillbook.broadcastBytes": 1 << 20, "spark.tillbook.hotKeyRows": 5000}
    )
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12})
    hot_key_df = write_table(
        spark.range(300_000, numPartitions=1).select(lit("hot").alias("key")),
        str(tmp_path),
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.parquet")) < 10_000
    assert not sizes.fits_broadcast(hot_key_df)
    totals_df = skew.with_group_totals(hot_key_df, "key", copies=F.count("*"))
    assert largest_task_share(totals_df.where("copies = 300000")) < 0.3
    configure({"spark.tillbook.broadcastBytes": 0})
    assert (
        largest_task_share(
            skew.join_lookup(
                hot_key_df, make_df(spark, [("hot",)], "key string"), ["key"]
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 200, 1_000_000])
def test_semi_and_anti_joins_are_exact_at_any_broadcast_threshold(
    spark, skewed, configure, broadcast_bytes
):
    configure({"spark.tillbook.broadcastBytes": broadcast_bytes})
    lookup_keys = ["hot", "hot", None, "absent", *(f"k{i}" for i in range(20))]
    keys_df = make_df(spark, [(key,) for key in lookup_keys], "key string")
    rows = collect_sorted(skewed)
    assert collect_sorted(matching.semi_join(skewed, keys_df)) == [
        row for row in rows if row[0] in lookup_keys
    ]
    unmatched_df = matching.anti_join(skewed.select("key").distinct(), keys_df)
    assert collect_sorted(unmatched_df) == collect_sorted(
        {row[:1] for row in rows if row[0] not in lookup_keys}
    )


def test_salt_bucket_count_is_proportional_to_key_frequency(spark, configure):
    configure({"spark.sql.shuffle.partitions": 5})
    df = spark.range(6000).select(
        when(col("id") < 3000, -1).otherwise(col("id") % 30).alias("key")
    )
    assert sorted(skew.find_hot_keys(df, ["key"]).values()) == [1] * 30 + [10]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4), (None, 5)],
        "key string, label int",
    )
    assert collect_sorted(
        skew.join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted(skewed.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12})
    lookup_df = make_df(spark, [("hot", 1)], "key string, label int")
    assert largest_task_share(skewed.join(lookup_df, "key")) == 1
    assert largest_task_share(skew.join_lookup(skewed, lookup_df, ["key"])) < 0.4


def test_skew_join_matches_plain_join_when_key_is_hot_on_both_sides(skewed):
    left = skewed.where("place < 90")
    right = skewed.where("place > 540").toDF("key", "other_place", "other_value")
    assert collect_sorted(skew.join_skewed(left, right, ["key"])) == collect_sorted(
        left.join(right, "key")
    )


def test_skew_join_splits_high_fanout_key_when_neither_side_is_hot(spark, configure):
    configure({"spark.tillbook.hotKeyRows": 500})
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12})
    left, right = (
        spark.range(400).selectExpr("least(id, 0) AS key", f"id AS {side}")
        for side in "ab"
    )
    assert largest_task_share(skew.join_skewed(left, right, ["key"])) < 0.4


def test_group_totals_match_plain_window(skewed):
    expected_total = when(
        col("key").isNotNull(), F.sum("value").over(Window.partitionBy("key"))
    )
    actual = skew.with_group_totals(skewed, "key", total=F.sum("value"))
    assert collect_sorted(actual) == collect_sorted(
        skewed.withColumn("total", expected_total)
    )


@pytest.mark.parametrize("most_hot_keys", [1000, 1])
def test_orphaned_hot_keys_are_split_off(spark, monkeypatch, most_hot_keys):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", most_hot_keys)
    matched_rows = [("owned",)] * 90 + [("rare",)]
    orphan_rows = [("flood",)] * 60 + [("other flood",)] * 30
    child_df = make_df(spark, matched_rows + orphan_rows, "key string")
    parent_df = make_df(spark, matched_rows, "key string")
    remaining_df, orphans_df, remaining_is_skewed = skew.split_off_hot_orphans(
        child_df, parent_df, ["key"]
    )
    assert (
        collect_sorted(remaining_df),
        collect_sorted(orphans_df),
        remaining_is_skewed,
    ) == (matched_rows, orphan_rows, True)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_plain_windows(skewed, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    sparse_value = when(col("place") % 250 == 9, value)
    groups = (
        OrderedGroups.of(skewed, keys, ["place"])
        .lag("before", value)
        .running_max("peak", sparse_value)
    )
    actual = (
        groups.where(value > 20)
        .lead("after", value)
        .running_sum("total", value)
        .row_number("number")
        .rows()
    )
    expected = (
        skewed.withColumns(
            {
                "before": lag(value).over(window),
                "peak": F.max(sparse_value).over(window),
            }
        )
        .where(value > 20)
        .withColumns(
            {"after": lead(value).over(window), "total": F.sum(value).over(window)}
        )
        .withColumn("number", row_number().over(window))
    )
    assert collect_sorted(actual) == collect_sorted(expected)


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
@pytest.mark.parametrize("hot_key_rows", [12, 1_000_000])
def test_percentiles_are_exact(spark, configure, hot_key_rows, interpolate, method):
    configure({"spark.tillbook.hotKeyRows": hot_key_rows})
    rng = np.random.default_rng(2)
    groups = {
        "one": [7.0],
        "two": [-1e300, 1e300],
        "ties": rng.integers(-3, 3, 500).astype(float),
        "close": 1000 + rng.random(700) / 1000,
        "wide": rng.standard_cauchy(1001),
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    actual = exact_percentiles(df, ["key"], "x", percentiles, interpolate)
    assert {key: metrics for key, *metrics in collect_rows(actual)} == {
        key: pytest.approx(
            [
                len(values),
                *np.percentile(values, list(percentiles.values()), method=method),
            ],
            rel=1e-12,
        )
        for key, values in groups.items()
    }


def test_long_chain_is_single_connected_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = make_df(
        spark, [*zip(nodes, nodes[1:]), (500, 501), (600, 600)], "a long, b long"
    )
    actual = connected_components(
        edges, lambda df: write_table(df, make_temp_path(spark, "step"))
    )
    assert dict(collect_rows(actual)) == dict.fromkeys(nodes, 0) | {500: 500, 501: 500}


def test_kmeans_inertia_is_close_to_brute_force_optimum(spark):
    points = np.random.default_rng(4).normal(size=(8, 3))

    def compute_inertia(labels) -> float:
        clusters = [points[np.array(labels) == label] for label in set(labels)]
        return sum(
            ((members - members.mean(axis=0)) ** 2).sum() for members in clusters
        )

    df = make_df(
        spark, list(enumerate(points.tolist())), "key int, point array<double>"
    )
    labels = [
        cluster
        for _, cluster in collect_sorted(
            with_cluster(df, "key", 3).select("key", "cluster")
        )
    ]
    assert compute_inertia(labels) <= 1.05 * min(
        map(compute_inertia, itertools.product(range(3), repeat=len(points)))
    )
