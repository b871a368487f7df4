"""Skew-aware joins and aggregations that stay balanced when one key has a large share of the rows.

Sampling only determines which keys are treated as hot. Every row is processed, and the result is the
same whether or not its key is treated as hot.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.sizes import fits_broadcast, shuffle_partitions
from tillbook.sources.storage import materialize

_HOT_KEY_ROWS_CONF = ("spark.tillbook.hotKeyRows", "50000")
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 100
# Base limit on detected hot keys. It grows with the partition count, so no undetected key exceeds a salt bucket.
_MOST_HOT_KEYS = 1000
# Salt buckets target at least a quarter of an average partition, which bounds replication of the other join side.
_SALTS_PER_PARTITION = 4
# Comparing this many pairs costs a task about as much as shuffling one row to it.
_PAIRS_PER_ROW = 20


def hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by sampling, and map the hash of each to its number of salt buckets."""
    rows, threshold = rows.select(*keys), _hot_key_threshold(rows)
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    sample_counts = (
        rows.sample(fraction, seed=0)
        .select(hash_keys(keys).alias("key"))
        .rollup("key")
        .count()
    )
    hot_keys = sample_counts.where(col("count") > fraction * threshold).orderBy(
        desc("count"), "key"
    )
    counts = dict(hot_keys.take(_hot_key_limit(rows) + 1))
    total_buckets = _SALTS_PER_PARTITION * shuffle_partitions(rows)
    bucket_size = max(fraction * threshold, counts.pop(None, 0) / total_buckets)
    return {
        key_hash: math.ceil(count / bucket_size) for key_hash, count in counts.items()
    }


def _hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(*_HOT_KEY_ROWS_CONF))


def _hot_key_limit(rows: DataFrame) -> int:
    return max(_MOST_HOT_KEYS, _SALTS_PER_PARTITION * shuffle_partitions(rows))


class OrphanSplit(NamedTuple):
    rest: DataFrame
    orphans: DataFrame
    rest_is_skewed: bool


def split_off_hot_orphans(
    rows: DataFrame, owners: DataFrame, keys: Sequence[str]
) -> OrphanSplit:
    """Split `rows` into those whose key is hot and has no match in `owners`, and the rest.

    The rest can then be grouped by key without overloading a task with orphan rows.
    """
    key_hash = hash_keys(keys)
    hot_keys = set(find_hot_keys(rows, keys))
    matched_keys = (
        {
            row[0]
            for row in owners.where(key_hash.isin(hot_keys))
            .select(key_hash)
            .distinct()
            .collect()
        }
        if hot_keys
        else set()
    )
    rest, orphans = rows.where(~key_hash.isin(hot_keys - matched_keys)), rows.where(
        key_hash.isin(hot_keys - matched_keys)
    )
    if len(hot_keys) < _hot_key_limit(rows):
        return OrphanSplit(rest, orphans, bool(matched_keys))
    # The limit was reached and some hot keys may be undetected, so check every remaining key against `owners`.
    owner_keys = owners.select(*keys).distinct()
    rest, remaining_orphans = (
        rest.join(owner_keys, list(keys), how) for how in ("left_semi", "left_anti")
    )
    return OrphanSplit(rest, orphans.unionByName(remaining_orphans), True)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized `lookup` with few rows per key. Broadcast it if it is small; otherwise salt hot keys.

    `how` is any join type that does not keep the lookup's unmatched rows.
    """
    return make_lookup_joiner(rows, lookup, keys, how)(lookup)


def make_lookup_joiner(
    rows: DataFrame,
    reference_lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> Callable[[DataFrame], DataFrame]:
    """Choose a strategy once and return a reusable `join_lookup` of `rows` to any lookup sized like `reference_lookup`."""
    if fits_broadcast(reference_lookup):
        return lambda lookup: rows.join(broadcast(lookup), list(keys), how)
    salt_counts = find_hot_keys(rows, keys)

    def join_salted(lookup: DataFrame) -> DataFrame:
        salted, replicated = salt(rows, lookup, keys, salt_counts)
        # Without the hint, Spark may still broadcast a lookup whose files are small.
        return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")

    return join_salted


def join_skewed(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames when either or both may be skewed. Both should be cheap to read.

    A key's cost is its number of row pairs. Both sides are counted, and keys with too many pairs are salted on both.
    """
    max_pairs = _PAIRS_PER_ROW * _hot_key_threshold(left)
    side_indicators = left.select(*keys, lit(1.0), lit(0.0)).union(
        right.select(*keys, lit(0.0), lit(1.0))
    )
    counts = (
        side_indicators.toDF(*keys, "left", "right")
        .groupBy(*keys)
        .sum("left", "right")
        .toDF(*keys, "left", "right")
    )

    def compute_salt_count(side: str, other_side: str) -> Column:
        bucket_size = greatest(max_pairs / col(other_side), lit(math.sqrt(max_pairs)))
        return ceil(col(side) / bucket_size).cast("int").alias(f"{side}_pieces")

    hot_keys = counts.where(col("left") * col("right") > max_pairs)
    salt_counts = materialize(
        hot_keys.select(
            *keys,
            compute_salt_count("left", "right"),
            compute_salt_count("right", "left"),
        )
    )
    if salt_counts.isEmpty():
        return left.join(right, list(keys))
    left, right = (
        join_lookup(df, salt_counts, keys, "left").fillna(1, salt_counts.columns[-2:])
        for df in (left, right)
    )
    left = _add_salt(left, "left_pieces", "left_salt").withColumn(
        "right_salt", _explode_salts("right_pieces")
    )
    right = _add_salt(right, "right_pieces", "right_salt").withColumn(
        "left_salt", _explode_salts("left_pieces")
    )
    return left.join(right, [*keys, "left_salt", "right_salt"]).drop(
        "left_salt", "right_salt", *salt_counts.columns[-2:]
    )


def salt(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Distribute the hot keys of `skewed` across `salt` values, and replicate matching `lookup` rows for each value."""
    if max(salt_counts.values(), default=1) == 1:
        return skewed.withColumn("salt", lit(0)), lookup.withColumn("salt", lit(0))
    return (
        _add_salt(_with_salt_counts(skewed, keys, salt_counts), "pieces", "salt").drop(
            "pieces"
        ),
        _with_salt_counts(lookup, keys, salt_counts)
        .withColumn("salt", _explode_salts("pieces"))
        .drop("pieces"),
    )


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], salt_counts: dict[int, int]
) -> DataFrame:
    counts_json = json.dumps(
        [
            {"hot_key": key_hash, "pieces": num_salts}
            for key_hash, num_salts in salt_counts.items()
        ]
    )
    hot_keys = inline(
        from_json(lit(counts_json), "array<struct<hot_key: bigint, pieces: int>>")
    )
    hot_keys = broadcast(rows.sparkSession.range(1, numPartitions=1).select(hot_keys))
    return (
        rows.join(hot_keys, hash_keys(keys) == col("hot_key"), "left")
        .drop("hot_key")
        .fillna(1, "pieces")
    )


def _add_salt(rows: DataFrame, pieces: str, name: str) -> DataFrame:
    """Assign salts by position within the partition, which distributes even identical rows in one partition.

    The rows to be salted are sorted by content hash first, so a retried task assigns the same salts.
    """
    content_hash = when(col(pieces) > 1, xxhash64(struct("*").cast("string")))
    indexed = (
        rows.withColumn(name, content_hash)
        .sortWithinPartitions(name)
        .withColumn(name, monotonically_increasing_id())
    )
    return indexed.withColumn(name, pmod(F.hash(name), pieces))


def _explode_salts(pieces: str) -> Column:
    return explode(sequence(lit(0), col(pieces) - 1))


def with_group_totals(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates to every row. Rows with a null key get nulls.

    Non-hot keys use a single window shuffle. Hot keys are salted in that shuffle and aggregated on the map side
    instead. Their totals, one row for each of a bounded number of keys, are added with a broadcast join.
    """
    salt_counts = find_hot_keys(rows, [key])
    is_hot = hash_keys([key]).isin(list(salt_counts))
    salted, _ = salt(rows, rows, [key], salt_counts)
    window = Window.partitionBy(key, "salt")
    windowed = salted.withColumns(
        {
            name: when(~is_hot & col(key).isNotNull(), agg_expr.over(window))
            for name, agg_expr in aggregates.items()
        }
    ).drop("salt")
    if not salt_counts:
        return windowed
    totals = struct(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
    return (
        windowed.join(
            broadcast(rows.where(is_hot).groupBy(key).agg(totals.alias("hot"))),
            key,
            "left",
        )
        .withColumns(
            {name: coalesce(col("hot")[name], col(name)) for name in aggregates}
        )
        .select(windowed.columns)
    )
