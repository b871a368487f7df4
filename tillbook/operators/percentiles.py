"""Exact percentiles for groups of any size.

Spark's `percentile` holds all of a group's values in one task's memory, which is only safe when every
group is small. Otherwise, a fine-grained histogram locates the bin containing each target rank, and
only the distinct values in those bins are shuffled and sorted.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    log1p,
    signum,
    sort_array,
    when,
)

from tillbook.functions.columns import integer_divide
from tillbook.operators.skew import find_hot_keys, join_lookup
from tillbook.sources.storage import materialize

# Log-scale bins widen with distance from zero, with a relative width of about 0.1%.
_BINS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Mapping[str, int],
    interpolate: bool = True,
) -> DataFrame:
    """Return each group's `size` and the named percentiles of `column`. `df` should be cheap to scan and have no nulls.

    With `interpolate`, a percentile is linearly interpolated between the two adjacent values. Otherwise it is
    the smallest value that the given percentage of the group does not exceed (the nearest-rank method).
    """
    size = col("size")
    # Positions are zero-based ranks, scaled by 100 to keep them integers.
    places = {
        name: (
            (size - 1) * percent
            if interpolate
            else integer_divide(size * percent - 1, 100) * 100
        )
        for name, percent in percents.items()
    }
    values = df.select(*keys, col(column).alias("value"))
    return (
        _percentiles_by_binning
        if find_hot_keys(values, keys)
        else _percentiles_by_sorting
    )(values, keys, places)


def _percentiles_by_sorting(
    values: DataFrame, keys: Sequence[str], places: Mapping[str, Column]
) -> DataFrame:
    sorted_values = sort_array(collect_list("value")).alias("ordered")
    groups = (
        values.repartition(*keys)
        .groupBy(*keys)
        .agg(count("*").alias("size"), sorted_values)
    )
    return groups.select(
        *keys, "size", *_percentiles_at_ranks(places, lambda rank: col("ordered")[rank])
    )


def _percentiles_by_binning(
    values: DataFrame, keys: Sequence[str], places: Mapping[str, Column]
) -> DataFrame:
    value = col("value")
    window = Window.partitionBy(*keys)
    binned = values.withColumn(
        "band", (signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT).cast("int")
    )
    histogram = (
        binned.groupBy(*keys, "band")
        .agg(count("*").alias("in_band"))
        .withColumns(
            {
                "size": F.sum("in_band").over(window),
                "band_end": F.sum("in_band").over(window.orderBy("band")),
            }
        )
        .withColumn("band_start", col("band_end") - col("in_band"))
    )
    in_bin = [
        pos.between(col("band_start") * 100 - 99, col("band_end") * 100 - 1)
        for pos in places.values()
    ]
    target_bins = materialize(
        histogram.where(reduce(operator.or_, in_bin)).select(
            *keys, "band", "size", "band_start"
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        join_lookup(binned, target_bins, [*keys, "band"])
        .groupBy(*target_bins.columns, "value")
        .count()
        .withColumn("not_above", col("band_start") + running_count)
        .groupBy(*keys, "size")
        .agg(
            *_percentiles_at_ranks(
                places, lambda rank: F.min(when(col("not_above") > rank, value))
            )
        )
    )


def _percentiles_at_ranks(
    places: Mapping[str, Column], value_at: Callable[[Column], Column]
) -> list[Column]:
    """Build the percentile expressions, using `value_at` to look up the value at an integer rank."""

    def interpolate_at(pos: Column) -> Column:
        low, high = (
            value_at(integer_divide(scaled_rank, 100))
            for scaled_rank in (pos, pos + 99)
        )
        weight = pos % 100 / 100
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return [interpolate_at(pos).alias(name) for name, pos in places.items()]
