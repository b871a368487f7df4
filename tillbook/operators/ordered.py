"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned into
slices. The window is evaluated per slice, then combined with one value carried over from the
preceding slices, such as their last value or running total.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillbook.operators import sizes, skew
from tillbook.sources.storage import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must have no ties within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group `df` by `keys`. With no keys, all rows form a single group, which is always range-partitioned."""
        if not keys:
            return cls(keys, order_by, None, _range_partition(df, keys, order_by))
        df = materialize(df)
        hot_keys = list(skew.find_hot_keys(df, keys))
        if not hot_keys:
            return cls(keys, order_by, df, None)
        is_hot = skew.hash_keys(keys).isin(hot_keys)
        return cls(
            keys,
            order_by,
            df.where(~is_hot),
            _range_partition(df.where(is_hot), keys, order_by),
        )

    def lag(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value`, which must not be null."""
        last = max_by(value, struct(*self.order))
        return self._add(name, F.lag(value), last, F.lag("summary").over, coalesce)

    def lead(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's `value`, which must not be null."""
        first = min_by(value, struct(*self.order))
        return self._add(name, F.lead(value), first, F.lead("summary").over, coalesce)

    def running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of `value`, including the current row. `value` must not be null."""
        return self._running(
            name,
            F.sum,
            value,
            lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        )

    def running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running maximum of `value`, including the current row and ignoring nulls."""
        return self._running(name, F.max, value, greatest)

    def row_number(self, name: str) -> "OrderedGroups":
        return self.running_sum(name, lit(1))

    def where(self, condition: Column) -> "OrderedGroups":
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def rows(self) -> DataFrame:
        parts = [
            part.drop("group", "slice")
            for part in (self.whole, self.sliced)
            if part is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    def _running(
        self, name: str, aggregate: Callable, value: Column, combine: Callable
    ) -> "OrderedGroups":
        def aggregate_preceding(slice_window: WindowSpec) -> Column:
            return aggregate("summary").over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._add(
            name, aggregate(value), aggregate(value), aggregate_preceding, combine
        )

    def _add(
        self,
        name: str,
        window_expr: Column,
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add `window_expr` as column `name`.

        For sliced groups, `summary` aggregates each slice, `carry` derives a value from the other slices'
        summaries, and `combine` merges that value with the slice-local result.
        """

        def add_to_whole_groups(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name,
                window_expr.over(Window.partitionBy(*self.keys).orderBy(*self.order)),
            )

        def add_to_slices(df: DataFrame) -> DataFrame:
            # Slices are ranges, so there is at most one summary per slice plus one per hot group.
            summaries = df.groupBy("group", "slice").agg(summary.alias("summary"))
            carried = carry(Window.partitionBy("group").orderBy("slice")).alias(
                "carried"
            )
            local_result = window_expr.over(
                Window.partitionBy("group", "slice").orderBy(*self.order)
            )
            return (
                df.join(
                    broadcast(summaries.select("group", "slice", carried)),
                    ["group", "slice"],
                )
                .withColumn(name, combine(local_result, col("carried")))
                .drop("carried")
            )

        return self._apply(add_to_whole_groups, add_to_slices)

    def _apply(
        self, transform_whole: Callable, transform_sliced: Callable
    ) -> "OrderedGroups":
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition `df` into slices. Boundaries are sampled, so checkpoint to keep them stable across reads."""
    partitioned = df.repartitionByRange(sizes.shuffle_partitions(df), *keys, *order_by)
    return materialize(
        partitioned.withColumns({"group": struct(*keys), "slice": spark_partition_id()})
    )
