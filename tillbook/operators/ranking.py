"""First-row and top-k selection per group. Both operators reduce each input partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order_by` order, breaking ties on the remaining columns."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_by, *other_cols)).alias("first"))
        .select(*keys, "first.*")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with a one-based `rank`.

    Spark plans the filter as a partial `WindowGroupLimit`, so each task shuffles at most `k` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)
