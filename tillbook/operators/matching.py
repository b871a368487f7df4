"""Null-safe semi and anti joins of a large table against a batch of keys. Keys are size-checked before broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillbook.operators import sizes, skew


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all of its columns, using null-safe equality."""
    if sizes.fits_broadcast(keys_df) or sizes.fits_broadcast(
        keys_df := keys_df.distinct()
    ):
        return _null_safe_join(df, broadcast(keys_df), "left_semi")
    salted, replicated_keys = skew.salt(
        df, keys_df, keys_df.columns, skew.find_hot_keys(df, keys_df.columns)
    )
    return _null_safe_join(salted, replicated_keys.hint("merge"), "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that `semi_join` excludes. Assumes the join key is unique in `df`."""
    hinted_keys = (
        broadcast(keys_df)
        if sizes.fits_broadcast(keys_df)
        else keys_df.distinct().hint("merge")
    )
    return _null_safe_join(df, hinted_keys, "left_anti")


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"own.{name}").eqNullSafe(col(f"listed.{name}")) for name in keys_df.columns
    ]
    return df.alias("own").join(keys_df.alias("listed"), conditions, how)
