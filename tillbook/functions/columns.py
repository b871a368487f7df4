"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, inline, lit, struct, transform


def built_once(build: Callable) -> Callable:
    """Cache the expressions returned by `build` per SparkContext.

    Each expression node takes several JVM calls to build. Without caching, a rule set costs half a second
    in every job and every streaming micro-batch.
    """
    cached_build = cache(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return transform(array(value), body)[0]


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on `columns` from being pushed below the projection that computes them.

    Predicate pushdown inlines a column's full expression into the filter, which would parse each
    line a dozen times. Filters on other columns are still pushed down to the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate towards zero, without casting to double."""
    return call_function("div", numerator, lit(denominator))
