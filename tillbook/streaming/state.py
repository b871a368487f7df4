"""Helpers for keeping a bounded multiset of values in streaming aggregation state.

A plain list would grow without bound for a hot key. Spark's frequent-items aggregate retains all values with exact
counts up to a limit and has a fixed size beyond it. On overflow, a job must read the values from its own log.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    count,
    flatten,
    lit,
    transform,
    when,
)

MOST_VALUES = 2000


def collect_value_counts(column: Column) -> Column:
    """Collect non-null values into an array of (`item`, `count`) structs, or null if the total exceeds `MOST_VALUES`."""
    value_counts = call_function(
        "approx_top_k", column, lit(MOST_VALUES + 1), lit(MOST_VALUES + 1)
    )
    return when(
        count(column) <= MOST_VALUES,
        F.filter(value_counts, lambda entry: entry["item"].isNotNull()),
    )


def values(value_counts: Column) -> Column:
    """Expand the output of `collect_value_counts` into an array with each value repeated `count` times."""
    return flatten(
        transform(
            value_counts,
            lambda entry: array_repeat(entry["item"], entry["count"].cast("int")),
        )
    )
