"""Declarative data quality checks. All checks on a model share one scan, and all models share one shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from tillbook.operators.skew import with_group_totals


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    A row fails if its value matches the `suspect` predicate and occurs at least `least_copies` times.
    Failures are counted per row, or per distinct value if `per_value` is set.
    """

    model: str
    column: str
    test: str
    suspect: Callable[[Column], Column]
    per_value: bool = False
    least_copies: int = 1

    def suspects_row(self) -> Column:
        return self.suspect(col(self.column))


def not_null(model: str, *columns: str) -> list[Check]:
    return [
        Check(model, column, "not_null", lambda value: value.isNull())
        for column in columns
    ]


def unique(model: str, column: str) -> Check:
    return Check(
        model,
        column,
        "unique",
        lambda value: value.isNotNull(),
        per_value=True,
        least_copies=2,
    )


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    return Check(
        model,
        column,
        "accepted_values",
        lambda value: ~value.isin(*accepted),
        per_value=True,
    )


def positive(model: str, column: str) -> Check:
    return Check(
        model, column, f"{column}_positive", lambda value: value.isNull() | (value <= 0)
    )


def count_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check, with its `failures` count and a `passed` flag."""

    def find_candidates(model: str) -> DataFrame:
        exprs = [
            _failure_candidate(index, check)
            for index, check in enumerate(checks)
            if check.model == model
        ]
        per_row = models[model].select(array(*exprs).alias("found"))
        return per_row.select(inline_outer("found")).dropna(subset="check")

    def lookup_by_check(values: list) -> Column:
        return lit(values)[col("check")]

    candidates = reduce(
        DataFrame.unionByName,
        map(find_candidates, dict.fromkeys(check.model for check in checks)),
    )
    failures = (
        candidates.groupBy("check", "value")
        .count()
        .where(
            col("count") >= lookup_by_check([check.least_copies for check in checks])
        )
        .select(
            "check",
            when(lookup_by_check([check.per_value for check in checks]), 1).otherwise(
                col("count")
            ),
        )
    )
    zero_counts = candidates.sparkSession.range(len(checks), numPartitions=1).select(
        col("id").cast("int").alias("check"), lit(0).alias("failures")
    )
    totals = (
        zero_counts.union(failures)
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
    )
    return totals.select(
        lookup_by_check([check.model for check in checks]).alias("model"),
        lookup_by_check([check.column for check in checks]).alias("column_name"),
        lookup_by_check([check.test for check in checks]).alias("test"),
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def _failure_candidate(index: int, check: Check) -> Column:
    value = col(check.column) if check.per_value else lit(None)
    return when(
        check.suspects_row(),
        struct(lit(index).alias("check"), value.cast("string").alias("value")),
    )


def failing_rows(model_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per check it fails, with `test` and `column_name` as the first columns."""
    df, failure_labels = model_df, []
    for check in checks:
        is_failure = check.suspects_row()
        if check.least_copies > 1:
            count_col = f"copies_of_{check.column}"
            df = with_group_totals(df, check.column, **{count_col: count("*")})
            is_failure &= col(count_col) >= check.least_copies
        label = struct(
            lit(check.test).alias("test"), lit(check.column).alias("column_name")
        )
        failure_labels.append(when(is_failure, label))
    return df.select(inline(array(*failure_labels)), *model_df.columns).dropna(
        subset="test"
    )
