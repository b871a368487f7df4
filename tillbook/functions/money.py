"""Money arithmetic that is accurate to the cent regardless of Spark's summation order.

Amounts are stored as doubles, but floating-point error can push a sum to either side of a half cent. A money
value is therefore a struct of a decimal (`exact`) and a double residual (`rest`). The residual is 0 for
ordinary prices; it holds what the decimal cannot represent, so an outlier such as 1e300 neither fails
a job nor gets dropped. The two fields are added and subtracted independently.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, struct, try_divide, when

from tillbook.functions.columns import integer_divide

SCHEMA = "struct<exact: decimal(38,12), rest: double>"


def _make_money(exact: Column, residual: Column) -> Column:
    return struct(exact.alias("exact"), residual.alias("rest"))


def of(amount: Column) -> Column:
    """Convert a double to money. Amounts below 1e14 are exact, and 1e12 of them can be summed without overflow."""
    exact = coalesce(amount.try_cast("decimal(26,12)"), lit(0))
    # The cast above goes through a string. Nearly all amounts are whole cents, which convert several times faster.
    cents = rint(amount * 100)
    is_whole_cents = (F.abs(cents) < 1e15) & (cents / 100 == amount)
    return _make_money(
        when(is_whole_cents, cents.cast("bigint") * Decimal("0.01"))
        .otherwise(exact)
        .cast("decimal(38,12)"),
        when(is_whole_cents, 0.0).otherwise(amount - exact.cast("double")),
    )


def total(value: Column, over: WindowSpec | None = None) -> Column:
    """Sum money values, as an aggregate or over a window."""
    sums = [F.sum(value["exact"]), F.sum(value["rest"])]
    return _make_money(*(part.over(over) if over else part for part in sums))


def subtract(value: Column, other: Column) -> Column:
    return _make_money(value["exact"] - other["exact"], value["rest"] - other["rest"])


def divide(value: Column, divisor: Column) -> Column:
    """Divide money by a rate or count, to at least 16 decimal places. A zero or null divisor gives null fields."""
    # Reduce the precision first: the fewer integer digits the dividend has, the larger the quotient's scale in Spark.
    narrowed = value["exact"].try_cast("decimal(28,12)")
    overflow = when(narrowed.isNull(), value["exact"].cast("double")).otherwise(0.0)
    return _make_money(
        try_divide(coalesce(narrowed, lit(0)), divisor),
        try_divide(value["rest"] + overflow, divisor.cast("double")),
    )


def to_unrounded_double(value: Column) -> Column:
    return value["exact"].cast("double") + value["rest"]


def round_to_cents(value: Column) -> Column:
    """Convert money to a double with two decimal places, rounding half away from zero.

    The value is first rounded to 12 decimal places, so that quotients such as 1/3 and 1/6 sum to exactly one half.
    """
    decimal_value = value["exact"].try_cast("decimal(37,12)") + value["rest"].try_cast(
        "decimal(37,12)"
    )
    return coalesce(
        F.round(decimal_value, 2).cast("double"), to_unrounded_double(value)
    )


def divide_hundredths(hundredths: Column, count: Column) -> Column:
    """Divide integer `hundredths` by `count` and return the result in units, to two decimal places.

    Rounds half away from zero. Returns null unless `count` is positive.
    """
    half = integer_divide(count, 2)
    adjusted = hundredths + when(hundredths < 0, -half).otherwise(half)
    return when(count > 0, integer_divide(adjusted, count) / 100)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to two decimal places."""
    return divide_hundredths(numerator * 10_000, denominator)
