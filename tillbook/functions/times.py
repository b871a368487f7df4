"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

Spark's `timestampdiff`, `date_trunc` and `unix_micros` convert through the session time zone, so they are
off by an hour around daylight saving time transitions.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, regexp_extract, trunc

from tillbook.functions.columns import integer_divide
from tillbook.functions.money import divide_hundredths

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROSECOND = "INTERVAL '0.000001' SECOND"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d(?::\d\d(?::\d\d(?:\.\d++)?)?)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_ANY_OFFSET = r"(?: ?(?:(?:UTC|GMT)?[+-]\d\d?(?::?\d\d){0,2}|UTC|GMT|[Zz]))"
# POS terminals must send the ISO format. The lenient pattern also accepts offsets written by databases and
# loaders, such as `+00` or `-0400`.
ISO_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:\z|{_TIME}(?={_OFFSET}?\z))"
LENIENT_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:\z|{_TIME}(?={_ANY_OFFSET}?\z))"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_clock(text: Column, form: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse a trimmed ISO 8601 date or timestamp as `timestamp_ntz`, or return null. Any UTC offset is ignored."""
    return regexp_extract(text, form, 0).try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return integer_divide(end - start, expr(_MICROSECOND))


def rounded_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end` to two decimal places, rounding half away from zero."""
    return divide_hundredths(micros_between(start, end), lit(HOUR // 100))


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    return timestamp + expr(_MICROSECOND) * micros


def to_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def from_micros(micros: Column) -> Column:
    return add_micros(timestamp_literal(datetime(1970, 1, 1)), micros)


def floor_to(timestamp: Column, interval_micros: int) -> Column:
    """Round `timestamp` down to a multiple of `interval_micros` since the epoch."""
    return add_micros(timestamp, -pmod(to_micros(timestamp), lit(interval_micros)))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")
