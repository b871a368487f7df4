"""Column expressions over a sale's status history, evaluated per row without a shuffle.

For sorting and comparison, each entry is packed into a bigint: epoch microseconds followed by two
status bits. Packed entries sort by date, then lifecycle order. Spark's array set functions can also
hash them, whereas they take quadratic time on structs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.functions import times
from tillbook.functions.columns import let
from tillbook.functions.text import parse_json, trim
from tillbook.schemas import STATUSES

REPR_ENTRY_PATTERN = r"\{[^{}]*+\}"
REPR_LIST_PATTERN = rf"\A\[(?:{REPR_ENTRY_PATTERN}[\s,]*+)*+\]\z"
REPR_STATUS_PATTERN = r"""'status': (['"])(.*?)\1"""
REPR_DATE_PATTERN = (
    r"\A[^}]*?'date': [a-z.]++\((\d++), ?(\d++), ?(\d++), ?(\d++), ?(\d++)[^}]*+\}"
)


def first_date(history: Column, status: str) -> Column:
    """Return the earliest date of `status`, or null if it is absent. All entries must have a date.

    Sorts entries by status, then date, because sorting supports codegen and higher-order functions do not.
    """
    entries = sort_array(history)
    return get(entries, array_position(entries["status"], status).cast("int") - 1)[
        "date"
    ]


def last_date(history: Column, status: str) -> Column:
    return array_max(
        transform(history, lambda entry: when(entry["status"] == status, entry["date"]))
    )


def drop_undated(history: Column) -> Column:
    return F.filter(history, lambda entry: entry["date"].isNotNull())


def filter_since(history: Column, start_time: Column) -> Column:
    return F.filter(history, lambda entry: entry["date"] >= start_time)


def has_status(history: Column, status: str) -> Column:
    return coalesce(array_contains(history["status"], status), lit(False))


def latest_status(history: Column) -> Column:
    """Return the status of the latest entry, breaking ties by the later lifecycle stage."""
    return unpack_status(array_max(pack_all(history)))


def pack_entry(status: Column, date: Column) -> Column:
    return times.to_micros(date) * 4 + array_position(lit(list(STATUSES)), status) - 1


def pack_all(history: Column) -> Column:
    return transform(history, lambda entry: pack_entry(entry["status"], entry["date"]))


def unpack_sorted(packed: Column) -> Column:
    """Unpack an array of packed entries into a history sorted by date, then lifecycle order."""

    def unpack(entry: Column) -> Column:
        return struct(
            unpack_status(entry).alias("status"),
            times.from_micros(unpack_micros(entry)).alias("date"),
        )

    return transform(sort_array(packed), unpack)


def pack_sorted_distinct(history: Column) -> Column:
    """Pack, deduplicate and sort the entries of a history."""
    return sort_array(array_distinct(pack_all(history)))


def steps(sorted_entries: Column) -> Column:
    """Pair each packed `entry` with the `following` one, which is null for the last entry."""
    return arrays_zip(
        sorted_entries.alias("entry"),
        F.slice(sorted_entries, 2, size(sorted_entries)).alias("following"),
    )


def distinct_transitions(sorted_entries: Column) -> Column:
    """Return the distinct status transitions in the same format as `steps`, ignoring dates."""
    pairs = transform(
        sorted_entries,
        lambda entry, i: entry.bitwiseAND(3) * 4
        + get(sorted_entries, i + 1).bitwiseAND(3),
    )
    return transform(
        array_distinct(pairs),
        lambda pair: struct(
            shiftright(pair, 2).alias("entry"), pair.alias("following")
        ),
    )


def unpack_status(packed: Column) -> Column:
    return get(lit(list(STATUSES)), packed.bitwiseAND(3).cast("int"))


def unpack_micros(packed: Column) -> Column:
    return shiftright(packed, 2)


def is_python_repr(text: Column) -> Column:
    """Check whether a stored history uses the legacy loader's format: a Python list repr inside a JSON string."""
    return ltrim(text, lit(" \t\r\n")).startswith('"')


def parse_history(text: Column) -> Column:
    """Parse a stored history, preserving entry order. Return null if the document itself is malformed."""
    legacy_entries = let(parse_json(text, "string"), _parse_repr_entries)
    json_entries = parse_json(text, "array<struct<status: string, date: string>>")
    return when(is_python_repr(text), legacy_entries).otherwise(
        transform(json_entries, _parse_json_entry)
    )


def _parse_json_entry(entry: Column) -> Column:
    return struct(
        entry["status"].alias("status"),
        times.parse_clock(trim(entry["date"])).alias("date"),
    )


def _parse_repr_entries(printed: Column) -> Column:
    entries = regexp_extract_all(printed, lit(REPR_ENTRY_PATTERN), 0)
    return when(printed.rlike(REPR_LIST_PATTERN), transform(entries, _parse_repr_entry))


def _parse_repr_entry(entry: Column) -> Column:
    """Parse one repr entry, truncating its date to the minute to match previously published figures."""
    status = get(regexp_extract_all(entry, lit(REPR_STATUS_PATTERN), 2), 0)
    date = regexp_replace(entry, REPR_DATE_PATTERN, "$1-$2-$3 $4:$5").try_cast(
        "timestamp_ntz"
    )
    return struct(status.alias("status"), date.alias("date"))
