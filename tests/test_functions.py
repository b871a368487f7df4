"""Test the column functions against Python's parsers and exact fractions. The malformed input is synthetic."""

import csv
import itertools
import json
import math
import random
import sys
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from tests.support import make_df, collect_rows
from tillbook.functions import history, money, text, times
from tillbook.schemas import STATUS_HISTORY_TYPE


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in collect_rows(df.select(function(col("value")).alias("result")))
    ]


def all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def round_half_away_from_zero(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_trim_removes_exactly_unicode_whitespace(spark):
    # Python also treats four ASCII separators as whitespace, which Unicode does not.
    whitespace = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    )
    edge_chars = (
        whitespace
        + "!~\x00\x1f\x7fñ\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}\N{GRINNING FACE}"
    )
    values = [""] + [
        template.format(char)
        for char in edge_chars
        for template in ("{0}", "{0}a", "a{0}", "{0}a{0}b{0}{0}")
    ]
    assert apply_column_function(spark, text.trim, [*values, None]) == [
        value.strip(whitespace) for value in values
    ] + [None]


def test_split_csv_matches_python_csv_reader(spark):
    lines = all_strings('a," \\', 6)
    for line, fields in zip(lines, apply_column_function(spark, text.split_csv, lines)):
        expected = next(csv.reader([line]))
        assert fields in (expected, [*expected, ""]), line


def test_split_csv_preserves_long_quoted_field(spark):
    field = 'x",' * 100_000
    line = '"' + field.replace('"', '""') + '",next'
    assert apply_column_function(spark, text.split_csv, [line])[0][:2] == [
        field,
        "next",
    ]


def test_parse_number_matches_python_float(spark):
    def parse_finite_float(value: str) -> float | None:
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    values = all_strings("07.e+-d", 5) + [
        "nan",
        "inf",
        "Infinity",
        "0x1p3",
        "1f",
        "1E400",
        "1e-400",
    ]
    assert apply_column_function(spark, text.parse_number, values) == [
        parse_finite_float(value) for value in values
    ]
    assert (
        apply_column_function(spark, text.parse_number, ["1_000", "٣", "", None])
        == [None] * 4
    )


def test_timestamp_parsing_ignores_utc_offset(spark):
    time_parts = ["", "T00", " 00:30", "T23:59:59", "T00:30:00.5", " 10:00:00.1234569"]
    values = [
        date_part + time_part + (offset if time_part else "")
        for date_part in (
            "2025-09-07",
            "2024-02-29",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
        )
        for time_part in time_parts
        for offset in ("", "Z", "-04:00", "+23:00")
    ]
    expected = [datetime.fromisoformat(value).replace(tzinfo=None) for value in values]
    assert apply_column_function(spark, times.parse_clock, values) == expected


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        "2026",
        "2026-1-5",
        "2025-02-29",
        "2026-01-05T",
        "2026-01-05T24:00",
        "2026-01-05T10:00:60",
        "now",
        None,
    ]
    assert apply_column_function(spark, times.parse_clock, values) == [None] * len(
        values
    )


def test_hours_between_rounds_half_away_from_zero_and_ignores_dst(spark):
    start = datetime(2025, 9, 6, 23)
    end_times = [
        start + timedelta(seconds=seconds)
        for seconds in (17.999999, 18, -18, 5400, 86_400)
    ]
    hours = apply_column_function(
        spark,
        lambda end: times.rounded_hours_between(times.timestamp_literal(start), end),
        end_times,
        "timestamp_ntz",
    )
    assert hours == [0, 0.01, -0.01, 1.5, 24]


def test_parse_json_requires_single_complete_document(spark):
    valid_json = '{"a": "x", "b": [1, {"c": "}"}]}'
    invalid_inputs = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("]", "x", ",1", valid_json, ",null")
    ]
    invalid_inputs += ["{'a': 'x'}", '{"a": "x",}', f"[{valid_json}]", None]
    values = apply_column_function(
        spark,
        lambda value: text.parse_json(value, "struct<a: string>")["a"],
        [f" {valid_json}\n", *invalid_inputs],
    )
    assert values == ["x"] + [None] * len(invalid_inputs)


def test_parse_history_reads_python_repr_at_minute_precision(spark):
    history_repr = (
        "[{'status': 'CREATED', 'date': datetime.datetime(2025, 6, 2, 9, 5, 33, 120, tzinfo=<UTC>)}\n"
        " {'status': None, 'date': datetime.datetime(2025, 12, 31, 0, 0, tzinfo=<UTC>)}\n"
        " {'status': 'held (2)', 'date': datetime.datetime(2025, 1, 1, 1, 1)}\n"
        " {'status': 'PENDING', 'date': datetime.datetime(2025, 2, 30, 1, 1, tzinfo=<UTC>)}\n"
        " {'status': '', 'date': None}]"
    )
    expected = [
        {"status": "CREATED", "date": datetime(2025, 6, 2, 9, 5)},
        {"status": None, "date": datetime(2025, 12, 31)},
        {"status": "held (2)", "date": datetime(2025, 1, 1, 1, 1)},
        {"status": "PENDING", "date": None},
        {"status": "", "date": None},
    ]
    serialized = [
        json.dumps(history_repr),
        '"[]"',
        json.dumps(history_repr[:-1]),
        json.dumps(history_repr)[:-1],
    ]
    assert apply_column_function(spark, history.parse_history, serialized) == [
        expected,
        [],
        None,
        None,
    ]


def test_packed_entries_sort_by_date_then_lifecycle_order(spark):
    early = datetime(1, 1, 1, 0, 0, 0, 1)
    late = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    ordered = [
        ("PENDING", early),
        ("COMPLETED", early),
        ("CREATED", late),
        ("REFUNDED", late),
        ("REFUNDED", late),
    ]
    entries = [{"status": status, "date": timestamp} for status, timestamp in ordered]
    packed = apply_column_function(
        spark, history.pack_all, [entries[::-1]], STATUS_HISTORY_TYPE
    )
    assert apply_column_function(
        spark, history.unpack_sorted, packed, "array<bigint>"
    ) == [entries]


def test_money_rounding_matches_exact_fractions(spark):
    rng = random.Random(5)
    rates = [Decimal(rng.choice(["2", "0.4", "3.7", "800"])) for _ in range(400)]
    cents_by_group = [
        [rng.randrange(-(10**exponent), 10**exponent) for exponent in (2, 5, 11)]
        for _ in rates
    ]
    rows = [
        (group_id, rate, cents / 100)
        for group_id, rate in enumerate(rates)
        for cents in cents_by_group[group_id]
    ]
    total_usd = money.round_to_cents(
        money.divide(money.total(money.of(col("amount"))), col("rate"))
    )
    totals_df = (
        make_df(spark, rows, "id int, rate decimal(18,6), amount double")
        .groupBy("id", "rate")
        .agg(total_usd)
    )
    expected = [
        round_half_away_from_zero(Fraction(sum(group_cents), 100) / Fraction(rate))
        for group_cents, rate in zip(cents_by_group, rates)
    ]
    assert [row[2] for row in sorted(collect_rows(totals_df))] == expected


def test_extreme_amounts_do_not_overflow_or_underflow(spark):
    df = make_df(
        spark,
        [(0, 1e300), (0, 1.0), (1, 1e-30), (2, None), (3, 1e20), (3, None)],
        "id int, amount double",
    )
    totals_df = df.groupBy("id").agg(
        money.to_unrounded_double(money.total(money.of(col("amount"))))
    )
    assert sorted(collect_rows(totals_df)) == [
        (0, 1e300),
        (1, 1e-30),
        (2, None),
        (3, 1e20),
    ]
