"""Validation rules that split incoming sales and statuses into clean, typed records and rejected records.

Validation works row by row, so batch and streaming jobs share it. Columns other than the
record's own fields are passed through.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    octet_length,
    struct,
    substring_index,
    to_json,
    when,
)

from tillbook.functions.columns import built_once, block_filter_pushdown
from tillbook.functions.text import null_to_empty, parse_number, split_csv, trim
from tillbook.functions.times import parse_clock
from tillbook.operators.ranking import first_per_key
from tillbook.schemas import CURRENCIES, SALES_FIELDS, STATUS_FIELDS, STATUSES

MAX_FIELD_LENGTH = 131_072

# Rejection reasons, worded as audit consumers expect them. `{}` is a placeholder for a column name or value.
PARSE_ERROR = "CSV parse error: "
MISSING_FIELD = "Missing required field: {}"
INVALID_CURRENCY = "Invalid currency: {}"
NOT_A_NUMBER = "Financial anomaly: could not convert string to float: '{}'"
NOT_POSITIVE = "Financial anomaly: Amount debe ser positivo"
INVALID_STATUS = "Invalid status: {}"
INVALID_DATE = "Invalid date: {}"

REJECTED_LINES_SCHEMA = (
    "source string, reason string, raw string, file_name string, line_no bigint"
)
REJECTED_RECORDS_SCHEMA = "source string, reason string, raw string, record_id bigint, received_at timestamp_ntz"


@dataclass(frozen=True)
class Rule:
    """A validation rule for one field's trimmed and typed value. `reason` may include the field's raw value."""

    field: str
    broken: Callable[[Column], Column]
    reason: str

    def verdict(self, cleaned_value: Column) -> Column:
        prefix, placeholder, suffix = self.reason.partition("{}")
        message = (
            concat(lit(prefix), null_to_empty(col(self.field)), lit(suffix))
            if placeholder
            else lit(prefix)
        )
        return when(self.broken(cleaned_value), message)


@dataclass(frozen=True, eq=False)
class Source:
    """The fields and validation rules of an input source. Required fields are checked first, then the rules in order."""

    name: str
    fields: Sequence[str]
    required: Sequence[str]
    readers: Mapping[str, Callable[[Column], Column]]
    rules: Sequence[Rule]

    @property
    def header(self) -> str:
        return ",".join(self.fields)


SALES = Source(
    name="sales",
    fields=SALES_FIELDS,
    required=("transaction_id", "sku"),
    readers={"amount": parse_number},
    rules=(
        Rule(
            "currency", lambda currency: ~currency.isin(*CURRENCIES), INVALID_CURRENCY
        ),
        Rule("amount", lambda amount: amount.isNull(), NOT_A_NUMBER),
        Rule("amount", lambda amount: amount <= 0, NOT_POSITIVE),
    ),
)

LOGS = Source(
    name="logs",
    fields=STATUS_FIELDS,
    required=STATUS_FIELDS,
    readers={"status_date": parse_clock},
    rules=(
        Rule("status_name", lambda status: ~status.isin(*STATUSES), INVALID_STATUS),
        Rule("status_date", lambda date: date.isNull(), INVALID_DATE),
    ),
)


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of its content."""
    return lines.where(col("line_no") != 1)


def parse_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Add `parsed` and the source's string fields: '' if missing, and all null if `line` cannot be parsed."""
    cells, is_parsed, field_exprs = _build_parse_exprs(source)
    return (
        lines.withColumn("cells", cells)
        .withColumn("parsed", is_parsed)
        .withColumns(field_exprs)
        .drop("cells")
    )


@built_once
def _build_parse_exprs(source: Source) -> tuple[Column, Column, dict[str, Column]]:
    line, cells = col("line"), col("cells")
    is_oversized = (octet_length(line) > MAX_FIELD_LENGTH) & exists(
        cells, lambda cell: length(cell) > MAX_FIELD_LENGTH
    )
    is_parsed = ~(
        (line == "") | line.contains("\r") | line.contains("\n") | is_oversized
    )
    field_exprs = {
        name: when(col("parsed"), null_to_empty(get(cells, i)))
        for i, name in enumerate(source.fields)
    }
    return split_csv(line), is_parsed, field_exprs


def validate_records(records: DataFrame, source: Source) -> DataFrame:
    """Add the `reason` of the first failed rule. Fields are trimmed and typed, or set to null for rejected records."""
    trimmed, typed, reason, field_exprs = _build_validation_exprs(
        source, "parsed" in records.columns
    )
    validated = (
        records.withColumns(trimmed)
        .withColumns(typed)
        .withColumn("reason", reason)
        .withColumns(field_exprs)
    )
    return block_filter_pushdown(
        validated.drop("parsed", *trimmed, *typed), "reason", *source.fields
    )


@built_once
def _build_validation_exprs(
    source: Source, from_lines: bool
) -> tuple[dict, dict, Column, dict]:
    trimmed = {
        f"trimmed_{name}": null_to_empty(trim(col(name))) for name in source.fields
    }
    typed = {
        f"typed_{name}": parser(col(f"trimmed_{name}"))
        for name, parser in source.readers.items()
    }
    cleaned = {
        name: col(f"typed_{name}" if name in source.readers else f"trimmed_{name}")
        for name in source.fields
    }

    reasons = [when(~col("parsed"), PARSE_ERROR)] if from_lines else []
    reasons += [
        when(col(f"trimmed_{name}") == "", MISSING_FIELD.format(name))
        for name in source.required
    ]
    reasons += [rule.verdict(cleaned[rule.field]) for rule in source.rules]
    return (
        trimmed,
        typed,
        coalesce(*reasons),
        {name: when(is_valid(), value) for name, value in cleaned.items()},
    )


def validate_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse and validate CSV lines. The original line is kept in `raw` for rejected records only."""
    validated = validate_records(parse_lines(lines, source), source)
    return validated.withColumns(
        {"source": lit(source.name), "raw": when(~is_valid(), col("line"))}
    ).drop("line")


def check_feed(feed: DataFrame, source: Source) -> DataFrame:
    """Validate feed records. The original fields are kept as JSON in `raw` for rejected records only."""
    validated = validate_records(feed.withColumn("raw", struct(*source.fields)), source)
    return validated.withColumns(
        {"source": lit(source.name), "raw": when(~is_valid(), to_json("raw"))}
    )


def is_valid() -> Column:
    return col("reason").isNull()


def is_from(source: Source) -> Column:
    return col("source") == source.name


def rule_name() -> Column:
    """Extract the category from a rejection reason, such as 'Financial anomaly'."""
    return substring_index("reason", ":", 1)


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.where(is_valid()).drop("source", "reason", "raw")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.where(~is_valid()).drop(*SALES_FIELDS, *STATUS_FIELDS)


def deduplicate_sales_lines(
    sales: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid sales lines, keeping the first per transaction by file name and line number."""
    return first_per_key(
        sales, [*scope_cols, "transaction_id"], ["file_name", "line_no"]
    )


def deduplicate_sales_records(sales: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid sales records, keeping `columns` from the one with the lowest `record_id` per transaction."""
    return first_per_key(
        sales.select("transaction_id", "record_id", *columns),
        ["transaction_id"],
        ["record_id"],
    )


def get_valid_sales_records(sales_feed: DataFrame) -> DataFrame:
    """Return the valid rows of a sales feed, including duplicates and resent records."""
    return filter_valid(validate_records(sales_feed, SALES))


def feed_sales(sales_feed: DataFrame, *columns: str) -> DataFrame:
    """Return one valid sale per transaction, projecting to the given columns before the shuffle."""
    return deduplicate_sales_records(get_valid_sales_records(sales_feed), *columns)


def feed_statuses(status_feed: DataFrame) -> DataFrame:
    """Return the valid rows of a status feed, including duplicates."""
    return filter_valid(validate_records(status_feed, LOGS))
