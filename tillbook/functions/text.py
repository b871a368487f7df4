"""Cleaning and parsing of raw text: whitespace, numbers, CSV lines and JSON documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook.functions.columns import let

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Possessive quantifiers avoid backtracking on very long fields.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CSV_FIELD_PATTERN = rf"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)(?:,|\z)"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in `trim` only strips spaces.

    Nearly every value starts and ends with a visible ASCII character, and checking that is much cheaper than trimming.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    return when(text.between("!", "~") & last_byte.between(b"!", b"~"), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def sql_literal(text: str) -> str:
    """Quote `text` as a Spark SQL string literal. Dollar signs are also escaped to prevent variable substitution."""
    return (
        "'"
        + "".join(
            c if c.isprintable() and c not in "\\'$" else _escape_char(c) for c in text
        )
        + "'"
    )


def _escape_char(character: str) -> str:
    return f"\\{character}" if character in "\\'" else f"\\U{ord(character):08x}"


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def parse_number(text: Column) -> Column:
    """Parse trimmed `text` in ASCII decimal notation as a finite double, or return null.

    A plain cast would also accept `7d`, `nan` and `1E400`.
    """
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. The result may have an extra trailing empty field.

    An unclosed quote extends to the end of the line, and text after a closing quote is appended to the field.
    """
    unquoted_fields = transform(
        regexp_extract_all(line, lit(_CSV_FIELD_PATTERN), 1), _unquote
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    content, suffix = (
        regexp_extract(cell, rf"(?s){_QUOTED_FIELD_PATTERN}(.*)", group)
        for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(cell)


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` as exactly one complete JSON document with the given schema, or return null.

    `from_json` alone ignores trailing text and may return a partial result for a truncated document. To detect this,
    the document is wrapped in an array with a sentinel as the second element: a hash of the text, which the text
    itself cannot contain. Finding the sentinel proves the parser reached the end. The schema's first leaf must be
    a string.
    """
    prefix, suffix, get_leaf = _find_first_leaf(
        DataType.fromDDL(f"document {schema}")[0].dataType
    )
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(f",{prefix}"), sentinel, lit(f"{suffix}]"))
    parsed = from_json(wrapped, f"array<{schema}>", STRICT_JSON_OPTIONS)
    return let(
        parsed, lambda pair: when(get_leaf(get(pair, 1)) == sentinel, get(pair, 0))
    )


def _find_first_leaf(
    data_type: DataType,
) -> tuple[str, str, Callable[[Column], Column]]:
    """Return the JSON prefix and suffix around the first string leaf of `data_type`, and an accessor for that leaf."""
    if isinstance(data_type, ArrayType):
        prefix, suffix, get_leaf = _find_first_leaf(data_type.elementType)
        return f"[{prefix}", f"{suffix}]", lambda value: get_leaf(get(value, 0))
    if isinstance(data_type, StructType):
        prefix, suffix, get_leaf = _find_first_leaf(data_type[0].dataType)
        return (
            f'{{"{data_type[0].name}":{prefix}',
            f"{suffix}}}",
            lambda value: get_leaf(value[data_type[0].name]),
        )
    return '"', '"', lambda value: value
