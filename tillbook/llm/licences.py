"""Licence detection by hashing canonicalized text.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment markers, list numbers,
copyright lines and spelling variants are ignored. Any change of wording changes the digest, so matching is exact.
"""

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    inline,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm import known_licences
from tillbook.llm.frames import document_key, store
from tillbook.operators.skew import join_lookup

# Maps equivalent spellings and words, with spaces removed, to their canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Letters that differ between a spelling variant and its canonical form.
_VARIABLE_LETTERS = bytes(
    {
        ord(char)
        for variant, canonical in _SPELLING_VARIANTS.items()
        for char in variant + canonical
        if variant.count(char) != canonical.count(char)
    }
)
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"\W*?(?:copyright\W*?(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\)\s*\d{4})"
)
_LIST_NUMBER_PATTERN = re.compile(
    r"\W*(?:\d{1,2}(?:\.\d{1,2})*|[a-z]|[ivx]{2,4})[.)]\s+(?=\S)"
)
_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_UNICODE_NON_WORD_PATTERN = re.compile(r"[^\x00-\x7f\w]+")
_SEGMENTS_SCHEMA = "array<struct<scope string, line long, digest binary, last long>>"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("scope", pa.string()),
            ("line", pa.int64()),
            ("digest", pa.binary()),
            ("last", pa.int64()),
        ]
    )
)
_FINGERPRINT_SCHEMA = "struct<opening binary, length long, margin long>"
_FINGERPRINT_ARROW_TYPE = pa.struct(
    [("opening", pa.binary()), ("length", pa.int64()), ("margin", pa.int64())]
)
_PREFIX_BYTES = 8
_TEXT_BATCH_SIZE = 1000


def canonicalize_lines(text: str) -> list[str]:
    """Reduce each line to its case-folded letters and digits. Copyright lines become empty strings."""
    lines = []
    for line in (
        unicodedata.normalize("NFKC", text).casefold().replace("&", "and").splitlines()
    ):
        if _COPYRIGHT_LINE_PATTERN.match(line):
            line = ""
        elif list_marker := _LIST_NUMBER_PATTERN.match(line):
            line = line[list_marker.end() :]
        line = line.encode().translate(None, _ASCII_NON_ALNUM).decode()
        lines.append(
            line if line.isascii() else _UNICODE_NON_WORD_PATTERN.sub("", line)
        )
    return lines


class FingerprintIndex:
    """Index of catalog texts by prefix and length, used to select candidate line ranges for hashing.

    Prefixes and lengths are computed after stripping the letters that vary between spellings.
    """

    def __init__(self, fingerprints: Iterable[tuple[bytes, int, int]]):
        self._lengths: dict[bytes, set[int]] = {}
        self._margin = 0
        for prefix, length, margin in fingerprints:
            self._lengths.setdefault(bytes(prefix), set()).add(length)
            self._margin = max(self._margin, margin)
        self._widths = {len(prefix) for prefix in self._lengths}

    def runs(self, lines: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield slice bounds for each range of two or more non-empty `lines` that may match a catalog text."""
        stripped_lines = [_strip_variable_letters(line) for line in lines]
        stripped_text = b"".join(stripped_lines)
        offsets = [0, *accumulate(map(len, stripped_lines))]
        for first, start in enumerate(offsets[:-2]):
            for width in self._widths:
                for length in self._lengths.get(
                    stripped_text[start : start + width], ()
                ):
                    # Lines left empty by stripping share an offset, and at most `_margin` of them can belong to a match.
                    if (
                        length
                        and bisect_right(offsets, start) - first - 1 > self._margin
                    ):
                        continue
                    ends = range(
                        bisect_left(offsets, start + length, first + 2),
                        bisect_right(offsets, start + length),
                    )
                    yield from ((first, end) for end in ends[: self._margin + 1])


def hash_segments(
    text: str | None, index: FingerprintIndex | None = None
) -> Iterator[tuple[str, int, bytes | None, int]]:
    """Yield (scope, first line, digest, last line) for the full text, then for its paragraphs, lines and passages.

    The full text is always yielded, with a digest of None if its canonical form is empty. A passage is any other line
    range, within or across paragraphs, that matches a fingerprint in `index`.
    """
    lines = canonicalize_lines(text or "")
    full_text = "".join(lines)
    variants = [variant for variant in _SPELLING_VARIANTS if variant in full_text]

    def compute_digest(canonical: str) -> bytes:
        for variant in variants:
            canonical = canonical.replace(variant, _SPELLING_VARIANTS[variant])
        return hashlib.sha256(canonical.encode()).digest()

    yield "text", 1, compute_digest(full_text) if full_text else None, len(lines)
    paragraph_bounds = set()
    for is_non_empty, group in groupby(
        enumerate(lines, start=1), key=lambda numbered_line: bool(numbered_line[1])
    ):
        line_numbers, parts = zip(*group)
        if not is_non_empty:
            continue
        paragraph_bounds.add((line_numbers[0], line_numbers[-1]))
        if len(parts) > 1 and len(paragraph := "".join(parts)) < len(full_text):
            yield "paragraph", line_numbers[0], compute_digest(paragraph), line_numbers[
                -1
            ]
        for line_number, line in zip(line_numbers, parts):
            if len(line) < len(full_text):
                yield "line", line_number, compute_digest(line), line_number
    if index and full_text:
        line_numbers, parts = zip(
            *(
                (line_number, line)
                for line_number, line in enumerate(lines, start=1)
                if line
            )
        )
        for first, end in index.runs(parts):
            if (
                end - first < len(parts)
                and (line_numbers[first], line_numbers[end - 1]) not in paragraph_bounds
            ):
                yield "passage", line_numbers[first], compute_digest(
                    "".join(parts[first:end])
                ), line_numbers[end - 1]


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load the texts and notices in `known_licences`. Extend the result with a union, e.g. with the SPDX list's files."""
    licence_ids, texts = zip(*known_licences.entries())
    return spark.createDataFrame(pa.table({"licence": licence_ids, "text": texts}))


def scan_licences(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match `documents` against a `catalog` with `licence` and `text` columns. Returns one row per input row:

    - `doc_id`, and `digest`: the hex SHA-256 of the full canonical text, or null if that is empty or the text is null.
    - `licence`: the licence matching the entire text, if any; the smallest id if several catalog entries match.
    - `matches`: the `line`, `scope` and `licence` of each match on the full text, a paragraph, a line or a passage.
      Passages nested in a longer match are excluded, such as the sample header quoted in the GPL.
    - `licences`: the sorted, distinct licence ids in `matches`.

    Other columns are ignored. Only digests are joined, and only matches and one row per document are shuffled.
    """
    lookup = catalog.select(
        "licence",
        _extract_segments()[0].digest.alias("digest"),
        _fingerprint_text().alias("outline"),
    )
    lookup = lookup.where(col("digest").isNotNull()).groupBy("digest")
    lookup = store(
        lookup.agg(F.min("licence").alias("licence"), F.max("outline").alias("outline"))
    )
    index = FingerprintIndex(lookup.select("outline.*").distinct().collect())
    segments = documents.select(
        "doc_id",
        document_key().alias("doc_key"),
        _extract_segments(index).alias("units"),
    )
    joined = join_lookup(
        segments.select("doc_id", "doc_key", inline("units")),
        lookup.drop("outline"),
        ["digest"],
        "left",
    )
    is_full_text = col("scope") == "text"
    is_match = col("licence").isNotNull()
    by_document = joined.where(is_full_text | is_match).groupBy("doc_id", "doc_key")
    scanned = by_document.agg(
        count_if(is_full_text).alias("rows"),
        lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias("digest"),
        F.max(when(is_full_text, col("licence"))).alias("licence"),
        collect_set(when(is_match, struct("line", "scope", "licence", "last"))).alias(
            "found"
        ),
    )
    scanned = scanned.withColumn("matches", _drop_nested_matches(col("found")))
    scanned = scanned.withColumn(
        "licences", sort_array(array_distinct("matches.licence"))
    )
    exploded = scanned.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded.select("doc_id", "digest", "licence", "matches", "licences")


def _drop_nested_matches(all_matches: Column) -> Column:
    def should_keep(match: Column) -> Column:
        def contains_match(other: Column) -> Column:
            return (
                (other["line"] <= match["line"])
                & (other["last"] >= match["last"])
                & (other != match)
            )

        return (match["scope"] != "passage") | ~exists(all_matches, contains_match)

    matches = transform(
        F.filter(all_matches, should_keep), lambda match: match.dropFields("last")
    )
    return sort_array(array_distinct(matches))


def _strip_variable_letters(canonical: str) -> bytes:
    """Strip the letters that vary between spellings, so variants compare equal even when split by a line break."""
    return canonical.encode().translate(None, _VARIABLE_LETTERS)


def _fingerprint_text() -> Column:
    """Compute the stripped text's prefix and length, and a bound on the letters stripped from its ends in any spelling."""

    def compute_fingerprint(text: str | None) -> tuple[bytes, int, int]:
        canonical = "".join(canonicalize_lines(text or ""))
        stripped = _strip_variable_letters(canonical)
        n_trimmed = len(canonical) - len(canonical.strip(_VARIABLE_LETTERS.decode()))
        return (
            stripped[:_PREFIX_BYTES],
            len(stripped),
            2 * n_trimmed + max(map(len, _SPELLING_VARIANTS)),
        )

    @arrow_udf(_FINGERPRINT_SCHEMA)
    def fingerprint_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py()) for text in batch],
            _FINGERPRINT_ARROW_TYPE,
        )

    return fingerprint_udf("text")


def _extract_segments(index: FingerprintIndex | None = None) -> Column:
    @arrow_udf(_SEGMENTS_SCHEMA)
    def segments_udf(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[start : start + _TEXT_BATCH_SIZE].to_pylist()
            for start in range(0, len(batch), _TEXT_BATCH_SIZE)
        )
        segment_chunks = (
            [list(hash_segments(text, index)) for text in chunk] for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(chunk, _SEGMENTS_ARROW_TYPE) for chunk in segment_chunks]
        )

    # Mark the UDF as nondeterministic so that filters on its result do not evaluate it twice.
    return segments_udf.asNondeterministic()("text")
