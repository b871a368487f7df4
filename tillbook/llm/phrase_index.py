"""A positional inverted index with exact phrase and proximity search, using only built-in functions."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
    when,
)

from tillbook.llm.frames import document_key, store
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder

# Matches anything but ASCII punctuation, whitespace and control characters. Lowercasing does not affect tokenization.
# Listing the characters individually lets the regex engine use a lookup table, which is much faster than range checks.
_TERM_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
# Number of rarest terms per phrase whose posting lists are intersected one at a time. The rest share one final step.
_LEADING_TERMS = 2
_CANDIDATE_COLUMNS = ("phrase_id", "length", "doc_key", "doc_id", "start")


def extract_terms(text_col: str) -> Column:
    """Tokenize text into terms, lowercasing only A-Z. Returns an empty array for null.

    `lower` is much faster than `translate`, but is only safe on ASCII text.
    """
    translated = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(
        octet_length(text_col) == length(text_col), lower(text_col)
    ).otherwise(translated)
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(_TERM_PATTERN), 0)


def term_count(text_col: str) -> Column:
    return regexp_count(coalesce(text_col, lit("")), lit(_TERM_PATTERN)).cast("long")


@dataclass(frozen=True)
class PhraseIndex:
    postings: DataFrame
    """One stored row per term occurrence: `term`, `doc_id`, `doc_key` and the zero-based word `position`."""
    frequencies: DataFrame
    """One stored row per `term`, with its number of postings in `frequency`."""

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> "PhraseIndex":
        """Build a full-text index of `documents` in the new directory `path`.

        If the queries are known in advance, pass their `term`s as `vocabulary` to store only those posting lists.
        """
        keyed = documents.select("doc_id", document_key().alias("doc_key"), "text")
        postings = keyed.select(
            "doc_id",
            "doc_key",
            posexplode(extract_terms("text")).alias("position", "term"),
        )
        if vocabulary is not None:
            postings = join_lookup(
                postings, vocabulary.select("term").distinct(), ["term"], "left_semi"
            )
        postings = store(postings, path, "postings")
        return cls(
            postings,
            store(
                postings.groupBy("term").agg(count("*").alias("frequency")),
                path,
                "frequencies",
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(
            spark.read.parquet(f"{path}/postings"),
            spark.read.parquet(f"{path}/frequencies"),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, which must have a unique `phrase_id` and an array of `terms`.

        A phrase matches at `start` if, for every i, its i-th term is within `slop` words of position `start + i`.
        A slop of 0 matches exact phrases; larger values also allow inserted or transposed words. Returns one row per
        `phrase_id`, document (`doc_key`, `doc_id`) and `start`, with the phrase's `length`. Duplicate corpus rows
        count once, and empty phrases never match.

        Candidates are generated only from the posting list of a phrase's rarest term. Other lists are only probed
        in documents that still have candidates, so frequent terms cost no more than a scan.
        """
        shift = explode(sequence(lit(-slop), lit(slop))).alias("shift")
        with scratch_folder(phrases.sparkSession) as folder:
            query_terms = store(self._rarest_first(phrases), folder)
            seeds = join_lookup(
                self.postings, query_terms.where("rank = 1"), ["term"]
            ).select("*", shift)
            seeds = seeds.withColumn(
                "start", col("position") - col("offset") + col("shift")
            )
            candidates = store(seeds.select(*_CANDIDATE_COLUMNS).distinct(), folder)
            for rank in range(2, _LEADING_TERMS + 1):
                candidates = store(
                    self._intersect(
                        candidates, query_terms.where(col("rank") == rank), shift
                    ),
                    folder,
                )
            return store(
                self._intersect(
                    candidates, query_terms.where(col("rank") > _LEADING_TERMS), shift
                )
            )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with an `offset` and a `rank` by ascending frequency. Unindexed terms rank first."""
        exploded_terms = posexplode("terms").alias("offset", "term")
        query_terms = phrases.select(
            "phrase_id", size("terms").alias("length"), exploded_terms
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("frequency"), "offset"
        )
        with_frequency = join_lookup(query_terms, self.frequencies, ["term"], "left")
        return with_frequency.withColumn(
            "rank", row_number().over(frequency_window)
        ).drop("frequency")

    def _intersect(
        self, candidates: DataFrame, query_terms: DataFrame, shift: Column
    ) -> DataFrame:
        """Keep the candidates for which each of `query_terms` occurs at `start + offset`, within the allowed `shift`."""
        terms_by_phrase = query_terms.groupBy("phrase_id").agg(
            collect_list(struct("offset", "term")).alias("slots")
        )
        doc_keys = candidates.select("doc_key").distinct()
        postings = join_lookup(
            self.postings.drop("doc_id"), doc_keys, ["doc_key"], "left_semi"
        )
        postings = join_lookup(
            postings, query_terms.select("term").distinct(), ["term"], "left_semi"
        )
        candidates = join_lookup(candidates, terms_by_phrase, ["phrase_id"], "left")
        probes = candidates.select(
            *_CANDIDATE_COLUMNS, size("slots").alias("needed"), inline("slots")
        ).select("*", shift)
        probes = probes.withColumn(
            "position", col("start") + col("offset") + col("shift")
        )
        matches = probes.join(postings, ["doc_key", "position", "term"], "left_semi")
        matches = matches.groupBy(*_CANDIDATE_COLUMNS, "needed").agg(
            size(collect_set("offset")).alias("found")
        )
        already_matched = candidates.where(col("slots").isNull())
        return (
            matches.where("found = needed")
            .select(*_CANDIDATE_COLUMNS)
            .unionByName(already_matched.select(*_CANDIDATE_COLUMNS))
        )
