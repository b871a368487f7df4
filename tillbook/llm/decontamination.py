"""Detect benchmark contamination in a training corpus by searching a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
)

from tillbook.llm.frames import wrap_rows, document_key, unwrap_rows, store
from tillbook.llm.phrase_index import PhraseIndex, term_count, extract_terms
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's word n-grams as `terms`. Items shorter than `ngram_size` yield one, or none if empty."""
    items = benchmark.select("item_id", extract_terms("text").alias("words")).where(
        size("words") > 0
    )
    start_position = explode(
        sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    )
    ngrams = items.withColumn("first", start_position).select(
        "item_id", F.slice("words", "first", lit(ngram_size)).alias("terms")
    )
    return ngrams.withColumn("phrase_id", unhex(md5(array_join("terms", " "))))


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Annotate each row of `documents` with its n-gram overlap with `benchmark`, adding or replacing these columns.

    - `n_words`: the word count. Null or empty text has no words and never matches.
    - `spans`: the word ranges [`start`, `end`) covered by benchmark n-grams of `ngram_size` words.
    - `n_hit`: the number of words in those spans.
    - `items`: the sorted, distinct ids of the matched items. An item with a null id can match but is not listed.
    - `contaminated`: whether at least one word, and at least `min_overlap_percent` percent of all words, matched.

    Each word of an n-gram may be offset by up to `slop` positions. Rows with the same id are each evaluated on their
    own text, and null ids are treated like any other.
    """
    with scratch_folder(documents.sparkSession) as folder:
        ngrams = store(build_benchmark_ngrams(benchmark, ngram_size).distinct(), folder)
        phrases = ngrams.select("phrase_id", "terms").distinct()
        index = PhraseIndex.build(
            documents, f"{folder}/index", phrases.select(explode("terms").alias("term"))
        )
        matches = index.search(phrases, slop)
        item_matches = join_lookup(
            matches.select("doc_key", "phrase_id"), ngrams.drop("terms"), ["phrase_id"]
        )
        items = item_matches.groupBy("doc_key").agg(
            sort_array(collect_set("item_id")).alias("items")
        )
        hits = store(_merge_match_spans(matches).join(items, "doc_key"))

    df = join_lookup(
        wrap_rows(documents, doc_key=document_key(), n_words=term_count("text")),
        hits,
        ["doc_key"],
        "left",
    )
    clamped_span = "named_struct('start', greatest(span.start, 0L), 'end', least(span.end, n_words))"
    df = df.withColumn(
        "spans", expr(f"transform(coalesce(spans, array()), span -> {clamped_span})")
    )
    df = df.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_overlap_percent * col("n_words")
    )
    return unwrap_rows(
        df,
        "n_words",
        "spans",
        "n_hit",
        items=coalesce("items", array()),
        contaminated=is_contaminated,
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches. The work per document is bounded by its length."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc_key", "start", (col("start") + col("length")).alias("end"))
        .withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
