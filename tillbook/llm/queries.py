"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillbook.llm import mixing
from tillbook.llm.chat import format_conversations
from tillbook.llm.decontamination import detect_contamination
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors
from tillbook.llm.jaccard_join import find_near_duplicates
from tillbook.llm.licences import load_builtin_catalog, scan_licences
from tillbook.llm.pitman_yor import score_texts
from tillbook.llm.quality import QualityModel, fit_quality_model
from tillbook.llm.shingles import JaccardSimilarity
from tillbook.llm.style_tree import extract_main_text
from tillbook.llm.token_counts import count_tokens
from tillbook.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(num_folds: int) -> Column:
    """Flag one in `num_folds` documents as held out from training, by CRC32 of `doc_id`. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train with documents labelled good as the trusted set, excluding held-out ones. Negative labels are not used."""
    trusted = read(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~is_held_out(4)
    )
    return fit_quality_model(documents, trusted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    documents = read(spark, data_dir, "documents")
    scored_df = train_quality_model(spark, documents, data_dir).score(
        documents.select("doc_id", "text")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, with a digest of the matched items."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = detect_contamination(
        documents, read(spark, data_dir, "benchmark")
    )
    digest = sha2(array_join(sort_array(col("items").cast("array<string>")), ","), 256)
    n_items = size("items").cast("long").alias("n_items")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    clusters_df = find_near_duplicates(
        read(spark, data_dir, "documents"), JaccardSimilarity(width=3, percent=90)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    documents = read(spark, data_dir, "documents").select(
        "doc_id", is_held_out(7).alias("held_out"), "text"
    )
    return score_texts(documents, learn_from=~col("held_out")).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read(spark, data_dir, "documents").select("doc_id", "text"), TOKENIZER_FILE
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text and report the repairs applied."""
    return format_conversations(read(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    sizes_df = read(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")
    )
    mixed_df = mixing.mix(sizes_df, col("size"), SOURCE_WEIGHTS)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label vectors with cosine similarity >= 0.98."""
    clusters_df = find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), least_cosine=0.98
    )
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licences that match a whole document, one of its lines or a range of consecutive lines."""
    return scan_licences(
        read(spark, data_dir, "documents"), load_builtin_catalog(spark)
    )
