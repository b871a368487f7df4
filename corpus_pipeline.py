"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and rebalance the sources.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last only
filter rows and preserve the input schema. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm import mixing, queries
from tillbook.llm.decontamination import detect_contamination
from tillbook.llm.frames import wrap_rows, unwrap_rows, store
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.shingles import JaccardSimilarity
from tillbook.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    scored_df = queries.train_quality_model(spark, docs, sf_dir).score(
        wrap_rows(docs, text="text")
    )
    return unwrap_rows(scored_df.where(col("score") >= queries.QUALITY_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (5-word shingles, Jaccard >= 0.8), keeping one lowest-ID row per group."""
    return drop_near_duplicates(docs, JaccardSimilarity(width=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    flagged_df = detect_contamination(
        wrap_rows(docs, doc_id="doc_id", text="text"),
        queries.read(spark, sf_dir, "benchmark"),
    )
    return unwrap_rows(flagged_df.where(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, adding a `copy` index and dropping empty texts."""
    sized_df = wrap_rows(
        docs, doc_id="doc_id", source="source", size=mixing.word_count("text")
    )
    return unwrap_rows(
        mixing.repeat(mixing.mix(sized_df, col("size"), queries.SOURCE_WEIGHTS)), "copy"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`, materializing each stage in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the mix to"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
