"""Exact similarity self-join of a corpus, using the Jaccard similarity of word shingles.

All similar pairs are found by the metric-space join in `voronoi`. Pivots cannot separate documents that share no
shingles with any pivot, since all of those are at distance 1. The corpus is therefore first partitioned into regions
such that both documents of a similar pair are guaranteed to be in the same region.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    size,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillbook.llm import groups, voronoi, words
from tillbook.llm.frames import wrap_rows, document_key, unwrap_rows, store
from tillbook.llm.shingles import JaccardSimilarity
from tillbook.operators.graphs import connected_components
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder

_PROFILE_SCHEMA = (
    "doc_id long, doc_key long, n_shingles long, digest binary, "
    "entries array<struct<size_class long, shared long, signatures array<long>>>"
)


def find_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    max_shingles_per_task: int = 3_000_000,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `n_shingles`, `n_links` and `component_id` for each row of `documents`.

    `n_links` is the number of other similar rows, and `component_id` is the smallest id in the connected component.
    A text shorter than the shingle size forms a single shingle. Null texts and texts without words never match.
    Identical rows count as ordinary duplicates, rows sharing an id are compared by their own text, and null ids are
    ignored when taking the minimum. Identical sets are deduplicated before the join, and `max_shingles_per_task` limits
    the data held by a task; neither affects the result.
    """
    with scratch_folder(documents.sparkSession) as folder:
        texts = documents.select(
            col("doc_id").cast("long"), document_key().alias("doc_key"), "text"
        )
        profiles = store(_build_profiles(texts, similarity), folder)
        members = store(profiles.drop("entries"))
        exact_groups = groups.group_exact_duplicates(members, "doc_id", folder)
        entries = store(
            _filter_candidates(profiles, folder).join(exact_groups, "digest"), folder
        )
        nodes = entries.groupBy("node", "copies").agg(F.min("doc_key").alias("doc_key"))
        nodes = store(nodes.join(_assign_regions(entries, folder), "node"), folder)
        sets = store(
            _build_shingle_sets(
                join_lookup(texts, nodes, ["doc_key"]).dropDuplicates(["node"]),
                similarity,
            ),
            folder,
        )
        components = groups.assign_components(
            exact_groups,
            voronoi.join_regions(sets, similarity, max_shingles_per_task, folder),
            folder,
        )
    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "doc_id"),
    }
    result = join_lookup(members, components, ["digest"], "left").withColumns(
        singleton_defaults
    )
    return result.select("doc_id", "doc_key", "n_shingles", "n_links", "component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate `documents`, keeping one row with the smallest id from each group of near-duplicates.

    Rows with no match are all kept. If every id in a group is null, one row per distinct text is kept.
    """
    duplicates = find_near_duplicates(documents, similarity).where("n_links > 0")
    is_first = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("is_first")
    duplicate_keys = (
        duplicates.groupBy("doc_key")
        .agg(is_first, count("*").alias("rows"))
        .where("rows > 1 OR NOT is_first")
    )
    rows = join_lookup(
        wrap_rows(documents, doc_key=document_key()),
        store(duplicate_keys.drop("rows")),
        ["doc_key"],
        "left",
    )
    deduplicated = rows.where("is_first").dropDuplicates(["doc_key"])
    return unwrap_rows(rows.where("is_first IS NULL").unionByName(deduplicated))


def _build_profiles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each text's shingle set size and digest, plus a signature entry for each compatible size class."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in words.iter_batch_slices(batch["text"])
        ):
            sets = list(similarity.sets(rows["text"]))
            entries_by_set = [
                list(similarity.signatures(shingles)) for shingles in sets
            ]
            flat_entries = [entry for entries in entries_by_set for entry in entries]
            fields = {
                "size_class": pa.array(
                    [entry.size_class for entry in flat_entries], pa.int64()
                ),
                "shared": pa.array(
                    [entry.shared for entry in flat_entries], pa.int64()
                ),
                "signatures": _to_list_array([entry.values for entry in flat_entries]),
            }
            entries = pa.ListArray.from_arrays(
                _offsets(entries_by_set), pa.record_batch(fields).to_struct_array()
            )
            digests = pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                [
                    rows["doc_id"],
                    rows["doc_key"],
                    pa.array(map(len, sets), pa.int64()),
                    digests,
                    entries,
                ],
                ["doc_id", "doc_key", "n_shingles", "digest", "entries"],
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _filter_candidates(profiles: DataFrame, folder: str) -> DataFrame:
    """Return the entries that share enough signatures with other sets, deduplicated per set.

    Counts the signatures unique to each entry, which avoids joining on signature or collecting entries per signature.
    """
    entries = profiles.select("digest", "doc_key", inline("entries"))
    entries = entries.withColumn("entry", xxhash64("digest", "size_class"))
    by_signature = entries.select(
        "entry", explode("signatures").alias("signature")
    ).groupBy("signature")
    by_signature = by_signature.agg(
        F.min("entry").alias("entry"), F.max("entry").alias("last")
    )
    unique_counts = (
        by_signature.where("entry = last").groupBy("entry").agg(count("*").alias("own"))
    )
    unique_limits = entries.select(
        "entry", (size("signatures") - col("shared")).alias("spare")
    ).distinct()
    candidates = store(
        unique_limits.join(unique_counts, "entry", "left")
        .where("own IS NULL OR own <= spare")
        .select("entry"),
        folder,
    )
    return join_lookup(entries, candidates, ["entry"], "left_semi").dropDuplicates(
        ["entry"]
    )


def _assign_regions(entries: DataFrame, folder: str) -> DataFrame:
    """Assign each candidate `node` a `region`: its connected component in the graph of shared signatures.

    Similar sets have at least `shared` signatures in common, so the `shared - 1` most frequent can be skipped. This
    prevents boilerplate from connecting every document that contains it.
    """
    signatures = entries.select(
        "entry", "node", "shared", explode("signatures").alias("signature")
    )
    frequencies = signatures.groupBy("signature").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_signatures = join_lookup(
        signatures, store(frequencies.where("holders > 1"), folder), ["signature"]
    )
    frequency_rank = row_number().over(
        Window.partitionBy("entry").orderBy(desc("holders"), "signature")
    )
    edges = (
        shared_signatures.withColumn("commonness", frequency_rank)
        .where("commonness >= shared")
        .select("node", "first")
    )
    return connected_components(edges, partial(store, folder=folder)).withColumnRenamed(
        "root", "region"
    )


def _build_shingle_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    @arrow_udf("array<long>")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        return _to_list_array(list(similarity.sets(batch)))

    return texts.select(
        "region", "node", "copies", shingles_udf("text").alias("shingles")
    )


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        _offsets(arrays),
        np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64),
    )


def _offsets(items: Sequence) -> np.ndarray:
    return np.cumsum([0, *map(len, items)])
