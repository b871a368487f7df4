"""Group linked rows into connected components for the two near-duplicate operators.

Rows with the same `digest` are exact duplicates. Each group of duplicates is joined as a single `node`.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from tillbook.llm.frames import store
from tillbook.operators.graphs import connected_components
from tillbook.operators.skew import join_lookup

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def group_exact_duplicates(
    df: DataFrame, id_column: str, folder: str | None = None
) -> DataFrame:
    """Return one row per non-null digest with its `node` id, row count (`copies`) and smallest id (`first_id`)."""
    grouped = df.where(col("digest").isNotNull()).groupBy("digest")
    duplicate_groups = grouped.agg(
        count("*").alias("copies"), F.min(id_column).alias("first_id")
    )
    return store(
        duplicate_groups.withColumn("node", monotonically_increasing_id()), folder
    )


def summarize_links(
    nodes: np.ndarray,
    copies: np.ndarray,
    links: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Aggregate a task's links into one row per linked node, so that individual pairs are never shuffled.

    `links` yields batches of (left, right) indices into `nodes`, and each link counts towards its left endpoint. Each
    output row holds the node, the smallest node in its local component, and the number of rows it links to.
    """
    sort_order = np.argsort(nodes)
    rank = np.argsort(sort_order)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in links:
        np.add.at(link_counts, left, copies[right])
        roots = _union_components(roots, rank[left], rank[right])
    root_nodes = nodes[sort_order[roots[rank]]]
    return pa.table({"node": nodes, "root": root_nodes, "links": link_counts}).filter(
        (link_counts > 0) | (root_nodes != nodes)
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def assign_components(
    duplicate_groups: DataFrame, link_summaries: DataFrame, folder: str
) -> DataFrame:
    """Return, per digest, the smallest row id in its component and how many other rows each of its rows links to."""
    link_summaries = store(link_summaries, folder)
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(
        link_summaries.select("node", "root"), partial(store, folder=folder)
    )
    nodes = duplicate_groups.join(roots, "node", "left").join(
        link_counts, "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = nodes.select(
        "digest",
        "first_id",
        coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )
    nodes = store(nodes, folder)
    min_ids = store(
        nodes.where("n_links > 0")
        .groupBy("root")
        .agg(F.min("first_id").alias("reached")),
        folder,
    )
    component_id = coalesce("reached", "first_id").alias("component_id")
    return store(
        join_lookup(nodes, min_ids, ["root"], "left").select(
            "digest", component_id, "n_links"
        )
    )
