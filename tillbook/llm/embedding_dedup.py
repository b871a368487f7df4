"""Exact search for near-duplicate embeddings, using a dual-tree traversal of cover trees.

The top levels of each label's tree are stored in Spark as cells, each with a centre and a covering radius. Only cell
pairs that cannot be pruned by their radii are expanded. Once a cell fits in a task it is built into a `cover_tree`, and
each task traverses a pair of those trees.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm import cover_tree
from tillbook.llm.frames import wrap_rows, unwrap_rows, store
from tillbook.llm.groups import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    group_exact_duplicates,
    summarize_links,
)
from tillbook.llm.packing import serialize_arrays, deserialize_arrays
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder

_MAX_CHILDREN = 16


def find_near_duplicate_vectors(
    embeddings: DataFrame, least_cosine: float = 0.98, max_cell_size: int = 4096
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity >= `least_cosine`, in double precision.

    Adds or replaces `n_links` (the number of other rows linked directly), `component_id` (the smallest `vec_id` in the
    connected component) and `kept` (whether that id is the row's own). A row is never linked if its label is null, or
    its vector is null, empty, all zeros or contains a null or non-finite value. Vectors of different dimensions are
    never linked. Repeated rows are treated like any other duplicates, and null ids are ignored when taking the minimum.
    `max_cell_size` limits the number of vectors per cell, which bounds task size without affecting the result.
    """
    df = _normalize_vectors(
        wrap_rows(embeddings, vec_id="vec_id", label="label", vector="embedding")
    )
    with scratch_folder(embeddings.sparkSession) as folder:
        tree_id = xxhash64("label", size("vector")).alias("cell")
        valid_vectors = store(
            df.select("vec_id", "digest", "vector", tree_id), folder
        ).where(col("digest").isNotNull())
        duplicate_groups = group_exact_duplicates(valid_vectors, "vec_id", folder)
        points = (
            valid_vectors.dropDuplicates(["digest"])
            .join(duplicate_groups, "digest")
            .select("cell", "node", "copies", "vector")
        )
        points, pairs = _partition_into_cells(
            store(points, folder),
            float(cover_tree.chord_distance(least_cosine)),
            max_cell_size,
            folder,
        )
        trees = store(
            points.groupBy("cell").applyInArrow(_build_tree, "cell long, tree binary"),
            folder,
        )
        components = assign_components(
            duplicate_groups, _join_cell_pairs(trees, pairs, least_cosine), folder
        )
    component_id = coalesce("component_id", "vec_id")
    return unwrap_rows(
        join_lookup(df, components, ["digest"], "left"),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("vec_id")),
    )


def _normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize each `vector` and add a `digest` of the label and original vector. Both are null on invalid rows."""
    magnitudes = transform("vector", lambda x: coalesce(F.abs(x), lit(math.inf)))
    is_valid = (
        (col("largest") > 0) & (col("largest") < math.inf) & col("label").isNotNull()
    )
    digest = struct(
        xxhash64("label", "vector").alias("high"),
        xxhash64("vector", "label").alias("low"),
    )
    scaled_vector = transform("vector", lambda x: x / col("largest"))
    return (
        df.withColumn("vector", col("vector").cast("array<double>"))
        .withColumn("largest", array_max(magnitudes))
        .withColumns(
            {"digest": when(is_valid, digest), "vector": when(is_valid, scaled_vector)}
        )
        .withColumn("length", _l2_norm(col("vector")))
        .withColumn(
            "vector",
            when(col("length") > 0, transform("vector", lambda x: x / col("length"))),
        )
    )


def _partition_into_cells(
    points: DataFrame, max_distance: float, max_cell_size: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split cells until none exceeds `max_cell_size`. Return the points by cell and the candidate cell pairs."""
    cells = points.groupBy("cell").agg(
        count("*").alias("vectors"), first("vector").alias("centre")
    )
    cells = store(cells.withColumn("radius", lit(2.0)), folder)
    pairs = cells.select(col("cell").alias("left"), col("cell").alias("right"))
    while not (large_cells := cells.where(col("vectors") > max_cell_size)).isEmpty():
        points = store(
            _assign_to_children(points, large_cells, max_cell_size, folder), folder
        )
        children = points.where(col("centre").isNotNull()).groupBy("parent", "cell")
        children = children.agg(
            count("*").alias("vectors"),
            first("centre").alias("centre"),
            F.max("distance").alias("radius"),
        )
        small_cells = cells.where(col("vectors") <= max_cell_size).withColumn(
            "parent", col("cell")
        )
        cells = store(children.unionByName(small_cells), folder)
        pairs = store(_expand_cell_pairs(pairs, cells, max_distance), folder)
    return points.select("cell", "node", "copies", "vector"), pairs


def _assign_to_children(
    points: DataFrame, large_cells: DataFrame, max_cell_size: int, folder: str
) -> DataFrame:
    """Sample a few centres from each large cell and assign each of its points to the nearest one."""
    points = points.select("cell", "node", "copies", "vector")
    point_hash = xxhash64("cell", "node")
    bucket = pmod(
        point_hash, least(ceil(2 * col("vectors") / max_cell_size), lit(_MAX_CHILDREN))
    ).alias("slot")
    centres = join_lookup(
        points, large_cells.select("cell", "vectors"), ["cell"]
    ).groupBy("cell", bucket)
    centres = centres.agg(min_by("vector", point_hash).alias("centre")).groupBy("cell")
    centres = store(centres.agg(collect_list("centre").alias("centres")), folder)

    def score_centre(centre: Column, index: Column) -> Column:
        distance = _euclidean_distance(col("vector"), centre).alias("distance")
        return struct(
            distance, xxhash64(point_hash, index).alias("tie"), index.alias("place")
        )

    assignments = join_lookup(points, centres, ["cell"], "left")
    assignments = assignments.withColumn(
        "best", array_min(transform("centres", score_centre))
    )
    child = (
        when(col("best").isNull(), col("cell"))
        .otherwise(xxhash64("cell", "best.place"))
        .alias("cell")
    )
    centre = col("centres")[col("best.place")].alias("centre")
    return assignments.select(
        col("cell").alias("parent"),
        child,
        "node",
        "copies",
        "vector",
        centre,
        "best.distance",
    )


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand each cell pair into the child pairs whose bounding balls are within `max_distance` of each other."""
    for side in ("left", "right"):
        ball = struct("cell", "centre", "radius").alias(f"{side}_ball")
        pairs = join_lookup(
            pairs, cells.select(col("parent").alias(side), ball), [side]
        )
    left = col("left_ball")
    right = col("right_ball")
    lower_bound = (
        _euclidean_distance(left.centre, right.centre) - left.radius - right.radius
    )
    unique_pairs = pairs.where(
        (col("left") != col("right")) | (left.cell <= right.cell)
    )
    return unique_pairs.where(lower_bound <= max_distance + cover_tree.EPSILON).select(
        left.cell.alias("left"), right.cell.alias("right")
    )


def _build_tree(points: pa.Table) -> pa.Table:
    vectors = (
        points["vector"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )
    nodes = points["node"].to_numpy()
    copies = points["copies"].to_numpy()
    payload = serialize_arrays(
        nodes=nodes, copies=copies, **cover_tree.build(vectors)._asdict()
    )
    return pa.table({"cell": points["cell"][:1], "tree": [payload]})


def _join_cell_pairs(
    trees: DataFrame, pairs: DataFrame, least_cosine: float
) -> DataFrame:
    """Run a similarity join per cell pair, on both cells' trees, or on one tree if a cell is paired with itself."""

    def traverse_trees(cells: pa.Table) -> pa.Table:
        cell_arrays = [
            vars(deserialize_arrays(payload)) for payload in cells["tree"].to_pylist()
        ]
        nodes, copies = (
            np.concatenate([cell.pop(name) for cell in cell_arrays])
            for name in ("nodes", "copies")
        )
        left_tree = cover_tree.CoverTree(**cell_arrays[0])
        right_tree = cover_tree.CoverTree(**cell_arrays[-1])
        close_pairs = cover_tree.find_close_pairs(left_tree, right_tree, least_cosine)
        if len(cell_arrays) == 1:
            return summarize_links(
                nodes,
                copies,
                (
                    (left[left != right], right[left != right])
                    for left, right in close_pairs
                ),
            )
        cross_cell_links = (
            (left, right + len(left_tree.points)) for left, right in close_pairs
        )
        return summarize_links(
            nodes,
            copies,
            (
                endpoints
                for link in cross_cell_links
                for endpoints in (link, link[::-1])
            ),
        )

    pair_cells = pairs.withColumn(
        "cell", explode(array_distinct(array("left", "right")))
    )
    with_trees = pair_cells.join(trees.hint("merge"), "cell")
    return with_trees.groupBy("left", "right").applyInArrow(
        traverse_trees, LINK_SUMMARY_SCHEMA
    )


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _l2_norm(zip_with(left, right, lambda x, y: x - y))
