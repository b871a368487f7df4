"""Exact Jaccard similarity join using recursive Voronoi partitioning.

Pivots are selected from the sets in a region. Each set's *home* region is that of its nearest pivot. The set is also
replicated as a *member* to the region of every other pivot that is at most twice the radius further away: if x has home
pivot p, and y is within the radius of x and has home pivot q, then by the triangle inequality

    d(y, p) <= d(x, p) + radius <= d(x, q) + radius <= d(y, q) + 2 * radius.

Each match of a set therefore appears exactly once among the members of its home region. Spark splits regions until they
fit in a single task, which then continues partitioning in memory.

Pivots cannot split a dense cluster of near-duplicates. However, the sets in its *core*, those within half the radius of
the pivot, all match each other (again by the triangle inequality), so they are counted rather than compared. The rest
of the region is compared with its members in tiles (block pairs), which are distributed across tasks.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.frames import store
from tillbook.llm.groups import LINK_SUMMARY_SCHEMA, summarize_links
from tillbook.llm.shingles import JaccardSimilarity, jaccard_distances
from tillbook.operators.skew import join_lookup

_MAX_PIVOTS = 16
_LEAF_SIZE = 16
# A subregion that retains more than this fraction of its parent's members is not split again.
_SHRINK_RATIO_THRESHOLD = 0.9
_EPSILON = 1e-12
# Fixed overhead per set, in shingles, to account for the pairwise comparison matrix that each task builds.
_SET_WEIGHT = 2000


def join_regions(
    sets: DataFrame, similarity: JaccardSimilarity, shingles_per_task: int, folder: str
) -> DataFrame:
    """Find all similar pairs within each initial `region` and summarize them as `groups.LINK_SUMMARY_SCHEMA` rows.

    `sets` must be materialized and have the columns `region`, `node`, `copies` and `shingles`.
    """
    df = sets.withColumns(
        {
            "home": lit(True),
            "core": lit(False),
            "parent_members": lit(None).cast("long"),
        }
    )
    task_load = (size("shingles") + _SET_WEIGHT) / shingles_per_task
    tiles, core_summaries = [], []
    while True:
        regions = df.groupBy("region", "parent_members").agg(
            count("*").alias("members"),
            bool_or("home").alias("inhabited"),
            ceil(F.sum(task_load)).alias("blocks"),
            ceil(F.sum(when(col("core"), 0).otherwise(task_load))).alias(
                "outer_blocks"
            ),
            F.sum(when(col("core"), col("copies"))).alias("core_copies"),
            F.min(when(col("core"), col("node"))).alias("core_root"),
        )
        has_shrunk = coalesce(
            col("members") <= _SHRINK_RATIO_THRESHOLD * col("parent_members"), lit(True)
        )
        regions = regions.where("inhabited").withColumn(
            "to_split", (col("blocks") > 1) & has_shrunk
        )
        regions = store(regions.drop("parent_members", "inhabited"), folder)
        df = join_lookup(df, regions, ["region"])
        leaf_rows = df.where("NOT to_split")
        tiles.append(_build_block_pairs(leaf_rows))
        core_summaries.append(
            leaf_rows.where("core AND home").selectExpr(
                "node", "core_root", "core_copies - copies"
            )
        )
        if regions.where("to_split").isEmpty():
            break
        df = store(
            _partition_by_pivots(df.where("to_split"), similarity, folder), folder
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        home_idx, member_idx = (
            np.flatnonzero(tile[name].to_numpy()) for name in ("home", "member")
        )
        links = find_similar_pairs(
            _get_shingle_sets(tile), home_idx, member_idx, similarity
        )
        return summarize_links(
            tile["node"].to_numpy(), tile["copies"].to_numpy(), links
        )

    by_tile = reduce(DataFrame.unionByName, tiles).groupBy(
        "region", "home_block", "member_block"
    )
    return reduce(
        DataFrame.union,
        core_summaries,
        by_tile.applyInArrow(join_tile, LINK_SUMMARY_SCHEMA),
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    home_idx: np.ndarray,
    member_idx: np.ndarray,
    similarity: JaccardSimilarity,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all similar (home, member) index pairs, excluding self-pairs. Indices refer to `sets`."""
    if not len(home_idx) or not len(member_idx):
        return
    home_sets = [sets[i] for i in home_idx]
    member_sets = [sets[i] for i in member_idx]
    if len(home_idx) > _LEAF_SIZE:
        pivots = _select_pivots(
            home_sets[:: len(home_idx) // _MAX_PIVOTS][:_MAX_PIVOTS], similarity
        )
        nearest_pivot = jaccard_distances(home_sets, pivots).argmin(axis=1)
        in_window = _window_mask(jaccard_distances(member_sets, pivots), similarity)
        partitions = [
            (home_idx[nearest_pivot == i], member_idx[in_window[:, i]])
            for i in range(len(pivots))
        ]
        if sum(
            len(homes) * len(members) for homes, members in partitions
        ) <= _SHRINK_RATIO_THRESHOLD * len(home_idx) * len(member_idx):
            for homes, members in partitions:
                yield from find_similar_pairs(sets, homes, members, similarity)
            return
    left, right = np.nonzero(
        similarity.links(home_sets, member_sets) & (home_idx[:, None] != member_idx)
    )
    yield home_idx[left], member_idx[right]


def _select_pivots(
    candidates: Sequence[np.ndarray], similarity: JaccardSimilarity
) -> list[np.ndarray]:
    """Build pivots from candidates over twice the radius apart. The window between closer ones would hold every set."""
    is_distant = jaccard_distances(candidates, candidates) > 2 * similarity.radius
    selected: list[int] = []
    for i in range(len(candidates)):
        if is_distant[i, selected].all():
            selected.append(i)
    return [
        _majority_shingles([candidates[j] for j in np.flatnonzero(~is_distant[i])])
        for i in selected
    ]


def _majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles found in more than half of the sets, or the first set if there are none.

    Near-duplicates are closer to this consensus set than to each other.
    """
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority = shingles[2 * counts > len(sets)]
    return majority if len(majority) else sets[0]


def _window_mask(distances: np.ndarray, similarity: JaccardSimilarity) -> np.ndarray:
    return (
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * similarity.radius + _EPSILON
    )


def _partition_by_pivots(
    df: DataFrame, similarity: JaccardSimilarity, folder: str
) -> DataFrame:
    """Split each region by one level. Its blocks share the same pivots and assign their sets independently."""
    row_hash = xxhash64("region", "node")
    candidates = df.where("home").groupBy(
        "region", "blocks", pmod(row_hash, lit(_MAX_PIVOTS)).alias("slot")
    )
    candidates = store(
        candidates.agg(min_by("shingles", row_hash).alias("shingles")), folder
    )

    def assign_pivots(block: pa.Table, pivot_candidates: pa.Table) -> pa.Table:
        if not len(block):
            return block.append_column("pivot", pa.array([], pa.int64()))
        distances = jaccard_distances(
            _get_shingle_sets(block),
            _select_pivots(
                _get_shingle_sets(pivot_candidates.sort_by("slot")), similarity
            ),
        )
        row_idx, pivot_idx = np.nonzero(_window_mask(distances, similarity))
        is_home = block["home"].to_numpy()[row_idx] & (
            pivot_idx == distances.argmin(axis=1)[row_idx]
        )
        is_core = distances[row_idx, pivot_idx] < similarity.radius / 2 - _EPSILON
        replicated_columns = dict(zip(block.column_names, block.take(row_idx).columns))
        return pa.table(
            replicated_columns | {"home": is_home, "core": is_core, "pivot": pivot_idx}
        )

    df = df.withColumn("block", _assign_block(col("blocks")))
    df = df.selectExpr(
        "region",
        "block",
        "node",
        "copies",
        "shingles",
        "home",
        "core",
        "members AS parent_members",
    )
    candidates_by_block = candidates.withColumn(
        "block", _explode_blocks(col("blocks"))
    ).groupBy("region", "block")
    assigned = (
        df.groupBy("region", "block")
        .cogroup(candidates_by_block)
        .applyInArrow(assign_pivots, f"{df.schema.toDDL()}, pivot long")
    )
    return assigned.withColumn("region", xxhash64("region", "pivot")).drop(
        "block", "pivot"
    )


def _build_block_pairs(df: DataFrame) -> DataFrame:
    """Replicate rows to each (home block, member block) pair, except core-core pairs. Core blocks are numbered last."""
    is_core = col("core")
    outer_blocks = col("outer_blocks")
    num_blocks = col("blocks")
    core_blocks = when(col("core_root").isNull(), 0).otherwise(
        num_blocks - outer_blocks + 1
    )
    is_same_block = col("other") == col("block")
    as_member = struct(
        col("other").alias("home_block"), col("block").alias("member_block")
    )
    as_home = struct(
        col("block").alias("home_block"), col("other").alias("member_block")
    )
    block_pairs = when(
        col("home") & ~is_same_block, array(as_member, as_home)
    ).otherwise(array(as_member))
    return (
        df.where(outer_blocks > 0)
        .withColumn(
            "block",
            when(is_core, outer_blocks + _assign_block(core_blocks)).otherwise(
                _assign_block(outer_blocks)
            ),
        )
        .withColumn(
            "other",
            _explode_blocks(
                when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks)
            ),
        )
        .select(
            "region", "node", "copies", "shingles", "home", "block", inline(block_pairs)
        )
        .withColumn("home", col("home") & (col("home_block") == col("block")))
        .withColumn("member", col("member_block") == col("block"))
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _get_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    return [shingles.view(np.uint64) for shingles in table["shingles"].to_numpy()]
