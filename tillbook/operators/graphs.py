"""Connected components and least-squares fitting of node levels to edge differences."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.skew import join_lookup, make_lookup_joiner
from tillbook.sources.storage import materialize

CheckpointFn = Callable[[DataFrame], DataFrame]
"""Writes a DataFrame to shared storage and reads it back."""

# Nodes with degree up to _SPARSE_DEGREE are eliminated until at most _FEW_SPARSE_NODES of them remain.
_SPARSE_DEGREE, _FEW_SPARSE_NODES = 8, 32


def connected_components(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Label each non-isolated `node` of a two-column edge list with the smallest node in its component as `root`.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain, which takes a
    logarithmic number of steps even for a path graph. No step adds edges or collects a node's adjacency list.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).where("node != root")
    while True:
        edges = checkpoint(edges.distinct())
        min_roots = checkpoint(
            edges.groupBy("node").agg(
                F.min("root").alias("low"), count("*").alias("roots")
            )
        )
        two_hop = join_lookup(
            edges,
            min_roots.select(F.col("node").alias("root"), "low"),
            ["root"],
            "left",
        )
        if (
            min_roots.where("roots > 1")
            .select("node")
            .union(two_hop.where("low IS NOT NULL").select("node"))
            .isEmpty()
        ):
            return edges.union(
                edges.select(F.col("root").alias("node"), "root").distinct()
            )
        edges = checkpoint(
            two_hop.select("node", coalesce("low", "root").alias("root"))
        )
        min_roots = checkpoint(edges.groupBy("node").agg(F.min("root").alias("low")))
        relinked = when(F.col("root") == F.col("low"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = join_lookup(edges, min_roots, ["node"]).select(
            relinked.alias("node"), F.col("low").alias("root")
        )


def fit_levels(
    edges: DataFrame, tolerance: float, checkpoint: CheckpointFn
) -> DataFrame:
    """Fit a `level` per `node`, minimising the sum of `weight` * (level of `node` - level of `other` - `gap`) ** 2.

    Levels are determined only up to a constant per component, identified by `root`. Conjugate gradients need about
    as many iterations as the graph's diameter, so low-degree nodes are first eliminated exactly (about a third of
    a path's nodes per round) and their levels are recovered by back substitution.
    """
    reversed_edges = edges.select("other", "node", "weight", -F.col("gap"))
    edges = checkpoint(
        edges.select("node", "other", "weight", "gap").union(reversed_edges)
    )
    nodes = edges.select("node").distinct()
    eliminated = []
    while True:
        sparse_nodes = checkpoint(
            edges.groupBy("node").count().where(F.col("count") <= _SPARSE_DEGREE)
        )
        if sparse_nodes.count() <= _FEW_SPARSE_NODES:
            break
        eliminated.append(
            checkpoint(
                _select_independent_stars(
                    edges, sparse_nodes.select("node"), len(eliminated)
                )
            )
        )
        edges = checkpoint(_eliminate_star_centres(edges, eliminated[-1]))
    levels = checkpoint(
        _conjugate_gradients(edges, tolerance).join(
            connected_components(edges.select("node", "other"), checkpoint), "node"
        )
    )
    for stars in reversed(eliminated):
        neighbours = _with_levels(
            stars.select("node", inline("links")), levels, "other"
        ).groupBy("node")
        level = _weighted_mean(F.col("level") + F.col("gap")).alias("level")
        levels = checkpoint(
            levels.union(neighbours.agg(level, F.min("root").alias("root")))
        )
    return _with_levels(nodes, levels, "node")


def _with_levels(df: DataFrame, levels: DataFrame, node_col: str) -> DataFrame:
    """Add `level` and `root`. A node whose neighbours were all eliminated defaults to its own root, at level 0."""
    joined = join_lookup(
        df, levels.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumns(
        {"level": coalesce("level", lit(0.0)), "root": coalesce("root", node_col)}
    )


def _select_independent_stars(
    edges: DataFrame, sparse_nodes: DataFrame, seed: int
) -> DataFrame:
    """Select an independent set: sparse nodes that hash lower than all their sparse neighbours, with their `links`."""
    rank, other_rank = (
        struct(xxhash64(col, lit(seed)), F.col(col).alias("name"))
        for col in ("node", "other")
    )
    sparse_neighbours = sparse_nodes.select(
        F.col("node").alias("other"), lit(True).alias("is_rival")
    )
    stars = (
        edges.join(sparse_nodes, "node")
        .join(sparse_neighbours, "other", "left")
        .groupBy("node")
    )
    is_local_min = bool_and(F.col("is_rival").isNull() | (rank < other_rank)).alias(
        "wins"
    )
    return (
        stars.agg(
            collect_list(struct("other", "weight", "gap")).alias("links"), is_local_min
        )
        .where("wins")
        .drop("wins")
    )


def _eliminate_star_centres(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Apply Gaussian elimination, replacing each star's centre with edges between its neighbours."""
    left, right = F.col("one"), F.col("two")
    pairs = stars.withColumn(
        "total", aggregate("links.weight", lit(0.0), lambda acc, weight: acc + weight)
    )
    pairs = pairs.withColumn("one", explode("links")).withColumn(
        "two", explode("links")
    )
    pairs = pairs.where(left.other != right.other)
    new_edges = pairs.select(
        left.other,
        right.other,
        left.weight * right.weight / F.col("total"),
        right.gap - left.gap,
    )
    remaining_edges = edges.join(stars, "node", "left_anti").join(
        stars.toDF("other", "links"), "other", "left_anti"
    )
    merged = (
        remaining_edges.select(edges.columns).union(new_edges).groupBy("node", "other")
    )
    return merged.agg(
        F.sum("weight").alias("weight"), _weighted_mean(F.col("gap")).alias("gap")
    )


def _conjugate_gradients(edges: DataFrame, tolerance: float) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradients until every absolute residual is below `tolerance`.

    Uses a single global reduction per iteration (Chronopoulos and Gear, 1989).
    """
    weight = F.col("weight")
    residual = F.col("residual")
    matvec = F.col("image")
    nodes = edges.groupBy("node").agg(
        F.sum(weight).alias("weight"), _weighted_mean(F.col("gap")).alias("residual")
    )
    nodes = materialize(nodes).withColumns(
        dict.fromkeys(("level", "direction", "direction_image"), lit(0.0))
    )
    join_to_edges = make_lookup_joiner(
        edges, nodes.select("node", "residual"), ["other"]
    )
    prev_norm = alpha = None
    while True:
        messages = join_to_edges(nodes.select(F.col("node").alias("other"), residual))
        # Union each node's own row into the same aggregation to avoid a join.
        combined = nodes.unionByName(
            messages.select("node", (weight * residual).alias("pull")),
            allowMissingColumns=True,
        )
        totals = combined.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in combined.columns[1:])
        )
        nodes = materialize(
            totals.withColumn("image", residual - F.col("pull") / weight).drop("pull")
        )
        max_residual, norm, curvature = nodes.agg(
            F.max(F.abs(residual)),
            F.sum(weight * residual * residual),
            F.sum(weight * residual * matvec),
        ).first()
        if max_residual is None or max_residual < tolerance:
            return nodes.select("node", "level")
        if not curvature > 0:
            raise ArithmeticError(
                f"Rounding errors keep the levels from settling to within {tolerance}"
            )
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha if alpha else curvature)
        prev_norm = norm
        direction = residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        nodes = nodes.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "level": F.col("level") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        ).drop("image")


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")
