"""k-means with multiple restarts that share each pass over the data.

A single k-means run often converges to a poor local optimum, and MLlib would rescan the data for each
restart and seed by partition. Here all restarts are updated in one aggregation, only their centres are
collected to the driver, and randomness comes from hashing the points' keys.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    transform,
    xxhash64,
    zip_with,
)

from tillbook.sources.storage import materialize

Centres = list[list[float]]


def with_cluster(
    points: DataFrame, key: str, num_clusters: int, num_restarts: int = 32
) -> DataFrame:
    """Add a zero-based `cluster` for each row's `point` array. Stops when the best cost improves by less than 1%."""
    points = materialize(points)
    centre_sets = _init_centres(points, key, num_clusters, num_restarts)
    best_centres = centre_sets[0]
    best_cost = float("inf")
    converged = not best_centres
    while not converged:
        centre_sets, costs = _update_centres(points, centre_sets)
        converged = min(costs) >= 0.99 * best_cost
        best_centres = centre_sets[costs.index(min(costs))]
        best_cost = min(costs)
    return _with_distances(points, [best_centres]).select(
        *points.columns, _nearest_cluster().alias("cluster")
    )


def _init_centres(
    points: DataFrame, key: str, num_clusters: int, num_restarts: int
) -> list[Centres]:
    """Initialise with k-means++, sampling points in proportion to their squared distance from the nearest centre."""
    centre_sets = [[] for _ in range(num_restarts)]
    for cluster in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64(key, "restart", lit(cluster)), 12) + 0.5
        ) / 2**52
        sampling_key = coalesce(array_min("distances"), lit(1.0)) / -log(uniform)
        sampled = (
            _with_distances(points, centre_sets)
            .groupBy("restart")
            .agg(max_by("point", sampling_key))
        )
        for restart, point in sampled.collect():
            centre_sets[restart].append(point)
    return centre_sets


def _update_centres(
    points: DataFrame, centre_sets: list[Centres]
) -> tuple[list[Centres], list[float]]:
    """Recompute each centre as the mean of its points. Also return each restart's cost before the update."""
    mean = array(*(avg(col("point")[axis]) for axis in range(len(centre_sets[0][0]))))
    cluster_stats = (
        _with_distances(points, centre_sets)
        .groupBy("restart", _nearest_cluster().alias("cluster"))
        .agg(mean, F.sum(array_min("distances")))
    )
    updated = [list(centres) for centres in centre_sets]
    costs = [0.0] * len(centre_sets)
    for restart, cluster, centre, cost in cluster_stats.collect():
        updated[restart][cluster] = centre
        costs[restart] += cost
    # Round the costs so that restarts with identical clusters tie regardless of summation order.
    return updated, [float(f"{cost:.8g}") for cost in costs]


def _with_distances(points: DataFrame, centre_sets: list[Centres]) -> DataFrame:
    """Return one row per point and `restart`, with the squared `distances` to that restart's centres."""

    def squared_distance(centre: Column) -> Column:
        squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centres = from_json(lit(json.dumps(centre_sets)), "array<array<array<double>>>")
    return points.select(
        "*", posexplode(centres).alias("restart", "centres")
    ).withColumn("distances", transform("centres", squared_distance))


def _nearest_cluster() -> Column:
    return (array_position("distances", array_min("distances")) - 1).cast("int")
