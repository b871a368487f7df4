import math

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components
from tests.support import make_df, collect_sorted
from tillbook.llm import cover_tree
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clustered unit vectors so that many pairs have a cosine similarity near 0.98."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(dimensions).normal(size=(8, dimensions))[
        rng.integers(8, size=count)
    ]
    points = centres + rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 0.01, 0.14, 2], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = cover_tree.build(make_clustered_vectors(0, 400, 5))
    assert sorted(tree.centre[tree.children == 0]) == list(range(400))
    for node in np.flatnonzero(tree.radius > cover_tree.EPSILON):
        children = tree.expand(np.array([node]))
        scale = 2.0 ** math.floor(math.log2(tree.radius[node]))
        centres = tree.points[tree.centre[children]]
        assert tree.centre[children[0]] == tree.centre[node]
        assert tree.radius[children].max() <= scale + 1e-9
        assert (
            cover_tree.chord_distance(centres @ centres.T)[
                np.triu_indices(len(children), 1)
            ].min()
            > scale
        )


@pytest.mark.parametrize("dimensions", [1, 3, 64])
def test_traversal_finds_each_close_pair_exactly_once(dimensions):
    left = make_clustered_vectors(1, 600, dimensions)
    right = make_clustered_vectors(2, 300, dimensions)
    batches = cover_tree.find_close_pairs(
        cover_tree.build(left), cover_tree.build(right), 0.98
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(left @ right.T >= 0.98))
    )


@pytest.mark.parametrize("cell_vectors", [4096, 25])
def test_components_match_brute_force(spark, cell_vectors):
    points = make_clustered_vectors(3, 200, 6)
    rows = [
        (500 - index, (point * (1 + index % 3)).tolist(), index % 2)
        for index, point in enumerate(points)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows += [
        (600 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (700, [1.0, 1.0], None),
        (701, [1.0, 1.0], None),
        (702, [1e300, 1e300], 0),
        (703, [1e-300, 1e-300], 0),
    ]
    rows += [
        rows[0],
        (None, rows[1][1], 1),
        (None, [5.0], 7),
        (704, [1.0, 1.0, 0.0], 0),
    ]

    def normalize(vector: list | None) -> np.ndarray:
        values = np.array(vector or [], float)
        return (
            values / math.hypot(*values)
            if np.isfinite(values).all() and values.any()
            else np.zeros(0)
        )

    unit_vectors = [normalize(vector) for _, vector, _ in rows]

    def is_linked(i: int, j: int) -> bool:
        is_comparable = (
            rows[i][2] is not None
            and rows[i][2] == rows[j][2]
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return is_comparable and unit_vectors[i] @ unit_vectors[j] >= 0.98

    expected = [
        (*row, row[0] == row[2], "mine")
        for row in brute_force_components([row[0] for row in rows], is_linked)
    ]
    embeddings_df = make_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df.selectExpr("*", "'mine' AS vector", "0 AS kept"),
        0.98,
        cell_vectors,
    )
    assert collect_sorted(
        result_df.select("vec_id", "n_links", "component_id", "kept", "vector")
    ) == collect_sorted(expected)
