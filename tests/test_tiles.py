"""Test tiled matrix multiplication against a dense reference."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import make_df, collect_rows, collect_sorted
from tillbook.operators import tiles
from tillbook.operators.neighbours import find_nearest_peers
from tillbook.operators.ranking import top_per_group


def make_packed_blocks(spark, matrix: np.ndarray):
    entries = [
        (int(row), f"K{key}", int(matrix[row, key]))
        for row, key in zip(*matrix.nonzero())
    ]
    return tiles.pack_blocks(
        make_df(spark, entries, "row int, key string, value int"), "row", "key", "value"
    )


@pytest.mark.parametrize("common_keys", [0, 5])
def test_small_tiles_and_strips_return_top_k_and_break_ties_by_id(
    spark, configure, monkeypatch, common_keys
):
    configure({"spark.tillbook.blockBytes": 20_000})
    monkeypatch.setattr(tiles, "_BLOCK_VECTORS", 100)
    monkeypatch.setattr(tiles, "_STRIP_CELLS", 500)
    rng = np.random.default_rng(0)
    density = np.where(np.arange(400) < common_keys, 0.5, 0.005)
    left, right = (
        rng.integers(1, 3, (size, 400)) * (rng.random((size, 400)) < density)
        for size in (120, 500)
    )
    blocks = make_packed_blocks(spark, left), make_packed_blocks(spark, right)
    candidates = tiles.find_top_k_candidates(*blocks, lambda dots, *_: dots, 4)
    assert (
        blocks[1].count() > 4
        and candidates.rdd.getNumPartitions() == blocks[0].count() * blocks[1].count()
    )

    dots = left @ right.T
    top_k = np.ndenumerate(np.argsort(-dots, kind="stable")[:, :4])
    expected = [
        (row, match, dots[row, match], rank + 1)
        for (row, rank), match in top_k
        if dots[row, match]
    ]
    assert sorted(
        collect_rows(top_per_group(candidates, ["id"], [desc("score"), "match"], 4))
    ) == sorted(expected)


def test_null_keys_never_match_and_duplicate_entries_are_counted(spark):
    profiles = [
        ("A", "x", 3),
        ("A", None, 4),
        ("B", "x", 1),
        ("B", "x", 2),
        ("B", None, 2),
        ("C", None, 1),
    ]
    profiles = make_df(
        spark, [*profiles, (None, "x", 1)], "store_id string, sku string, sales int"
    )
    assert collect_sorted(find_nearest_peers(profiles, 3)) == [
        ("A", 1, "B", 0.6),
        ("B", 1, "A", 0.6),
    ]
