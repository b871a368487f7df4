"""Exact top-k similarity search between two sets of sparse vectors, using tiled matrix multiplication.

Each set is hash-partitioned into blocks of bounded size and materialized once. A task multiplies one block from each set
and keeps only each vector's top matches in that tile. All pairs are scored, but neither the pairs nor the terms of their
dot products are shuffled or stored.
"""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillbook.operators.sizes import row_bytes
from tillbook.sources.storage import materialize

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES_CONF = ("spark.tillbook.blockBytes", str(128 << 20))
_BLOCK_VECTORS = 1 << 15
# Each tile is processed in row strips of about this many cells.
_STRIP_CELLS = 1 << 21
# A key is stored in a dense matrix only if that takes at most this many cells per entry.
_CELLS_PER_ENTRY = 16
# Matching two sparse entries by key costs about as much as this many dense multiply-add operations.
_STEPS_PER_PAIR = 256


class VectorStats(NamedTuple):
    """Per-vector Euclidean norms and sums of values."""

    norms: np.ndarray
    totals: np.ndarray


class _Entries(NamedTuple):
    """Sparse entries in coordinate (COO) format, with block-local vector and key indices."""

    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Entries":
        return _Entries(*(column[indexer] for column in self))


class _Block(NamedTuple):
    ids: pa.Array
    keys: pa.Array
    entries: _Entries
    vectors: VectorStats


def find_top_k_candidates(
    left: DataFrame,
    right: DataFrame,
    score: Callable[[np.ndarray, VectorStats, VectorStats], np.ndarray],
    count: int,
) -> DataFrame:
    """Return `(id, match, score)` candidates that include each left vector's top `count` matches, with ties broken by id.

    Both sides come from `pack_blocks`. `score` maps a matrix of dot products, plus the stats of its row and
    column vectors, to a matrix of scores. Only positive scores count as matches.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns):
                left_block, right_block = map(_unpack_block, tile)
                for strip, dot_products in _dot_products(left_block, right_block):
                    scores = score(
                        dot_products,
                        VectorStats(*(stat[strip] for stat in left_block.vectors)),
                        right_block.vectors,
                    )
                    rows, columns = _top_k_indices(scores, count)
                    candidates = [
                        left_block.ids[strip].take(rows),
                        right_block.ids.take(columns),
                        scores[rows, columns],
                    ]
                    yield pa.record_batch(candidates, ["id", "match", "score"])

    left_id_type, right_id_type = (
        side.schema["ids"].dataType.elementType.simpleString() for side in (left, right)
    )
    left, right = left.select(struct("*").alias("left")), right.select(
        struct("*").alias("right")
    )
    # The hint gives each tile a task that reads its two stored blocks. Without it, Spark might broadcast a whole side.
    tiles = left.crossJoin(right.hint("shuffle_replicate_nl"))
    return tiles.mapInArrow(
        search_tiles, f"id {left_id_type}, match {right_id_type}, score double"
    )


def pack_blocks(rows: DataFrame, vector: str, key: str, value: str) -> DataFrame:
    """Materialize cheap-to-read `rows` as blocks of whole vectors. Null keys count toward vector stats but never match."""
    entries = rows.select(vector, key, col(value).cast("double")).toDF(
        "id", "key", "value"
    )
    entries = entries.dropna(subset=["id", "value"])
    size_bytes, num_vectors = entries.agg(
        F.sum(row_bytes(entries)), approx_count_distinct("id")
    ).first()
    num_blocks = max(
        math.ceil(
            (size_bytes or 0) / int(rows.sparkSession.conf.get(*_BLOCK_BYTES_CONF))
        ),
        math.ceil(num_vectors / _BLOCK_VECTORS),
        math.isqrt(rows.sparkSession.sparkContext.defaultParallelism) + 1,
    )
    dtypes = dict(entries.dtypes)
    schema = f"block int, ids array<{dtypes['id']}>, keys array<{dtypes['key']}>, entries array<binary>"
    bucketed = entries.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    return materialize(
        bucketed.groupBy("block")
        .applyInArrow(_pack_block, schema)
        .repartitionById(num_blocks, "block")
    )


def _pack_block(entries: pa.Table) -> pa.Table:
    """Serialize a block into a single row, with its vectors sorted by id."""
    ids, keys = entries["id"].unique().sort(), entries["key"].unique()
    columns = (
        pc.index_in(entries["id"], ids),
        pc.index_in(entries["key"], keys),
        entries["value"],
    )
    indexed = _Entries(*(column.to_numpy() for column in columns))
    packed = [
        column.tobytes()
        for column in indexed.take(np.lexsort((indexed.keys, indexed.rows)))
    ]
    ids, keys = (
        pa.ListArray.from_arrays([0, len(labels)], labels) for labels in (ids, keys)
    )
    return pa.table(
        {"block": entries["block"][:1], "ids": ids, "keys": keys, "entries": [packed]}
    )


def _unpack_block(block: pa.StructScalar) -> _Block:
    dtypes = np.int32, np.int32, np.float64
    entries = _Entries(
        *(
            np.frombuffer(column.as_buffer(), dtype)
            for column, dtype in zip(block["entries"], dtypes)
        )
    )
    stats = VectorStats(
        np.sqrt(np.bincount(entries.rows, entries.values**2)),
        np.bincount(entries.rows, entries.values),
    )
    return _Block(block["ids"].values, block["keys"].values, entries, stats)


def _dot_products(left: _Block, right: _Block) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice for each strip of left vectors, along with its dot products against all right vectors.

    Keys shared by many vectors use dense matrix multiplication; the rest use sparse multiplication.
    """
    num_left = len(left.ids)
    num_right = len(right.ids)
    key_indices = (
        pc.index_in(left.keys, right.keys, skip_nulls=True)
        .fill_null(-1)
        .to_numpy()[left.entries.keys]
    )
    left_entries = left.entries._replace(keys=key_indices).take(key_indices >= 0)
    left_counts, right_counts = (
        np.bincount(side.keys, minlength=len(right.keys))
        for side in (left_entries, right.entries)
    )
    is_dense = (right_counts * _CELLS_PER_ENTRY >= num_right) & (
        left_counts * right_counts * _STEPS_PER_PAIR >= num_left * num_right
    )
    dense_indices = np.cumsum(is_dense) - 1
    num_dense_keys = np.count_nonzero(is_dense)

    def to_dense(entries: _Entries, num_vectors: int) -> np.ndarray:
        entries = entries.take(is_dense[entries.keys])
        matrix = np.zeros(num_vectors * num_dense_keys)
        np.add.at(
            matrix,
            entries.rows * num_dense_keys + dense_indices[entries.keys],
            entries.values,
        )
        return matrix.reshape(num_vectors, num_dense_keys)

    right_dense = to_dense(right.entries, num_right)
    right_sparse = right.entries.take(~is_dense[right.entries.keys])
    right_sparse = right_sparse.take(np.argsort(right_sparse.keys))
    sparse_counts = np.where(is_dense, 0, right_counts)
    end_offsets = np.cumsum(sparse_counts)
    cumulative_cells = np.cumsum(
        np.bincount(left_entries.rows, sparse_counts[left_entries.keys], num_left)
        + num_right
        + num_dense_keys
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(cumulative_cells // _STRIP_CELLS)) + 1), num_left]
    ):
        strip = left_entries.take(
            slice(*np.searchsorted(left_entries.rows, np.int32([start, stop])))
        )
        strip = strip._replace(rows=strip.rows - start)
        dot_products = to_dense(strip, stop - start) @ right_dense.T
        pair_counts = sparse_counts[strip.keys]
        match_indices = np.repeat(
            end_offsets[strip.keys] - np.cumsum(pair_counts), pair_counts
        ) + np.arange(pair_counts.sum())
        terms = (
            np.repeat(strip.values, pair_counts) * right_sparse.values[match_indices]
        )
        dot_products += np.bincount(
            np.repeat(strip.rows * num_right, pair_counts)
            + right_sparse.rows[match_indices],
            terms,
            dot_products.size,
        ).reshape(dot_products.shape)
        yield slice(start, stop), dot_products


def _top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `count` positive scores. Ties go to the lowest column index."""
    kth = -min(count, scores.shape[1])
    thresholds = np.maximum(np.partition(scores, kth)[:, [kth]], np.nextafter(0, 1))
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds), scores.shape[1])
    sort_order = np.lexsort((-scores[rows, columns], rows))
    top_k = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return rows[top_k], columns[top_k]
