"""Corpus bigrams, packed into blocks for efficient Spark shuffles.

One row per token would make the shuffle several times larger than the corpus. Instead, like the factor blocks in
Spark's ALS, each row holds all of one task's data for one shard as packed arrays. Bigrams are sharded on both words, so
frequent words do not cause skew. Per-word totals are range-partitioned by word hash.

In a block, `context` is the first word of each bigram and `dish` is the second (the target word).
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm import words
from tillbook.llm.packing import serialize_arrays, deserialize_arrays

BLOCK_SCHEMA = "shard int, kind int, body binary"
# Marks the start of a text when used as a context, and the end when used as a target.
BOUNDARY_TOKEN = np.uint64(0)
_MIN_MERGE_SIZE = 1 << 20

ShardBlocks = Iterator[SimpleNamespace]


def block(shard: int, kind: int, **arrays: np.ndarray) -> pa.RecordBatch:
    columns = (
        pa.array([int(shard)], pa.int32()),
        pa.array([int(kind)], pa.int32()),
        pa.array([serialize_arrays(**arrays)]),
    )
    return pa.record_batch(list(columns), ["shard", "kind", "body"])


def map_blocks(
    blocks: DataFrame, func: Callable[[int, SimpleNamespace], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Flat-map `func` over the blocks without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, arrays in _deserialize_blocks(batches):
            yield from func(shard, arrays)

    return blocks.mapInArrow(process_partition, BLOCK_SCHEMA)


def map_shards(
    blocks: DataFrame,
    num_shards: int,
    func: Callable[[int, ShardBlocks], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Repartition to one task per shard and stream each shard's blocks to `func`, sorted by `kind`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_blocks in groupby(
            _deserialize_blocks(batches), key=lambda pair: pair[0]
        ):
            yield from func(shard, (arrays for _, arrays in shard_blocks))

    return (
        blocks.repartitionById(num_shards, col("shard"))
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(process_partition, schema)
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, SimpleNamespace]]:
    for batch in batches:
        for shard, kind, body in zip(*batch.columns):
            yield shard.as_py(), SimpleNamespace(
                kind=kind.as_py(), **vars(deserialize_arrays(body.as_py()))
            )


def partition_bigrams(
    texts: pa.Array, num_shards: int
) -> Iterator[tuple[int, SimpleNamespace]]:
    """Yield each shard with its sorted `words` dictionary and per-token `context`, `dish` and `text` indices."""
    tokenized = words.tokenize(texts)
    hashes, codes = np.unique(
        np.append(tokenized.hashes, BOUNDARY_TOKEN), return_inverse=True
    )
    sequence = codes.astype(np.int32)[tokenized.codes]
    ends = np.cumsum(tokenized.lengths)
    context = np.insert(sequence, ends - tokenized.lengths, 0)
    target = np.insert(sequence, ends, 0)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), tokenized.lengths + 1)
    shard_keys = ((hashes >> 32) % num_shards).astype(np.int32)[context] + (
        hashes % num_shards
    ).astype(np.int32)[target]
    for shard, indices in _group_indices_by_value(shard_keys % num_shards):
        bigrams = SimpleNamespace(
            **compact_dictionary(hashes, context[indices], target[indices])
        )
        # Sorting one composite key per token is several times faster than a three-column sort.
        shape = len(bigrams.words), len(bigrams.words), len(texts)
        sorted_keys = np.sort(
            np.ravel_multi_index(
                (bigrams.context, bigrams.dish, text_ids[indices]), shape
            )
        )
        bigrams.context, bigrams.dish, bigrams.text = np.unravel_index(
            sorted_keys, shape
        )
        yield shard, bigrams


def compact_dictionary(
    dictionary: np.ndarray, context: np.ndarray, target: np.ndarray
) -> dict[str, np.ndarray]:
    """Drop unused words from the dictionary and re-encode the bigrams, preserving their order."""
    used_codes, new_codes = factorize(np.concatenate([context, target]))
    context, target = new_codes.reshape(2, -1)
    return {"words": dictionary[used_codes], "context": context, "dish": target}


def factorize(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique `codes` and the index of each input code in that array."""
    uniques = np.sort(codes)
    uniques = uniques[np.diff(uniques, prepend=-1) > 0]
    index_by_code = np.empty(uniques.max(initial=0) + 1, np.int32)
    index_by_code[uniques] = np.arange(len(uniques))
    return uniques, index_by_code[codes]


def encode_bigram_keys(context: np.ndarray, target: np.ndarray) -> np.ndarray:
    return context.astype(np.int64) << 32 | target


def remap_keys(dictionary: np.ndarray, bigrams: SimpleNamespace) -> np.ndarray:
    """Return a block's bigram keys, re-encoded against a larger dictionary."""
    indices = dictionary.searchsorted(bigrams.words)
    return encode_bigram_keys(indices[bigrams.context], indices[bigrams.dish])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows. The columns must not be empty."""
    changes = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return np.flatnonzero(np.concatenate([[True], changes]))


def sum_bigram_counts(blocks: ShardBlocks) -> SimpleNamespace:
    """Sum `count` per bigram across blocks, merging incrementally to buffer little more than the result."""
    buffer, pending_count = [], 0
    for bigrams in blocks:
        buffer.append(bigrams)
        pending_count += len(bigrams.count)
        if pending_count > max(_MIN_MERGE_SIZE, len(buffer[0].count) // 4):
            buffer, pending_count = [_merge_blocks(buffer)], 0
    return _merge_blocks(buffer)


def _merge_blocks(blocks: list[SimpleNamespace]) -> SimpleNamespace:
    dictionary = np.sort(np.concatenate([bigrams.words for bigrams in blocks]))
    dictionary = dictionary[find_run_starts(dictionary)]
    keys = np.concatenate([remap_keys(dictionary, bigrams) for bigrams in blocks])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    counts = np.concatenate([bigrams.count for bigrams in blocks])[order]
    del order
    starts = find_run_starts(keys)
    context = (keys[starts] >> 32).astype(np.int32)
    target = keys[starts].astype(np.int32)
    return SimpleNamespace(
        words=dictionary,
        context=context,
        dish=target,
        count=np.add.reduceat(counts, starts),
    )


def route_to_shards(
    sender: int,
    num_shards: int,
    kind: int,
    dictionary: np.ndarray,
    **values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Range-partition a sorted dictionary and its per-word `values` by hash. Words remain sorted in shard order."""
    for shard, indices in _group_indices_by_value(
        ((dictionary >> 32) * num_shards >> 32).astype(np.int32)
    ):
        shard_values = {name: array[indices] for name, array in values.items()}
        yield block(
            shard, kind, sender=sender, words=dictionary[indices], **shard_values
        )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    counts = np.bincount(values)
    order = np.argsort(values.astype(np.min_scalar_type(len(counts))), kind="stable")
    bounds = pairwise([0, *np.cumsum(counts[counts > 0])])
    return (
        (int(value), order[start:end])
        for value, (start, end) in zip(np.flatnonzero(counts), bounds)
    )
