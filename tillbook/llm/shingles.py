"""Word shingle sets, their Jaccard distances, and signatures that similar sets are guaranteed to share.

Each set is represented as a sorted array of 64-bit shingle hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm import words

_MAX_MATRIX_CELLS = 4 << 20


class Signatures(NamedTuple):
    size_class: int
    shared: int
    """The minimum number of `values` shared with a similar set, if the smaller of the two is in this size class."""
    values: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard index of at least `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 100 percent"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between similar sets."""
        return 1 - self.percent / 100

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch_slice in words.iter_batch_slices(texts):
            for tokens in words.tokenize(texts[batch_slice]).by_text():
                yield _deduplicate_sorted(words.hash_ngrams(tokens, self.width))

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix of which `left` and `right` sets are similar, using exact integer arithmetic."""
        intersection, union = _count_overlaps(left, right)
        return 100 * intersection >= self.percent * union

    def signatures(self, shingles: np.ndarray) -> Iterator[Signatures]:
        """Yield signatures for each power-of-two size class that the smaller set of a similar pair can fall in.

        The hash range is split into more buckets than the number of shingles a similar pair can differ in, so some
        buckets must match exactly (the pigeonhole filter of Arasu et al., 2006). A signature is the hash of one bucket.
        Only the largest buckets are needed: as many as can differ, plus the number required to match.
        """
        size = len(shingles)
        min_match_size = -(-len(shingles) * self.percent // 100)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        for size_class in range(
            max(min_match_size.bit_length(), 1), size.bit_length() + 1
        ):
            max_diff = self._most_differing(2**size_class - 1)
            min_shared = 1 + max_diff // 8
            num_buckets = (max_diff + min_shared) * 5 // 4
            bucket_sizes = np.bincount(
                (((shingles >> 32) * num_buckets) >> 32).view(np.int64),
                minlength=num_buckets,
            )
            top_buckets = np.argsort(-bucket_sizes, kind="stable")[
                : min(max_diff, self._most_differing(size)) + min_shared
            ]
            ends = np.cumsum(bucket_sizes)[top_buckets]
            salts = (
                top_buckets.astype(np.uint64) * 64 + size_class
            ) * words.HASH_MULTIPLIER
            yield Signatures(
                size_class,
                min_shared,
                prefix_sums[ends]
                - prefix_sums[ends - bucket_sizes[top_buckets]]
                + salts,
            )

    def _most_differing(self, size: int) -> int:
        """Return the maximum size of the symmetric difference of two similar sets, given the size of one of them."""
        return size * (100 - self.percent) // self.percent


def jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise Jaccard distances between two lists of non-empty sets."""
    intersection, union = _count_overlaps(left, right)
    return 1 - intersection / union


def _count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes by multiplying incidence matrices in column chunks."""
    columns = np.intersect1d(
        _deduplicate_sorted(np.concatenate(left)),
        _deduplicate_sorted(np.concatenate(right)),
        assume_unique=True,
    )
    chunk_size = max(_MAX_MATRIX_CELLS // max(len(left), len(right)), 1)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(columns), chunk_size):
        chunk = columns[start : start + chunk_size]
        intersection += (
            _build_incidence_matrix(left, chunk)
            @ _build_incidence_matrix(right, chunk).T
        ).astype(np.int32)
    return (
        intersection,
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersection,
    )


def _build_incidence_matrix(
    sets: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    for row, shingles in zip(matrix, sets):
        candidates = shingles[
            shingles.searchsorted(columns[0]) : shingles.searchsorted(
                columns[-1], "right"
            )
        ]
        indices = columns.searchsorted(candidates)
        row[indices[columns[indices] == candidates]] = 1
    return matrix


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
