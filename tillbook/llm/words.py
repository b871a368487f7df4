"""Word tokenization of text batches into NumPy arrays. Null texts are treated as empty."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    hashes: np.ndarray
    """A 64-bit hash of each distinct word."""
    codes: np.ndarray
    """The index into `hashes` of each word, concatenated across all texts."""
    lengths: np.ndarray
    """The number of words in each text."""

    def by_text(self) -> Iterator[np.ndarray]:
        word_hashes = self.hashes[self.codes]
        return (
            word_hashes[start:end]
            for start, end in pairwise([0, *np.cumsum(self.lengths).tolist()])
        )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return TokenizedTexts(
        np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)),
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram. A non-empty sequence shorter than `n` is treated as a single n-gram."""
    n = min(n, len(word_hashes))
    num_ngrams = len(word_hashes) - n + 1
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
    return hashes


def iter_batch_slices(texts: pa.Array, target_bytes: int = 4 << 20) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `target_bytes`, to limit intermediate array sizes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start and the last text's end."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
