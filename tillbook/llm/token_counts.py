"""Byte-pair encoding (BPE) token counts, computed without materializing the tokens.

A word's symbols are stored in a linked list, and its mergeable adjacent pairs in a heap ordered by rank. The token
count is the number of symbols minus the number of merges, and takes O(n log n) for a word of any length.
"""

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tillbook.llm import words

_REMEMBERED_TEXTS = 340_000
_REMEMBERED_LENGTH = 64
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Used to validate that each tokenizer pre-tokenizes the segments of a text independently.
_PROBE_TEXTS = ("It's", "  12", " a-b!", " \n x", " É ")


def count_merges(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return their count. Mutates `symbols`."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapq.heapify(heap)
    # A single sentinel terminates both ends of the linked list, since it is also at index -1.
    symbols.append(None)
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols) - 1))
    num_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heapq.heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heapq.heappush(heap, (rank, left))
    return num_merges


class _CountCache(dict):
    """Bounded cache of token counts for short texts. There is no eviction, as frequent texts tend to appear early."""

    def __init__(self, count: Callable[[AnyStr], int]):
        super().__init__()
        self._count = count

    def __missing__(self, text: AnyStr) -> int:
        count = self._count(text)
        if len(self) < _REMEMBERED_TEXTS and len(text) <= _REMEMBERED_LENGTH:
            self[text] = count
        return count


class TokenCounter:
    """Token counter for a byte-level BPE JSON definition. Uses `tokenizers` only to normalize and pre-tokenize."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added = config["added_tokens"]
        has_options = any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if (
            model["type"] != "BPE"
            or has_options
            or any(model.get(name) for name in _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._by_word = _CountCache(self._count_word)
        self._by_stretch = _CountCache(
            lambda segment: self.count(segment.decode(errors="replace"))
        )
        if self._words("".join(_PROBE_TEXTS)) != [
            word for segment in _PROBE_TEXTS for word in self._words(segment)
        ]:
            raise ValueError(
                "Tokenizers whose words reach across spaces are not supported"
            )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`. Each special token string counts as one token."""
        pieces = self._special.split(text)
        return (
            len(pieces)
            - 1
            + sum(
                [self._by_word[word] for piece in pieces for word in self._words(piece)]
            )
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        Texts are split at spaces that follow a visible character, and each distinct segment is processed only once.
        """
        data, offsets = words.utf8_bytes(texts)
        is_visible_char_end = (data > ord(" ")) & (data <= ord("~"))
        # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
        is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible_char_end[:-1] & (data[1:] == ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._by_stretch.__getitem__, distinct_segments), np.int64
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts[segments.indices.to_numpy()])]
        )
        return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._cut(self._normalize(text))]

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return len(word) - count_merges(symbols, self._ranks)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Add or overwrite `n_tokens` with the token count of each row's full `text`. Requires no shuffle.

    A relative `tokenizer_file` is resolved against `folder`, which defaults to the `TOKENIZER_DIR` environment
    variable. The file is read only on the driver. No BOS or EOS tokens are added, and null or empty texts have 0 tokens.
    """
    definition = Path(
        folder or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    TokenCounter(definition)
    # Python workers retain broadcast values between tasks, so the counter and its caches are reused.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = TokenCounter(broadcast.value["definition"])
        for texts in batches:
            counts = [
                broadcast.value["counter"].count_all(texts[chunk])
                for chunk in words.iter_batch_slices(texts, 8 << 20)
            ]
            yield pa.array(np.concatenate(counts))

    return documents.withColumn("n_tokens", count_tokens_udf("text"))
