import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import generate_words
from tests.support import make_df, collect_rows
from tillbook.llm.token_counts import TokenCounter, count_merges, count_tokens

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\N{NBSP}", "\u3000"]
EDGE_CASE_FRAGMENTS = [
    "\u0301",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "é",
    "12",
    "aaaa",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def counter_and_library(name: str) -> tuple[TokenCounter, Tokenizer]:
    return TokenCounter(definition(name)), Tokenizer.from_str(definition(name))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(SPACES + EDGE_CASE_FRAGMENTS) | st.text(max_size=4)
        ).map("".join)
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(name, texts):
    counter, tokenizer = counter_and_library(name)
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count_all(pa.array(texts, pa.string())).tolist() == expected


def test_counts_tokens_in_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "x" * 50_000,
        " ".join(generate_words(0, 50_000)),
        "<|ENDOFTEXT|> a<|endoftext|>b",
    ]
    counts_df = count_tokens(
        make_df(
            spark, [(text, "old") for text in texts], "text string, n_tokens string"
        ),
        TOKENIZER_FILES[0],
    )
    _, tokenizer = counter_and_library(TOKENIZER_FILES[0])
    assert collect_rows(counts_df) == [
        (text, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for text in texts
    ]


def test_rejects_unsupported_tokenizers():
    base_config = json.loads(definition(TOKENIZER_FILES[1]))
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(
            json.dumps(
                base_config | {"model": base_config["model"] | {"byte_fallback": True}}
            )
        )
    with pytest.raises(ValueError, match="across spaces"):
        TokenCounter(
            json.dumps(
                base_config
                | {"pre_tokenizer": base_config["pre_tokenizer"] | {"use_regex": False}}
            )
        )
