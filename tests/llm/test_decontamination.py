import random

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, records, tokenize
from tests.support import make_df, collect_sorted
from tillbook.llm.decontamination import detect_contamination
from tillbook.llm.phrase_index import PhraseIndex

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_hits_match_brute_force(spark, as_if_large):
    # The benchmark items and contaminated documents are synthetic.
    leak = generate_words(1, 30)
    filler = generate_words(2, 50_000)
    items = [
        (10, " ".join(leak)),
        (9, " ".join(leak[5:20])),
        (2, "Short_item, É!"),
        (3, "solo"),
        (4, "?!"),
        (5, None),
    ]
    items += [(None, "nameless item"), items[2], (6, "no " * 14)]
    texts = [
        " ".join([*filler[:9], *leak, "then", *leak[3:17]]),
        "-\n".join(leak[:13]).title().replace("É", "é"),
        " ".join(leak[:12]),
        " ".join([*leak[:6], "between", *leak[6:13]]),
        " ".join([*leak[:13], *filler[:247]]),
        " ".join([*leak[:13], *filler[:248]]),
        " ".join([*filler, *leak[-13:]]),
        *[
            "short item É",
            "short item é",
            "solo solo nameless item",
            "no " * 40,
            "no " * 12,
            "",
            None,
            "...",
        ],
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text under a taken id"),
        (None, "a solo"),
    ]
    documents_df = make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'mine' AS doc_key", "'old' AS n_hit"
    )
    actual = records(
        detect_contamination(
            documents_df, make_df(spark, items, "item_id long, text string")
        )
    )
    assert collect_sorted(
        [(row["doc_id"], row["text"]) for row in actual]
    ) == collect_sorted(rows)
    for row in actual:
        hit_positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        expected = brute_force_contamination(row["text"], items)
        assert (
            row["n_words"],
            hit_positions,
            row["n_hit"],
            row["items"],
            row["contaminated"],
        ) == expected
        assert row["doc_key"] == "mine"
    assert {row["doc_id"] for row in actual if row["contaminated"]} == {
        0,
        1,
        4,
        7,
        9,
        10,
        None,
    }


def test_proximity_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [rng.choices("abcdefg", k=30) for _ in range(10)]
    phrases = [rng.choices("abcdefgz", k=length) for length in (1, 2, 3, 3, 4, 4, 5)]
    PhraseIndex.build(
        make_df(spark, list(enumerate(map(" ".join, texts))), DOCUMENTS_SCHEMA),
        str(tmp_path),
    )
    index = PhraseIndex.open(spark, str(tmp_path))
    result_df = index.search(
        make_df(
            spark,
            [*enumerate(phrases), (99, [])],
            "phrase_id long, terms array<string>",
        ),
        slop=1,
    )
    expected = [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(-1, 31)
        if all(
            term in words[max(start + offset - 1, 0) : start + offset + 2]
            for offset, term in enumerate(phrase)
        )
    ]
    assert collect_sorted(
        result_df.select("phrase_id", "doc_id", "start")
    ) == collect_sorted(expected)
