import random

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    brute_force_components,
    generate_words,
    tokenize,
)
from tests.support import make_df, collect_rows, collect_sorted
from tillbook.llm import voronoi
from tillbook.llm.frames import store
from tillbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tillbook.llm.shingles import JaccardSimilarity


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def make_mutated_sets(
    seed: int, num_clusters: int, cluster_size: int
) -> list[np.ndarray]:
    """Generate clusters of sets by slightly mutating earlier members, so many pairs fall near any threshold."""
    rng, sets = np.random.default_rng(seed), []
    for _ in range(num_clusters):
        cluster = [rng.integers(0, 2**64, rng.integers(1, 140), np.uint64)]
        for _ in range(cluster_size - 1):
            parent = rng.permutation(cluster[rng.integers(len(cluster))])
            added = rng.integers(
                0, 2**64, rng.integers(0, 2 + len(parent) // 10), np.uint64
            )
            cluster.append(
                np.append(parent[rng.integers(0, 1 + len(parent) // 10) :], added)
            )
        sets += map(np.sort, cluster)
    return sets


def brute_force_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    indexed_sets = list(enumerate(set(shingles.tolist()) for shingles in sets))
    return [
        (i, j)
        for i, a in indexed_sets
        for j, b in indexed_sets
        if i != j and 100 * len(a & b) >= percent * len(a | b)
    ]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_enough_signatures(percent):
    sets = make_mutated_sets(percent, 30, 8)
    similarity = JaccardSimilarity(percent=percent)
    signatures = [
        {entry.size_class: entry for entry in similarity.signatures(shingles)}
        for shingles in sets
    ]
    pairs = brute_force_pairs(sets, percent)
    assert pairs
    for i, j in pairs:
        size_class = min(len(sets[i]), len(sets[j])).bit_length()
        left = signatures[i][size_class]
        right = signatures[j][size_class]
        assert (
            len(np.intersect1d(left.values, right.values))
            >= left.shared
            == right.shared
        )


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_pivot_partitioning_finds_each_pair_exactly_once(percent):
    sets = make_mutated_sets(percent, 8, 40)
    all_indices = np.arange(len(sets))
    batches = list(
        voronoi.find_similar_pairs(
            sets, all_indices, all_indices, JaccardSimilarity(percent=percent)
        )
    )
    assert sorted(
        pair for left, right in batches for pair in zip(left, right)
    ) == brute_force_pairs(sets, percent)
    assert percent == 50 or len(batches) >= 8


def test_large_region_is_split_and_tiled_without_losing_pairs(spark, tmp_path):
    sets = make_mutated_sets(1, 4, 30)
    rows = [
        (0, node, 1, shingles.view(np.int64).tolist())
        for node, shingles in enumerate(sets)
    ]
    regions_df = store(
        make_df(
            spark, rows, "region long, node long, copies long, shingles array<long>"
        ),
        str(tmp_path),
    )
    link_counts = collect_rows(
        voronoi.join_regions(
            regions_df, JaccardSimilarity(percent=90), 25_000, str(tmp_path)
        )
    )
    actual = sorted(node for node, _, n_links in link_counts for _ in range(n_links))
    assert actual == [node for node, _ in brute_force_pairs(sets, 90)]
    assert len(link_counts) > len(set(actual))


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, tmp_path):
    rng = np.random.default_rng(0)
    original = rng.integers(0, 2**63, 200)
    near_duplicates = [
        sorted([*rng.permutation(original)[2:].tolist(), node]) for node in range(600)
    ]
    rows = [(0, node, 2, shingles) for node, shingles in enumerate(near_duplicates)]
    regions_df = store(
        make_df(
            spark, rows, "region long, node long, copies long, shingles array<long>"
        ),
        str(tmp_path),
    )
    link_counts_df = voronoi.join_regions(
        regions_df, JaccardSimilarity(percent=90), 100_000, str(tmp_path)
    )
    assert sorted(collect_rows(link_counts_df)) == [
        (node, 0, 2 * 599) for node in range(600)
    ]


def test_components_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for cluster_id in range(12):
        words = generate_words(cluster_id, rng.choice([4, 31, 66, 130]))
        for _ in range(8):
            texts.append(" ".join(words))
            words = [*words, *generate_words(rng.getrandbits(30), rng.randrange(4))]
            words[rng.randrange(len(words))] = "changed"
    long_text = " ".join(generate_words(99, 60_000))
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        " oNE\n",
        "one two",
        "two one",
        "É",
        "é",
        "a\N{NBSP}b",
        "a b",
    ]
    edge_cases += [long_text, long_text + " x"]
    rows = list(
        enumerate(
            [*rng.sample(texts, len(texts)), *edge_cases, *["the same again"] * 50]
        )
    )
    rows += [
        rows[0],
        (rows[1][0], "another text under a taken id"),
        (None, "one"),
        (None, "alone without an id"),
    ]
    sets = [shingle_set(text, 3) for _, text in rows]

    def is_linked(i: int, j: int) -> bool:
        overlap = len(sets[i] & sets[j])
        return overlap > 0 and 100 * overlap >= 90 * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    expected = [
        (*row, len(shingles))
        for row, shingles in zip(
            brute_force_components([row[0] for row in rows], is_linked), sets
        )
    ]
    documents_df = make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS node"
    )
    result_df = find_near_duplicates(documents_df, JaccardSimilarity(3, 90)).select(
        "doc_id", "n_links", "component_id", "n_shingles"
    )
    assert collect_sorted(result_df) == collect_sorted(expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark, as_if_large):
    text = " ".join(generate_words(1, 200))
    rows = [
        (5, text + " more", "a"),
        (3, text, "b"),
        (3, text, "b"),
        (9, text.replace(" ", "\n"), "c"),
        (7, None, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, [*rows, (8, None, "e")], f"{DOCUMENTS_SCHEMA}, doc_key string")
    )
    assert collect_sorted(deduplicated_df) == [
        (3, text, "b"),
        (7, None, "d"),
        (8, None, "e"),
    ]
