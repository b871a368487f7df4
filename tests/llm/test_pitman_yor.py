import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, records, tokenize
from tests.support import make_df, collect_sorted
from tillbook.llm import queries, seating
from tillbook.llm.pitman_yor import SamplerConfig, score_texts

FAST_SAMPLER = SamplerConfig(burn_in=1, samples=2)
FLAGGED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, learn boolean"


def test_sampled_table_counts_match_sequential_gibbs_sampling():
    rng, table_sizes, gibbs_counts = random.Random(0), [6], Counter()
    for _ in range(200_000):
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes = [size for size in table_sizes if size] + [0]
        table_sizes[
            rng.choices(
                range(len(table_sizes)),
                [size - 0.6 if size else 1.5 for size in table_sizes],
            )[0]
        ] += 1
        gibbs_counts[np.count_nonzero(table_sizes)] += 1
    sampled_counts = Counter(
        seating.sample_table_counts(
            np.full(200_000, 6), np.full(200_000, 1.5), 0.6, np.random.default_rng(0)
        )
    )
    assert (
        max(
            abs(sampled_counts[num_tables] - gibbs_counts[num_tables])
            for num_tables in range(8)
        )
        < 2500
    )


@pytest.mark.parametrize("pull", [0.01, 5, 300, 700, 5000])
def test_sampled_table_counts_approximate_exact_mean_for_large_customer_counts(pull):
    log_weights = seating.log_stirling(700, 0.9)[700] + np.arange(701) * math.log(pull)
    exact_mean = np.average(
        np.arange(701), weights=np.exp(log_weights - log_weights.max())
    )
    samples = seating.sample_table_counts(
        np.full(5000, 700), np.full(5000, float(pull)), 0.9, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.02, abs=0.2)


def test_counts_and_base_scores_match_reference(spark):
    texts = [" ".join(generate_words(seed, seed * 3)) for seed in range(40)] + [
        None,
        " \t",
        "Ba BA É é",
        "a " * 100_000,
    ]
    rows = [(doc_id, text, doc_id % 5 > 0) for doc_id, text in enumerate(texts)]
    rows += [rows[1], rows[1], (2, "another text", True), (None, "ba de", None)]
    rows += [(doc_id, "", True) for doc_id in range(100, 1000)]
    train_counts = Counter(
        token
        for _, text, is_train in rows
        if is_train
        for token in [*tokenize(text), None]
    )
    documents_df = make_df(spark, rows, FLAGGED_DOCUMENTS_SCHEMA).selectExpr(
        "*", "'mine' AS doc_key", "'old' AS score"
    )
    scored = records(score_texts(documents_df, col("learn"), FAST_SAMPLER))
    assert collect_sorted(
        [(row["doc_id"], row["text"], row["learn"]) for row in scored]
    ) == collect_sorted(rows)
    total = train_counts.total()
    for row in scored:
        counts = [train_counts[token] for token in [*tokenize(row["text"]), None]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(counts),
            np.count_nonzero(counts),
            total,
        )
        assert row["base_score"] == pytest.approx(
            np.log10((np.array(counts) + 1) / (total + len(train_counts) + 1)).sum()
        )
        assert -math.inf < row["score"] < 0 and row["doc_key"] == "mine"

    rescored = records(
        score_texts(documents_df.repartition(5), col("learn"), FAST_SAMPLER)
    )
    assert {row["text"]: row["score"] for row in rescored} == pytest.approx(
        {row["text"]: row["score"] for row in scored}
    )


def test_text_probabilities_sum_to_one_and_depend_on_word_order(spark):
    train_rows = [(doc_id, "a b" if doc_id % 2 else "", True) for doc_id in range(4000)]
    # "?" represents all out-of-vocabulary words. Texts longer than five words have negligible probability.
    eval_rows = [
        (0, " ".join(words), False)
        for length in range(6)
        for words in product("ab?", repeat=length)
    ]
    scored_df = score_texts(
        make_df(spark, train_rows + eval_rows, FLAGGED_DOCUMENTS_SCHEMA), col("learn")
    ).where("NOT learn")
    probabilities = {row["text"]: 10 ** row["score"] for row in records(scored_df)}
    assert 0.99 < sum(probabilities.values()) <= 1
    assert (
        probabilities["a b"] == pytest.approx(0.5, abs=0.1)
        and probabilities["b a"] < 0.001
    )


def test_predictive_probability_matches_expected_distribution():
    customer_counts = np.array([5, 1, 0])
    table_counts = np.array([2, 1, 0])
    parent_probs = np.array([0.5, 0.3, 0.2])
    predicted = seating.predictive_probability(
        (customer_counts, table_counts), (6, 3), parent_probs, 2.0, 0.5
    )
    assert predicted == pytest.approx([5.75 / 8, 1.55 / 8, 0.7 / 8])


def test_held_out_likelihood_exceeds_base_model(spark, data_root):
    scored_df = queries.language_model_scores(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    score, base_score = scored_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
