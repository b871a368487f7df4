import numpy as np
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, records
from tests.support import make_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.frames import document_key
from tillbook.llm.quality import (
    QualityModel,
    _corpus_aggregator,
    fit_quality_model,
    non_negative_risk,
)


def make_synthetic_text(seed: int) -> str:
    """Generate clean text for 70% of seeds, and text with one of three kinds of corruption for the rest."""
    words = generate_words(seed, 40 + seed % 90)
    corrupted = {
        0: [word.upper() + "!!" for word in words],
        1: [word + "#$%" for word in words],
        2: words[:1] * 80,
    }
    return " ".join(corrupted.get(seed % 10, words))


def test_detects_low_quality_text_without_negative_labels(spark):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(600)]
    trusted_ids = [(doc_id,) for doc_id in range(200) if doc_id % 10 > 2]
    rows += [(None, rows[5][1]), (700, None), rows[3]]
    documents_df = make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS trusted"
    )
    model = fit_quality_model(
        documents_df,
        make_df(spark, [*trusted_ids, trusted_ids[0], (None,), (700,)], "doc_id long"),
        300,
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)

    clean_text = " ".join(generate_words(0, 100_000))
    edge_cases = {
        None: False,
        "": False,
        " \n": False,
        clean_text: True,
        clean_text[:100_000] + " %%%" * 100_000: False,
    }
    expected = {
        make_synthetic_text(seed): seed % 10 > 2 for seed in range(1000, 1100)
    } | edge_cases
    scored = records(
        model.score(
            make_df(
                spark, [(text, "old") for text in expected], "text string, score string"
            )
        )
    )
    assert {row["text"]: row["score"] >= 0.7 for row in scored} == expected
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_learns_rare_junk_regardless_of_trusted_sample_size(spark):
    # The junk document is synthetic and contains only numbers.
    junk_text = " ".join(str(number**3) for number in range(100, 180))
    candidates_df = make_df(
        spark, [(doc_id, junk_text) for doc_id in range(1000, 1100)], DOCUMENTS_SCHEMA
    )
    last_by_hash = collect_rows(candidates_df.orderBy(document_key().desc()).limit(5))
    documents_df = make_df(
        spark,
        [
            *((doc_id, make_synthetic_text(doc_id)) for doc_id in range(600)),
            *last_by_hash,
        ],
        DOCUMENTS_SCHEMA,
    )
    trusted_ids = [(doc_id,) for doc_id in range(200) if doc_id % 10 > 2]
    trusted_ids_df = make_df(spark, trusted_ids, "doc_id long")
    capped_model, uncapped_model = (
        fit_quality_model(documents_df, trusted_ids_df, limit)
        for limit in (len(trusted_ids), 10_000)
    )
    assert capped_model.score(candidates_df).first()["score"] < 0.7
    assert capped_model.weights == pytest.approx(uncapped_model.weights)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_corpus_aggregator_sums_all_rows_regardless_of_broadcast_threshold(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(
        {
            "spark.tillbook.broadcastBytes": broadcast_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rng = np.random.default_rng(0)
    features = rng.normal(scale=2, size=(500, 9))
    model = QualityModel(np.zeros(9), np.ones(9), rng.random(19), 1.0)
    corpus_df = make_df(
        spark, [(row,) for row in features.tolist()], "features array<double>"
    )
    scores = 1 / (1 + np.exp(-model.logits(features)))
    with _corpus_aggregator(model, corpus_df, str(tmp_path)) as aggregate:
        actual = aggregate(model.weights, lambda score: score)
    assert actual == pytest.approx(
        [500, scores.sum(), *(scores @ model._inputs(features))]
    )


def test_negative_class_risk_is_clamped_at_zero():
    gradient = non_negative_risk(prior=0.5)
    _, unclamped_gradient = gradient(np.full(4, 3.0), np.full(4, 1.0))
    _, clamped_gradient = gradient(np.full(4, 3.0), np.full(4, -1.0))
    assert (unclamped_gradient > 0).all() and (clamped_gradient == 0).all()


def test_all_documents_pass_when_trusted_set_is_empty(spark):
    documents_df = make_df(spark, [(1, "some text"), (2, "###")], DOCUMENTS_SCHEMA)
    model = fit_quality_model(documents_df, make_df(spark, [], "doc_id long"))
    assert collect_rows(model.score(documents_df).select("score")) == [(1.0,), (1.0,)]


def test_predicts_held_out_labels(spark, large_dir):
    labelled_df = queries.quality_scores(spark, large_dir).join(
        queries.read(spark, large_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(labelled_df.where("held_out").groupBy("quality").avg("predicted"))
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03
