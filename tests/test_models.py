"""Tests that validate the models against dense linear algebra references or holdout-period actuals."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, flatten, when

from tests.support import (
    run_reference_query,
    make_df,
    collect_rows,
    collect_sorted,
    collect_with_shuffle_count,
)
from tillbook.models import assortment, predictions, queries, unusual
from tillbook.models.spend_index import spend_index
from tillbook.operators.neighbours import find_nearest_peers
from tillbook.operators.silver import priced_sales
from tillbook.schemas import SALES_FEED_SCHEMA, STATUSES
from tillbook.sources.storage import materialize
from tillbook.sources.tables import read_table, read_tables


def result(query, spark, data_dir) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def filter_known_stores(sales: pd.DataFrame) -> pd.DataFrame:
    return sales[sales["store_id"] != ""]


def make_sales_feed(spark, sales: list[tuple[str, str]]):
    records = [
        (record_id, datetime(2026, 1, 5), f"T{record_id}", *sale, "1", "PEN")
        for record_id, sale in enumerate(sales)
    ]
    return make_df(spark, records, SALES_FEED_SCHEMA)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def check_peer_accuracy(peers: pd.DataFrame, sales: pd.DataFrame) -> float:
    """Check peer counts and cosine similarities, and return the fraction within 0.05 of the optimum for their rank."""
    counts = pd.crosstab(sales["store_id"], sales["sku"])
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    within_tolerance = []
    for store, similarities in (unit_vectors @ unit_vectors.T).items():
        candidates = similarities.drop(store)
        actual = peers[peers["store_id"] == store].sort_values("rank")
        top_similarities = candidates[candidates > 0].nlargest(3).to_numpy()
        assert (
            list(actual["rank"]) == list(range(1, len(top_similarities) + 1))
            and actual["peer_store_id"].is_unique
        )
        assert list(actual["similarity"]) == pytest.approx(
            list(candidates[actual["peer_store_id"]])
        )
        within_tolerance += list(actual["similarity"] >= top_similarities - 0.05)
    return np.mean(within_tolerance)


def test_similar_stores_are_nearest_neighbours(spark, either_dir):
    sales = filter_known_stores(run_reference_query("feed_sales", either_dir))
    assert (
        check_peer_accuracy(result(queries.similar_stores, spark, either_dir), sales)
        >= 0.95
    )


def test_nearest_peers_are_exact_for_thousands_of_stores(spark):
    rng = np.random.default_rng(0)
    stores = np.arange(4200).repeat(12)
    products = np.where(
        rng.random(len(stores)) < 0.02,
        -1,
        stores % 100 * 20 + rng.integers(20, size=len(stores)),
    )
    sales = pd.DataFrame(
        {"store_id": [*stores, -1, -2, -3], "sku": [*products, -2, -2, -3]}
    ).astype(str)
    profiles = materialize(
        spark.createDataFrame(sales.value_counts().reset_index(name="sales"))
    )
    peers = find_nearest_peers(profiles, 3).toArrow().to_pandas()

    counts = sales.value_counts().unstack(fill_value=0)
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    store_idx, peer_idx = (
        counts.index.get_indexer(peers[column])
        for column in ("store_id", "peer_store_id")
    )
    top_similarities = -np.sort(-similarities, axis=1)[:, :3]
    assert (
        len(peers) == np.count_nonzero(top_similarities > 1e-9)
        and not peers.duplicated(["store_id", "peer_store_id"]).any()
    )
    assert np.allclose(peers["similarity"], similarities[store_idx, peer_idx])
    assert np.allclose(
        peers["similarity"], top_similarities[store_idx, peers["rank"] - 1]
    )


def test_peer_search_avoids_pairwise_shuffle_when_stores_share_products(spark):
    rng = np.random.default_rng(0)
    sales = [
        (f"S{store}", f"P{product}")
        for store in range(400)
        for product in rng.integers(30, size=15)
    ]
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: assortment.find_peer_stores(make_sales_feed(spark, sales))
    )
    peers = pd.DataFrame(
        actual, columns=["store_id", "rank", "peer_store_id", "similarity"]
    )
    assert (
        check_peer_accuracy(peers, pd.DataFrame(sales, columns=["store_id", "sku"]))
        == 1
    )
    assert 0 < shuffle_records < 10 * len(sales)


def test_recommendations_match_dense_reference_scores(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    train = filter_known_stores(run_reference_query("feed_sales", data_dir)).query(
        "received_at < @queries.ASSORTMENT_KNOWN_UNTIL"
    )
    counts = pd.crosstab(train["store_id"], train["sku"])
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    feed = read_table(spark, data_dir, "sales_feed")
    recommendations = (
        assortment.recommend(feed, queries.ASSORTMENT_KNOWN_UNTIL, peers=5)
        .toArrow()
        .to_pandas()
    )
    for store, similarities in (unit_vectors @ unit_vectors.T).items():
        peer_similarities = similarities.drop(store).round(12).nlargest(5)
        scores = peer_similarities**2 @ counts.loc[
            peer_similarities.index
        ] + 80 * counts.sum() / len(train)
        actual = recommendations[recommendations["store_id"] == store].sort_values(
            "rank"
        )["sku"]
        assert list(scores[actual]) == pytest.approx(
            list(scores[counts.loc[store] == 0].nlargest(10)), rel=1e-4
        )


def test_recommendation_scores_are_aggregated_before_shuffle(spark):
    # All stores are equally similar, so each is recommended the first SKUs that another store sold twice.
    stores = [f"S{store:02}" for store in range(60)]
    sales = [
        (store, f"{store}-{product}")
        for store in stores
        for product in (0, *range(100))
    ]
    feed = make_sales_feed(spark, sales + [(store, "shared") for store in stores])
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: assortment.recommend(feed, queries.ASSORTMENT_KNOWN_UNTIL)
    )
    expected = {
        store: [f"{peer}-0" for peer in stores if peer != store][:10]
        for store in stores
    }
    assert sorted(actual) == [
        (store, *ranked_sku)
        for store in stores
        for ranked_sku in enumerate(expected[store], 1)
    ]
    assert 0 < shuffle_records < 10 * len(sales)


def test_recommendations_fall_back_to_best_sellers_without_peers(spark):
    feed = make_sales_feed(spark, [("A", "x"), ("B", "y"), ("B", "z"), ("B", "z")])
    actual = assortment.recommend(feed, queries.ASSORTMENT_KNOWN_UNTIL)
    assert collect_sorted(actual) == [("A", 1, "z"), ("A", 2, "y"), ("B", 1, "x")]
    assert assortment.recommend(feed, datetime(2026, 1, 1)).isEmpty()


def test_recommendations_exclude_sold_skus_and_beat_best_seller_baseline(
    spark, either_dir, large_dir
):
    sales = filter_known_stores(run_reference_query("feed_sales", either_dir))
    is_train = sales["received_at"] < queries.ASSORTMENT_KNOWN_UNTIL
    train = sales[is_train]
    holdout_pairs = set(zip(sales["store_id"][~is_train], sales["sku"][~is_train]))
    best_sellers = (
        train["sku"]
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recommendations = result(queries.store_sku_recommendations, spark, either_dir)

    hits = baseline_hits = 0
    for store, sold_skus in train.groupby("store_id")["sku"].agg(set).items():
        candidates, actual = [
            sku for sku in best_sellers if sku not in sold_skus
        ], recommendations.query("store_id == @store")
        assert sorted(actual["rank"]) == list(range(1, len(candidates[:10]) + 1))
        assert actual["sku"].is_unique and set(actual["sku"]) <= set(candidates)
        hits += sum((store, sku) in holdout_pairs for sku in actual["sku"])
        baseline_hits += sum((store, sku) in holdout_pairs for sku in candidates[:10])
    if either_dir == large_dir:
        assert hits >= 1.1 * baseline_hits > 0


def test_outcome_probabilities_match_markov_chain_solution(spark, awkward_dir):
    expected = {}
    for store, transitions in run_reference_query("stored_steps", awkward_dir).groupby(
        "store"
    ):
        outgoing_counts = transitions["from_status"].value_counts()
        transition_matrix = pd.crosstab(
            transitions["from_status"], transitions["to_status"]
        ).div(outgoing_counts, axis=0)
        transition_matrix = transition_matrix.reindex(
            index=STATUSES, columns=STATUSES
        ).fillna(0)
        hitting_probs = [
            dict(
                zip(
                    STATUSES,
                    np.linalg.solve(
                        np.eye(4) - transition_matrix.assign(**{target: 0}),
                        transition_matrix[target],
                    ),
                )
            )
            | {target: 1}
            for target in ("COMPLETED", "REFUNDED")
        ]
        for status, count in outgoing_counts.items():
            expected[store, status] = pytest.approx(
                [count, *(probs[status] for probs in hitting_probs)], rel=1e-10
            )
    actual = queries.status_outcome_probabilities(spark, awkward_dir).collect()
    assert {(store, status): metrics for store, status, *metrics in actual} == expected


def test_spend_index_matches_least_squares_fit(spark, awkward_dir, as_if_large):
    sales = filter_known_stores(run_reference_query("priced_feed_sales", awkward_dir))
    store_dummies = pd.get_dummies(sales["store_id"], dtype=float)
    sku_dummies = pd.get_dummies(sales["sku"], dtype=float)
    effects = np.linalg.lstsq(
        np.hstack([store_dummies, sku_dummies]), np.log(sales["usd"])
    )[0][: store_dummies.shape[1]]
    counts = (store_dummies.T @ sku_dummies).to_numpy()
    reachable = np.linalg.matrix_power(counts @ counts.T, len(counts)) > 0
    assert not reachable.all()
    expected = np.exp(
        effects
        - [
            np.average(effects, weights=store_dummies.sum() * component)
            for component in reachable
        ]
    )
    actual = result(queries.store_spend_index, spark, awkward_dir).set_index("store_id")
    assert actual["sales"].to_dict() == store_dummies.sum().to_dict()
    assert actual["spend_index"].to_dict() == pytest.approx(
        dict(zip(store_dummies.columns, expected)), rel=1e-8
    )


def test_spend_index_matches_least_squares_fit_for_long_store_chain(spark, awkward_dir):
    # Each store shares one product with the next. A chain is fitted exactly, so neighbours differ by their price ratio.
    prices = np.random.default_rng(0).integers(90, 110, (1200, 2))
    sales = [
        (f"S{store:04}", f"P{store + offset}", str(prices[store, offset]))
        for store in range(1200)
        for offset in (0, 1)
    ]
    feed = make_df(
        spark,
        [
            (record_id, None, f"T{record_id}", *sale, "PEN")
            for record_id, sale in enumerate(sales)
        ],
        SALES_FEED_SCHEMA,
    )
    actual = spend_index(
        feed, read_table(spark, awkward_dir, "ref_exchange_rates")
    ).orderBy("store_id")
    effects = np.cumsum([0, *np.log(prices[1:, 0] / prices[:-1, 1])])
    assert [index for *_, index in collect_rows(actual)] == pytest.approx(
        np.exp(effects - effects.mean()), rel=1e-8
    )


def test_refund_risk_meets_holdout_auc_threshold(spark, large_dir):
    scored = result(queries.refund_risk_model, spark, large_dir)
    assert area_under_curve(scored["refunded"], scored["risk"]) >= 0.71


def test_conversion_time_model_halves_median_baseline_error(spark, large_dir):
    train = run_reference_query("priced_sales", large_dir).query(
        "sale_date < @queries.FIRST_SCORED_DAY"
    )
    hours = (train["completed_at"] - train["created_at"]).dt.total_seconds() / 3600
    scored = result(queries.conversion_time_model, spark, large_dir).dropna()
    error, baseline_error = (
        np.log(prediction / scored["actual_hours"]).abs().mean()
        for prediction in (scored["predicted_hours"], hours[hours > 0].median())
    )
    assert error <= 0.5 * baseline_error


@pytest.mark.parametrize(
    "model", [predictions.refund_risk, predictions.conversion_time]
)
def test_every_new_sale_is_scored_without_target_leakage(spark, awkward_dir, model):
    sales = run_reference_query("priced_sales", awkward_dir)
    new_ids = sorted(sales["id"][sales["sale_date"] >= queries.FIRST_SCORED_DAY])
    silver, rates = read_tables(
        spark, awkward_dir, "silver_sales", "ref_exchange_rates"
    )
    silver = silver.withColumn(
        "store", when(col("id") == new_ids[0], "unseen").otherwise(col("store"))
    )
    masked_history = F.filter(
        "status_history",
        lambda entry: ~col("id").isin(new_ids) | (entry["status"] == "CREATED"),
    )

    unmasked_scores, masked_scores = (
        collect_sorted(
            [
                (row[0], row[2])
                for row in model(df, rates, queries.FIRST_SCORED_DAY).collect()
            ]
        )
        for df in (
            silver,
            silver.withColumn("status_history", masked_history).repartition(5),
        )
    )
    assert unmasked_scores == masked_scores
    assert (
        sorted(
            sale_id for sale_id, prediction in masked_scores if 0 < prediction < np.inf
        )
        == new_ids
    )


def test_model_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path):
    sales = priced_sales(
        *read_tables(spark, awkward_dir, "silver_sales", "ref_exchange_rates")
    )
    model = predictions.fit_conversion_times(sales)
    model.save(str(tmp_path))
    assert collect_sorted(
        predictions.SaleModel.load(spark, str(tmp_path)).predict(sales)
    ) == collect_sorted(model.predict(sales))


def test_refund_model_predicts_even_odds_without_training_data(spark, awkward_dir):
    sales = priced_sales(
        *read_tables(spark, awkward_dir, "silver_sales", "ref_exchange_rates")
    )
    assert set(
        collect_sorted(
            predictions.fit_refunds(sales.limit(0)).predict(sales).select("prediction")
        )
    ) == {(0.5,)}


def test_forecast_covers_every_store_day_and_beats_seasonal_naive_baseline(
    spark, either_dir, large_dir
):
    daily = run_reference_query("daily_sales", either_dir)
    counts = daily.set_index(["store", "sale_date"])["sales"].to_dict()
    origin = daily["sale_date"].max() - timedelta(14)
    stores = set(daily["store"][daily["sale_date"] <= origin])
    forecast_rows = queries.store_sales_forecast(spark, either_dir).collect()
    assert sorted(row[:2] for row in forecast_rows) == sorted(
        (store, origin + timedelta(horizon))
        for store in stores
        for horizon in range(1, 15)
    )

    error = baseline_error = 0
    for store, day, actual, forecast in forecast_rows:
        assert actual == counts.get((store, day), 0) and 0 <= forecast < np.inf
        error += (forecast - actual) ** 2
        baseline_error += (
            counts.get((store, origin - timedelta((origin - day).days % 7)), 0) - actual
        ) ** 2
    if either_dir == large_dir:
        assert error <= 0.85 * baseline_error


def test_segment_inertia_is_close_to_best_reference_kmeans_run(spark, either_dir):
    sales = run_reference_query("priced_sales", either_dir).query("store != ''")
    grouped_features = pd.DataFrame(
        {
            "mean_log_usd": np.log(sales["usd"]),
            "refund_share": sales["refunded_at"].notna(),
            "completed_share": sales["completed_at"].notna(),
            "weekend_share": sales["created_at"].dt.weekday >= 5,
            "evening_share": sales["created_at"].dt.hour >= 18,
        }
    ).groupby(sales["store"])
    features = grouped_features.mean()[grouped_features.size() >= 20]
    actual = (
        result(queries.store_segments, spark, either_dir)
        .set_index("store")
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual.drop(columns="segment"), features)

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    rng = np.random.default_rng(0)

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_reference_kmeans() -> float:
        labels = rng.integers(4, size=len(points))
        for _ in range(20):
            labels = (
                ((points[:, None] - compute_centroids(labels)) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
        return compute_inertia(labels)

    assert set(actual["segment"]) == {0, 1, 2, 3}
    assert compute_inertia(actual["segment"].to_numpy()) <= 1.1 * min(
        run_reference_kmeans() for _ in range(200)
    )


def test_injected_anomalies_score_in_top_percentile(spark, large_dir):
    silver, rates = read_tables(spark, large_dir, "silver_sales", "ref_exchange_rates")
    normal_ids = run_reference_query("flat_sales", large_dir).query(
        "entries == 3 and completed_at > created_at"
    )["id"]
    high_amount_id, long_history_id = sorted(normal_ids)[:2]
    amount_factor = when(col("id") == high_amount_id, 1000).otherwise(1)
    history_repeats = when(col("id") == long_history_id, 2000).otherwise(1)
    injected_df = silver.withColumns(
        {
            "financials": col("financials").withField(
                "raw_amount", col("financials.raw_amount") * amount_factor
            ),
            "status_history": flatten(array_repeat("status_history", history_repeats)),
        }
    )
    scores = (
        unusual.score_sales(injected_df, rates).toArrow().to_pandas().set_index("id")
    )
    assert (
        scores["score"].rank(pct=True)[[high_amount_id, long_history_id]] > 0.99
    ).all()
    assert list(scores["main_reason"][[high_amount_id, long_history_id]]) == [
        "amount",
        "history",
    ]


def test_every_sale_has_finite_anomaly_score(spark, awkward_dir, as_if_large):
    scores = result(queries.unusual_sale_scores, spark, awkward_dir)
    assert sorted(scores["id"]) == sorted(
        run_reference_query("flat_sales", awkward_dir)["id"]
    )
    assert np.isfinite(scores["score"]).all() and (scores["score"] >= 0).all()
