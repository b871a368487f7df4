"""Store similarity by product mix, and product recommendations by collaborative filtering."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tillbook.functions import times
from tillbook.operators.neighbours import find_nearest_peers
from tillbook.operators.ranking import top_per_group
from tillbook.operators.tiles import VectorStats, find_top_k_candidates, pack_blocks
from tillbook.operators.validation import feed_sales
from tillbook.sources.storage import materialize

# Weight of the chain-wide product mix prior, in sales of an identical store. It dominates when peer data is sparse.
_CHAIN_PRIOR_SALES = 80
# Weights are scaled to integers so that sums are order-independent and ties break deterministically.
_VOTE_SCALE = 1_000_000
# Weight of a store's own sales. It outweighs any peer score, which excludes products the store already sells.
_EXCLUSION_SCORE = -1e100


def _build_store_profiles(sales: DataFrame) -> DataFrame:
    sales_with_store = sales.where(col("store_id") != "")
    return materialize(
        sales_with_store.groupBy("store_id", "sku").agg(count("*").alias("sales"))
    )


def find_peer_stores(sales_feed: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each known store's `top_k` nearest peers by cosine similarity of per-product sales counts."""
    return find_nearest_peers(
        _build_store_profiles(feed_sales(sales_feed, "store_id", "sku")), top_k
    )


def recommend(
    sales_feed: DataFrame, known_until: datetime, top_k: int = 10, peers: int = 100
) -> DataFrame:
    """Recommend products that a store had not sold before `known_until`, ranked by its peers' sales.

    A product's score is the sum of its peer sales weighted by squared similarity, plus a prior proportional to its
    share of chain-wide sales. The sum is a matrix product of peer weights and product sales, so it is computed in
    tiles, each of which emits only its top candidates per store.
    """
    sales = feed_sales(sales_feed, "store_id", "sku", "received_at")
    profiles = _build_store_profiles(
        sales.where(col("received_at") < times.timestamp_literal(known_until))
    )
    total_sales = profiles.agg(F.sum("sales")).first()[0]

    def add_chain_prior(
        scores: np.ndarray, _: VectorStats, product_stats: VectorStats
    ) -> np.ndarray:
        return (
            scores
            + _VOTE_SCALE * _CHAIN_PRIOR_SALES * product_stats.totals / total_sales
        )

    weight = (_VOTE_SCALE * col("similarity") * col("similarity")).cast("bigint")
    peer_weights = find_nearest_peers(profiles, peers).select(
        "store_id", "peer_store_id", weight.alias("weight")
    )
    exclusion_weights = (
        profiles.select("store_id")
        .distinct()
        .select("store_id", "store_id", lit(_EXCLUSION_SCORE))
    )
    store_blocks = pack_blocks(
        materialize(peer_weights.union(exclusion_weights)),
        "store_id",
        "peer_store_id",
        "weight",
    )
    product_blocks = pack_blocks(profiles, "sku", "store_id", "sales")
    scored = find_top_k_candidates(
        store_blocks, product_blocks, add_chain_prior, top_k
    ).toDF("store_id", "sku", "score")
    return top_per_group(scored, ["store_id"], [desc("score"), "sku"], top_k).select(
        "store_id", "rank", "sku"
    )
