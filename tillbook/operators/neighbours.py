"""Exact nearest-neighbour search over stores, by cosine similarity of product mix.

Stores in a chain share their best sellers, so a self-join on product would emit nearly every store pair many times.
Instead, the profiles are multiplied in tiles, and each tile emits only the top-k peers per store.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillbook.operators.ranking import top_per_group
from tillbook.operators.tiles import VectorStats, find_top_k_candidates, pack_blocks


def find_nearest_peers(profiles: DataFrame, k: int) -> DataFrame:
    """Return each store's `k` nearest peers as `(store_id, rank, peer_store_id, similarity)`, breaking ties by id.

    `profiles` is a materialized table of positive `sales` per `store_id` and `sku`. A store has fewer than `k`
    peers only if fewer than `k` other stores share a product with it.
    """

    def cosine_similarity(
        dot_products: np.ndarray, store_stats: VectorStats, peer_stats: VectorStats
    ) -> np.ndarray:
        return np.minimum(
            dot_products / np.outer(store_stats.norms, peer_stats.norms), 1.0
        )

    blocks = pack_blocks(profiles, "store_id", "sku", "sales")
    # Request one extra candidate because each store also matches itself.
    candidates = find_top_k_candidates(blocks, blocks, cosine_similarity, k + 1).toDF(
        "store_id", "peer_store_id", "similarity"
    )
    peers = candidates.where("store_id != peer_store_id")
    ranked = top_per_group(
        peers, ["store_id"], [desc("similarity"), "peer_store_id"], k
    )
    return ranked.select("store_id", "rank", "peer_store_id", "similarity")
