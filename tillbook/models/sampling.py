"""Stratified sampling of sales for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, least, lit, xxhash64

from tillbook.operators.ranking import top_per_group


def stratified_sample(
    silver: DataFrame, samples_per_store: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `samples_per_store` sales from each store. `weight` is the number of sales each row represents.

    Selects the sales with the lowest id hashes, so the sample is uniform within each store and reproducible.
    """
    sales = silver.select("id", "store", "financials.currency", "financials.raw_amount")
    sample = top_per_group(
        sales, ["store"], [xxhash64("id", lit(seed)), "id"], samples_per_store
    )
    weights = sales.groupBy("store").agg(
        (count("*") / least(count("*"), lit(samples_per_store))).alias("weight")
    )
    return sample.join(weights, "store").select(*sales.columns, "weight")
