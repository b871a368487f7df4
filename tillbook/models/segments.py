"""Store segmentation by ticket size, refund rate, completion rate and trading hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hour,
    lit,
    log,
    stddev_pop,
    struct,
    weekday,
)

from tillbook.operators.kmeans import with_cluster
from tillbook.operators.silver import priced_sales
from tillbook.sources.storage import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def segment_stores(
    silver: DataFrame, rates: DataFrame, num_segments: int = 4, min_sales: int = 20
) -> DataFrame:
    """Return five features and a segment per known store with enough sales, using k-means on standardised features."""
    features = {
        "mean_log_usd": log("usd"),
        "refund_share": col("is_refunded"),
        "completed_share": col("completed_at").isNotNull(),
        "weekend_share": weekday("sale_date") >= 5,
        "evening_share": hour("created_at") >= 18,
    }
    stores = materialize(
        priced_sales(silver.where(col("store") != ""), rates)
        .groupBy("store")
        .agg(
            count("*").alias("sales"),
            *(avg(expr.cast("double")).alias(name) for name, expr in features.items())
        )
        .where(col("sales") >= min_sales)
    )
    moments = stores.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev and stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    ]
    clustered = with_cluster(
        stores.withColumn("point", array(*standardised)), "store", num_segments
    )
    return clustered.select("store", *features, col("cluster").alias("segment"))
