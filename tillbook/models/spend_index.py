"""Index of spend per sale at each store, controlling for product mix."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, exp, lit, log

from tillbook.operators.graphs import fit_levels
from tillbook.operators.rates import with_usd
from tillbook.operators.skew import join_lookup
from tillbook.operators.validation import feed_sales
from tillbook.sources.storage import materialize, scratch_folder, write_table


def spend_index(
    sales_feed: DataFrame, rates: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Fit log(USD) = store effect + product effect by least squares, and return exp(store effect) as the index.

    Stores and products form a bipartite graph, with an edge between a store and each product it has sold.
    Within each connected component, store effects are centred to a sales-weighted mean of 0.
    """
    sales = feed_sales(sales_feed, "store_id", "sku", "amount", "currency").where(
        col("store_id") != ""
    )
    store = concat(lit("store "), "store_id")
    product = concat(lit("product "), "sku")
    edges = with_usd(sales, rates, "amount").groupBy(
        "store_id", store.alias("node"), product.alias("other")
    )
    with scratch_folder(sales.sparkSession) as scratch_dir:
        checkpoint_ids = count()

        def checkpoint(df: DataFrame) -> DataFrame:
            return write_table(df, f"{scratch_dir}/{next(checkpoint_ids)}")

        edges = checkpoint(
            edges.agg(F.sum(lit(1.0)).alias("weight"), avg(log("usd")).alias("gap"))
        )
        stores = edges.groupBy("store_id", "node").agg(
            F.sum("weight").cast("bigint").alias("sales")
        )
        stores = materialize(
            stores.join(fit_levels(edges, tolerance, checkpoint), "node")
        )
    means = stores.groupBy("root").agg(
        (F.sum(col("sales") * col("level")) / F.sum("sales")).alias("mean")
    )
    index = exp(col("level") - col("mean")).alias("spend_index")
    return join_lookup(stores, means, ["root"]).select("store_id", "sales", index)
