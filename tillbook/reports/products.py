"""Product reports. These read the sales feed because silver does not retain the SKU."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

from tillbook.functions import money, times
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.ranking import top_per_group
from tillbook.operators.rates import aggregate_usd_totals, with_usd
from tillbook.operators.validation import (
    feed_sales,
    feed_statuses,
    get_valid_sales_records,
)
from tillbook.sources.storage import materialize

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def _aggregate_revenue(
    sales_feed: DataFrame, rates: DataFrame, *keys: str
) -> DataFrame:
    sales = with_usd(
        feed_sales(sales_feed, *keys, "amount", "currency"), rates, "amount"
    )
    totals = aggregate_usd_totals(
        sales, keys, {"sales": lit(1)}, {"total_usd": col("amount")}
    )
    return totals.withColumn("total_usd", money.round_to_cents(col("total_usd")))


def top_products(sales_feed: DataFrame, rates: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's `top_n` products by USD revenue, breaking ties by ascending SKU."""
    revenue = _aggregate_revenue(sales_feed, rates, "store_id", "sku")
    ranked = top_per_group(revenue, ["store_id"], [desc("total_usd"), "sku"], top_n)
    return ranked.select("store_id", "rank", "sku", "sales", "total_usd")


def abc_classes(
    sales_feed: DataFrame, rates: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    A product is in class A if higher-ranked products account for less than `a_percent` of total revenue.
    """
    # Whole cents sum exactly in a double, so a product exactly on a class boundary is classified correctly.
    cents = rint(col("total_usd") * 100)
    revenue = materialize(
        _aggregate_revenue(sales_feed, rates, "sku").withColumn(
            "descending", -col("total_usd")
        )
    )
    ranked = (
        OrderedGroups.of(revenue, [], ["descending", "sku"])
        .row_number("rank")
        .running_sum("so_far", cents)
    )
    total_cents = col("overall")
    prior_cents = col("so_far") - cents
    abc_class = (
        when(prior_cents * 100 < total_cents * a_percent, "A")
        .when(prior_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return (
        ranked.rows()
        .withColumn("overall", revenue.agg(F.sum(cents)).scalar())
        .select(
            "sku",
            "rank",
            "total_usd",
            try_divide("so_far", total_cents).alias("cumulative_share"),
            abc_class.alias("abc_class"),
        )
    )


def refund_rates(sales_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Return each product's completed and refunded sales counts, refund rate and number of known stores."""
    outcomes = (
        feed_statuses(status_feed)
        .where(col("status_name").isin("COMPLETED", "REFUNDED"))
        .groupBy("transaction_id")
        .agg(
            bool_or(col("status_name") == "COMPLETED").alias("is_completed"),
            bool_or(col("status_name") == "REFUNDED").alias("is_refunded"),
        )
    )
    return (
        feed_sales(sales_feed, "sku", "store_id")
        .join(outcomes, "transaction_id", "left")
        .groupBy("sku")
        .agg(
            count("*").alias("sales"),
            count_distinct(nullif("store_id", lit(""))).alias("stores"),
            count_if("is_completed").alias("completed"),
            count_if("is_refunded").alias("refunded"),
        )
        .withColumn("refund_rate", money.percentage(col("refunded"), col("sales")))
    )


def weekly_sketches(sales_feed: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the SKUs sold per store and arrival week."""
    return (
        get_valid_sales_records(sales_feed)
        .groupBy(
            "store_id",
            times.week_start(col("received_at").cast("date")).alias("week_start"),
        )
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("sku", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per store and week, plus an all-weeks rollup per store with a null `week_start`."""
    store_rollup = sketches.groupBy("store_id").agg(
        F.sum("records").alias("records"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(store_rollup, allowMissingColumns=True).select(
        "store_id",
        "week_start",
        "records",
        hll_sketch_estimate("sketch").alias("approx_skus"),
    )
