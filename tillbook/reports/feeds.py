"""Data quality reports for the sales and status feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.functions import times
from tillbook.functions.text import trim
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.skew import hash_keys, find_hot_keys, join_lookup
from tillbook.operators.validation import feed_sales, feed_statuses
from tillbook.sources.storage import materialize

# The Kolmogorov-Smirnov critical value at a significance level of 0.01.
_CRITICAL_VALUE = 1.63
# Grouping keys for comparing amounts. Store comes first because its higher cardinality resolves more sort comparisons.
_GROUP_KEYS = ("store_id", "currency")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column's nulls, blanks, padding, length and most frequent value, in one scan per table."""

    def unpivot_strings(table_name: str, table: DataFrame) -> DataFrame:
        columns = [name for name, dtype in table.dtypes if dtype == "string"]
        # A zero-weight placeholder row keeps the columns of an empty table in the report.
        placeholder = table.sparkSession.range(1, numPartitions=1).toDF("weight")
        rows = table.select(*columns, lit(1).alias("weight")).unionByName(
            placeholder, allowMissingColumns=True
        )
        return rows.unpivot("weight", columns, "column_name", "value").withColumn(
            "table_name", lit(table_name)
        )

    value, frequency = col("value"), col("copies")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    conditions = {
        "null_rows": value.isNull(),
        "blank_rows": trim(value) == "",
        "padded_rows": (trim(value) != "") & (trim(value) != value),
    }
    return (
        reduce(
            DataFrame.unionByName,
            (unpivot_strings(name, table) for name, table in tables.items()),
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("copies"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("total_rows"),
            *(
                F.sum(when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_rows"),
        )
    )


def arrival_delay(status_feed: DataFrame) -> DataFrame:
    """Report the delay from event time to arrival per arrival date and status, with exact percentiles."""
    keys = ["received_date", "status_name"]
    records = feed_statuses(status_feed).select(
        "record_id",
        col("received_at").cast("date").alias("received_date"),
        "status_name",
        (
            times.micros_between(col("status_date"), col("received_at")) / times.SECOND
        ).alias("delay"),
    )
    delays = materialize(records.distinct().drop("record_id"))
    seconds = col("delay")
    bands = {
        "negative": seconds < 0,
        "over_hour": seconds > 3600,
        "over_day": seconds > 86_400,
    }
    counts = delays.groupBy(*keys).agg(
        count("*").alias("records"),
        *(count_if(condition).alias(name) for name, condition in bands.items()),
    )
    percentiles = exact_percentiles(
        delays, keys, "delay", {"p50_seconds": 50, "p95_seconds": 95}, interpolate=False
    )
    return counts.join(percentiles.drop("size"), keys)


def find_hot_transactions(
    status_feed: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find transaction IDs that account for at least 1 / `share_denominator` of the feed's rows.

    Hot keys are partially aggregated before the shuffle.
    """
    ids = status_feed.select(trim(col("transaction_id")).alias("transaction_id")).where(
        "transaction_id != ''"
    )
    counts = ids.groupBy("transaction_id").agg(count("*").alias("approx_rows"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.where(col("approx_rows") * share_denominator >= col("total_rows"))


def amount_drift(silver: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Detect distribution drift between new and existing sale amounts with the two-sample Kolmogorov-Smirnov (KS) test.

    Returns one row per currency and store, plus an all-stores rollup per currency with a null store. Rollups and very
    large stores are always pre-aggregated by amount before sorting; other stores only if the existing amounts have
    enough duplicates to make it worthwhile. Both strategies give the same result.
    """
    new_sales = feed_sales(
        sales_feed, "store_id", "amount", "currency"
    ).withColumnRenamed("transaction_id", "id")
    new_sales = new_sales.join(silver, "id", "left_anti").select(
        "currency", "store_id", "amount", lit(True).alias("is_new")
    )
    sales = new_sales.union(
        silver.select(
            "financials.currency", "store", "financials.raw_amount", lit(False)
        )
    )
    if _counting_pays(sales.where(~col("is_new"))):
        distances = _ks_distances_from_counts(_with_all_stores_rollup(sales))
    else:
        sales = materialize(sales)
        is_large = col("store_id").isNull() | hash_keys(_GROUP_KEYS).isin(
            list(find_hot_keys(sales, _GROUP_KEYS))
        )
        large_groups = _with_all_stores_rollup(sales).where(is_large)
        small_groups = sales.where(~is_large)
        distances = _ks_distances_from_counts(large_groups).unionByName(
            _ks_distances_from_rows(small_groups)
        )
    threshold = _CRITICAL_VALUE * sqrt(
        try_divide(lit(1), "old_sales") + try_divide(lit(1), "new_sales")
    )
    drifted = coalesce(col("distance") > threshold, lit(False)).alias("drifted")
    return distances.select(
        "currency",
        "store_id",
        "old_sales",
        "new_sales",
        "distance",
        threshold.alias("threshold"),
        drifted,
    )


def _counting_pays(rows: DataFrame) -> bool:
    """Estimate whether pre-aggregating duplicates at least halves the row count. `rows` should be cheap to scan.

    Pre-aggregated rows are shuffled twice, to aggregate and to sort, whereas raw rows are shuffled only once.
    """
    distinct_count = approx_count_distinct(xxhash64(*rows.columns))
    return rows.agg(2 * distinct_count <= count("*")).first()[0]


def _with_all_stores_rollup(sales: DataFrame) -> DataFrame:
    return sales.withColumn("store_id", explode(array("store_id", lit(None))))


def _ks_distances_from_counts(sales: DataFrame) -> DataFrame:
    """Compute KS distances from per-amount counts, for groups of any size.

    Groups with many distinct amounts are sorted in slices, so no single task has to hold such a group in full.
    """
    amounts = sales.groupBy(*_GROUP_KEYS, "amount")
    amounts = amounts.agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    ordered = OrderedGroups.of(amounts, _GROUP_KEYS, ["amount"])
    totals = (
        ordered.rows()
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("old").alias("old_sales"), F.sum("new").alias("new_sales"))
    )
    cumulative = (
        ordered.running_sum("old_so_far", col("old"))
        .running_sum("new_so_far", col("new"))
        .rows()
    )

    # Wrap the keys in a struct to make the join null-safe for store and currency.
    join_key = struct(*_GROUP_KEYS).alias("scope")
    totals = materialize(totals.select(join_key, "old_sales", "new_sales"))
    cumulative = join_lookup(
        cumulative.select(join_key, "old_so_far", "new_so_far"), totals, ["scope"]
    )
    return (
        cumulative.groupBy(*totals.columns)
        .agg(_ks_distance())
        .select("scope.*", "old_sales", "new_sales", "distance")
    )


def _ks_distances_from_rows(sales: DataFrame) -> DataFrame:
    """Compute KS distances from raw rows, for groups small enough to sort in one task.

    The running counts, totals and distances share a single shuffle. Equal amounts need no pre-aggregation, since the
    running sum's window frame includes all rows that tie with the current row.
    """
    ordered = OrderedGroups(
        _GROUP_KEYS,
        ["amount"],
        whole=sales.withColumn("new", col("is_new").cast("int")),
        sliced=None,
    )
    cumulative = (
        ordered.running_sum("so_far", lit(1))
        .running_sum("new_so_far", col("new"))
        .rows()
    )
    group_window = Window.partitionBy(*_GROUP_KEYS).orderBy("amount")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        cumulative.withColumns(
            {
                "sales": count("*").over(group_window),
                "new_sales": F.sum("new").over(group_window),
            }
        )
        .withColumn("old_sales", col("sales") - col("new_sales"))
        .withColumn("old_so_far", col("so_far") - col("new_so_far"))
        .groupBy(*_GROUP_KEYS, "old_sales", "new_sales")
        .agg(_ks_distance())
    )


def _ks_distance() -> Column:
    cdf_diff = F.abs(
        try_divide("old_so_far", "old_sales") - try_divide("new_so_far", "new_sales")
    )
    return F.max(cdf_diff).alias("distance")
