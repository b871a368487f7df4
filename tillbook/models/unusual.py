"""Anomaly scores for sales, used to prioritise the fraud review queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    ceil,
    coalesce,
    count,
    count_if,
    greatest,
    lit,
    log,
    log2,
    size,
    struct,
    try_divide,
    var_pop,
)

from tillbook.functions import history
from tillbook.operators.rates import to_usd, usable_rates
from tillbook.operators.silver import flat_sales
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import materialize

_HOURS = 24
# Smooth each store's variance with this many pseudo-observations of unit variance in log space.
_PRIOR_SALES = 5


def score_sales(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each sale with three anomaly scores, their sum as `score`, and the name of the largest as `main_reason`.

    Each score is the log-likelihood ratio of the most typical sale to this one, so the scores are
    additive and 0 is the least anomalous:

    - `amount_score`: the amount, under a log-normal fit to the store's other sales in that currency;
    - `hour_score`: the creation hour, relative to the peak hour of those sales;
    - `history_score`: the status history pattern, relative to the most frequent pattern across all stores.
    """
    sales = materialize(
        flat_sales(silver).select(
            "id",
            "store",
            "currency",
            "raw_amount",
            F.hour("created_at").alias("hour"),
            _history_pattern().alias("shape"),
        )
    )
    log_amount = log("raw_amount")
    row_count = count("*")
    store_stats = materialize(
        sales.groupBy("store", "currency").agg(
            avg(log_amount).alias("typical"),
            (row_count * var_pop(log_amount)).alias("squares"),
            (row_count - 1).alias("others"),
            *(
                (count_if(F.col("hour") == hour) + 1).alias(f"at_{hour}")
                for hour in range(_HOURS)
            ),
        )
    )
    # A pattern is a few flags and a log2 length bucket, so cardinality is low enough to broadcast.
    pattern_counts = sales.groupBy("shape").agg(row_count.alias("alike"))
    hourly_counts = array(*(f"at_{hour}" for hour in range(_HOURS)))
    # Use the leave-one-out variance; otherwise an outlier would inflate a small store's variance and look normal.
    other_count = F.col("others")
    own_contribution = (log_amount - F.col("typical")) ** 2 * try_divide(
        other_count + 1, other_count
    )
    variance = (F.col("squares") - own_contribution + _PRIOR_SALES) / (
        other_count + _PRIOR_SALES
    )
    scores = {
        "amount": own_contribution / (2 * variance),
        "hour": log(array_max(hourly_counts) / hourly_counts[F.col("hour")]),
        "history": log(pattern_counts.agg(F.max("alike")).scalar() / F.col("alike")),
    }
    score_cols = [F.col(f"{name}_score") for name in scores]
    named_scores = [
        struct(col.alias("score"), lit(name).alias("name"))
        for name, col in zip(scores, score_cols)
    ]
    return (
        join_lookup(sales, store_stats, ["store", "currency"], "left")
        .join(broadcast(pattern_counts), "shape")
        .join(usable_rates(rates), "currency", "left")
        .withColumns(
            {
                f"{name}_score": F.round(coalesce(score, lit(0.0)), 4)
                for name, score in scores.items()
            }
        )
        .select(
            "id",
            "store",
            to_usd("raw_amount").alias("amount_usd"),
            *score_cols,
            F.round(sum(score_cols), 4).alias("score"),
            greatest(*named_scores)["name"].alias("main_reason"),
        )
    )


def _history_pattern() -> Column:
    """Summarise a status history as the statuses present, out-of-order flags and a length bucket."""
    entries = F.col("status_history")
    created = F.col("created_at")
    completed = F.col("completed_at")
    refunded = F.col("refunded_at")
    return struct(
        (history.last_date(entries, "CREATED") > created).alias("created_again"),
        completed.isNotNull().alias("completed"),
        refunded.isNotNull().alias("refunded"),
        (completed < created).alias("completed_too_early"),
        (refunded < completed).alias("refunded_too_early"),
        ceil(log2(greatest(size(entries), lit(4)))).alias("length_class"),
    )
