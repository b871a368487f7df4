"""Daily sales count forecasts per store, backtested on the most recent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from tillbook.operators.silver import dated_sales
from tillbook.sources.storage import materialize

# Half-life of the exponential decay weights, in days.
_HALF_LIFE = 56
# Prior strength: a weekday factor based on this many expected sales is shrunk halfway towards 1.
_PRIOR_SALES = 5


def backtest(silver: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the last `horizon` days from the preceding history and return forecasts alongside actuals.

    The forecast is the store's exponentially weighted daily mean times a weekday factor. Days without sales count as
    0 from the store's first sale onwards. The weights form a geometric series, so missing dates need no gap filling.
    """
    daily = materialize(
        dated_sales(silver).groupBy("store", "sale_date").agg(count("*").alias("sales"))
    )
    daily = daily.withColumn("origin", daily.agg(F.max("sale_date") - horizon).scalar())
    age = datediff("origin", "sale_date")
    weighted = col("sales") * _decay_weight(age)
    store_stats = (
        daily.where(age >= 0)
        .groupBy("store", "origin")
        .agg(
            (F.max(age) + 1).alias("days"),
            F.sum(weighted).alias("sold"),
            array(
                *(
                    F.sum(when(age % 7 == lag, weighted).otherwise(0.0))
                    for lag in range(7)
                )
            ).alias("by_weekday"),
        )
    )
    lag = pmod(-col("ahead"), lit(7))
    level = col("sold") / _total_decay_weight(lit(0), 1, col("days"))
    expected_sales = level * _total_decay_weight(lag, 7, ceil((col("days") - lag) / 7))
    forecasts = store_stats.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon)))
    ).select(
        "store",
        date_add("origin", "ahead").alias("sale_date"),
        (
            level
            * (col("by_weekday")[lag] + _PRIOR_SALES)
            / (expected_sales + _PRIOR_SALES)
        ).alias("forecast"),
    )
    return forecasts.join(daily.drop("origin"), ["store", "sale_date"], "left").select(
        "store",
        col("sale_date").alias("forecast_date"),
        coalesce("sales", lit(0)).alias("actual_sales"),
        F.round("forecast", 4).alias("forecast_sales"),
    )


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / _HALF_LIFE)


def _total_decay_weight(first_age: Column, stride: int, num_days: Column) -> Column:
    """Sum the decay weights of `num_days` days spaced `stride` days apart, starting at `first_age`."""
    return (
        _decay_weight(first_age)
        * (1 - _decay_weight(num_days * stride))
        / (1 - _decay_weight(lit(stride)))
    )
