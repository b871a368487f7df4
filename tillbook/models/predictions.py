"""Refund and conversion time predictions, using only features available when a sale is created.

Both models are generalized linear models on the amount and the hour of day, plus a per-store effect.
Store cardinality can be too high to fit one coefficient each, so the effects are kept in a lookup table. Each
is the store's deviation from the shared model's prediction, shrunk towards 0 for stores with few sales.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    sequence,
    transform,
    when,
)

from tillbook.functions import times
from tillbook.operators.silver import priced_sales
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import materialize

_HOURS = 24
# Training data is pre-aggregated into amount bins a quarter of a log unit wide.
_BINS_PER_LOG_UNIT = 4
# Fitted parameters are rounded to remove floating-point noise caused by summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class Family:
    """A GLM family with its link and inverse link. A store with `prior_sales` sales has its deviation shrunk by half."""

    name: str
    link: Callable[[Column], Column]
    mean: Callable[[Column], Column]
    prior_sales: float


def _clip_log(log_value: Column) -> Column:
    """Clip a log-scale value so that its exponential stays positive and finite."""
    return greatest(lit(-30.0), least(log_value, lit(30.0)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-_clip_log(log_odds)))


BINOMIAL = Family("binomial", lambda p: log(p / (1 - p)), _sigmoid, prior_sales=20)
GAUSSIAN = Family(
    "gaussian", lambda value: value, lambda value: value, prior_sales=0.25
)


@dataclass(frozen=True)
class SaleModel:
    """A fitted model. `coefficients` holds the intercept, the log USD amount slope, and one coefficient per hour."""

    family: Family
    coefficients: list[float]
    store_effects: DataFrame

    @classmethod
    def fit(cls, train_sales: DataFrame, label: Column, family: Family) -> "SaleModel":
        """Fit on `priced_sales`: estimate store effects, fit shared coefficients given them, then refit the effects."""
        bins = materialize(
            _with_features(train_sales)
            .groupBy(
                "store", "hour", rint(col("log_usd") * _BINS_PER_LOG_UNIT).alias("band")
            )
            .agg(
                count("*").alias("sales"),
                avg("log_usd").alias("log_usd"),
                avg(label).alias("outcome"),
            )
        )
        # One neutral pseudo-observation keeps the intercept finite when all labels are equal. With no data, 0 is used.
        smoothed_mean = (
            F.sum(col("sales") * col("outcome")) + family.mean(lit(0.0))
        ) / (F.sum("sales") + 1)
        num_sales, intercept, has_variance = bins.agg(
            F.sum("sales"),
            F.round(family.link(smoothed_mean), _DECIMALS),
            F.min("outcome") < F.max("outcome"),
        ).first()
        coefficients = [intercept or 0.0] + [0.0] * (1 + _HOURS)
        if has_variance:
            initial_effects = _fit_store_effects(bins, coefficients, family)
            coefficients = _fit_shared_coefficients(
                join_lookup(bins, initial_effects, ["store"]), family, num_sales
            )
        return cls(family, coefficients, _fit_store_effects(bins, coefficients, family))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a `prediction` column to `priced_sales` rows. Stores not seen in training get an effect of 0."""
        predictor = _shared_linear_predictor(self.coefficients) + coalesce(
            "effect", lit(0.0)
        )
        with_effect = join_lookup(
            _with_features(sales), self.store_effects, ["store"], "left"
        )
        return with_effect.select(
            *sales.columns, self.family.mean(predictor).alias("prediction")
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        one_row = self.store_effects.sparkSession.range(1)
        shared = one_row.select(
            lit(self.family.name).alias("family"),
            lit(self.coefficients).alias("coefficients"),
        )
        shared.write.parquet(f"{folder}/shared")
        self.store_effects.write.parquet(f"{folder}/store_effects")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SaleModel":
        family_name, coefficients = spark.read.parquet(f"{folder}/shared").first()
        family = next(
            family for family in (BINOMIAL, GAUSSIAN) if family.name == family_name
        )
        return cls(family, coefficients, spark.read.parquet(f"{folder}/store_effects"))


def fit_refunds(train_sales: DataFrame) -> SaleModel:
    """Fit a model of refund probability."""
    return SaleModel.fit(train_sales, col("is_refunded").cast("double"), BINOMIAL)


def fit_conversion_times(train_sales: DataFrame) -> SaleModel:
    """Fit a model of log hours to completion."""
    return SaleModel.fit(
        train_sales.where(_actual_hours().isNotNull()), log(_actual_hours()), GAUSSIAN
    )


def refund_risk(silver: DataFrame, rates: DataFrame, first_new_day: date) -> DataFrame:
    """Train on sales before `first_new_day` and predict the refund probability of sales on or after it."""
    train_sales, new_sales = _split_by_date(priced_sales(silver, rates), first_new_day)
    scored = fit_refunds(train_sales).predict(new_sales)
    return scored.select(
        "id", col("is_refunded").alias("refunded"), col("prediction").alias("risk")
    )


def conversion_time(
    silver: DataFrame, rates: DataFrame, first_new_day: date
) -> DataFrame:
    """Train on sales before `first_new_day` and predict the typical hours to completion of sales on or after it."""
    train_sales, new_sales = _split_by_date(priced_sales(silver, rates), first_new_day)
    hours = exp(_clip_log(col("prediction"))).alias("predicted_hours")
    return (
        fit_conversion_times(train_sales)
        .predict(new_sales)
        .select("id", _actual_hours().alias("actual_hours"), hours)
    )


def _split_by_date(
    sales: DataFrame, first_new_day: date
) -> tuple[DataFrame, DataFrame]:
    return sales.where(col("sale_date") < first_new_day), sales.where(
        col("sale_date") >= first_new_day
    )


def _actual_hours() -> Column:
    hours = times.micros_between(col("created_at"), col("completed_at")) / times.HOUR
    return when(hours > 0, hours)


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "log_usd": log("raw_amount") - log("rate_to_usd"),
            "hour": F.hour("created_at"),
        }
    )


def _shared_linear_predictor(coefficients: list[float]) -> Column:
    intercept, slope, *hour_effects = coefficients
    return intercept + slope * col("log_usd") + lit(hour_effects)[col("hour")]


def _fit_store_effects(
    bins: DataFrame, coefficients: list[float], family: Family
) -> DataFrame:
    num_sales = F.sum("sales")
    prior_mean = (
        F.sum(col("sales") * family.mean(_shared_linear_predictor(coefficients)))
        / num_sales
    )
    smoothed_mean = (
        F.sum(col("sales") * col("outcome")) + family.prior_sales * prior_mean
    ) / (num_sales + family.prior_sales)
    effect = F.round(family.link(smoothed_mean) - family.link(prior_mean), _DECIMALS)
    return materialize(bins.groupBy("store").agg(effect.alias("effect")))


def _fit_shared_coefficients(
    bins: DataFrame, family: Family, num_sales: int
) -> list[float]:
    hours = sequence(lit(0), lit(_HOURS - 1))
    hour_one_hot = transform(hours, lambda hour: (hour == col("hour")).cast("double"))
    features = array_to_vector(array_prepend(hour_one_hot, col("log_usd")))
    regression = GeneralizedLinearRegression(
        family=family.name,
        labelCol="outcome",
        weightCol="sales",
        offsetCol="effect",
        regParam=10 / num_sales,
    )
    model = regression.fit(
        materialize(
            bins.select(features.alias("features"), "outcome", "sales", "effect")
        )
    )
    return [
        round(float(coefficient), _DECIMALS)
        for coefficient in (model.intercept, *model.coefficients)
    ]
