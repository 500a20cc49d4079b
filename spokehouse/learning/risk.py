"""Logistic regression on binary risk features to predict whether the source system flags a rental as suspicious."""

from datetime import datetime
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.fraud import PERSONAL_CHANNELS
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers.anomalies import FLAG_COLUMNS
from spokehouse.sources.scratch import materialize

# Bucket boundaries for duration and speed. Each bucket gets its own coefficient.
DURATION_THRESHOLDS_SEC = (1, 120, 240, 480, 2400, 7200)
SPEED_THRESHOLDS_KMH = (2, 5, 25, 100)


def risk_features() -> dict[str, Column]:
    """Return the model's boolean features, which have fewer than a million possible combinations."""
    duration = F.col("duration_sec")
    speed = F.col("speed_kmh")
    return {
        **{flag: F.col(flag) for flag in FLAG_COLUMNS},
        "shares_personal_device": F.col("flag_device_reuse")
        & F.col("channel").isin(*PERSONAL_CHANNELS),
        "pays_per_ride": F.col("plan_type") == "casual",
        "starts_at_night": F.col("hour_of_day") < 5,
        "lacks_duration": duration.isNull(),
        **{
            f"lasts_{threshold}_sec": duration >= threshold
            for threshold in DURATION_THRESHOLDS_SEC
        },
        "lacks_speed": speed.isNull(),
        **{
            f"reaches_{threshold}_kmh": speed >= threshold
            for threshold in SPEED_THRESHOLDS_KMH
        },
    }


def _fit_model(
    train_df: DataFrame, feature_bits: list[Column], reg_param: float
) -> LogisticRegressionModel:
    """Fit a model that predicts ``is_flagged`` from the ``feature_bits`` of the ``signs`` bitmask.

    Rentals are aggregated into weighted rows per feature combination and label, which is lossless and takes a
    single scan. The rows are then sorted so that training is deterministic.
    """
    examples = train_df.selectExpr(
        "signs", "double(is_flagged) AS label", "1D AS weight"
    )
    # A pseudo-count of 0.5 per class keeps the fit well defined when a class is absent.
    prior = train_df.sparkSession.range(2).selectExpr("0L", "double(id)", "0.5D")
    counts = (
        examples.union(prior)
        .groupBy("signs", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    sorted_counts = counts.coalesce(1).sortWithinPartitions("signs", "label")
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=50, tol=1e-4
    )
    return estimator.fit(
        sorted_counts.withColumn("features", array_to_vector(F.array(*feature_bits)))
    )


def predict_rental_risk(
    facts: DataFrame, cutoff: datetime, reg_param: float = 1e-3
) -> DataFrame:
    """Train on labelled rentals before ``cutoff`` and predict the risk probability of rentals from then on."""
    features = list(risk_features().values())
    bitmask = reduce(
        add,
        (
            F.when(feature, 1 << i).otherwise(0).cast("long")
            for i, feature in enumerate(features)
        ),
    )
    feature_bits = [F.getbit("signs", F.lit(i)) for i in range(len(features))]
    output_cols = ["rental_id", "is_flagged", "anomaly_score"]
    is_train = F.col("start_time") < timestamp_literal(cutoff)
    rentals = materialize(
        facts.select(*output_cols, "start_time", bitmask.alias("signs"))
    )

    model = _fit_model(
        rentals.filter(is_train & F.isnotnull("is_flagged")), feature_bits, reg_param
    )
    terms = (
        bit * weight
        for bit, weight in zip(feature_bits, model.coefficients.toArray().tolist())
    )
    log_odds = reduce(add, terms, F.lit(model.intercept))
    return rentals.filter(~is_train).select(
        *output_cols, (1 / (1 + F.exp(-log_odds))).alias("risk_probability")
    )
