"""K-means segmentation of riders by frequency, recency and weekend share."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import timestamp_literal
from spokehouse.sources.scratch import materialize

FEATURE_COLUMNS = ("rentals", "days_since_last", "weekend_share")


def build_rider_features(
    rentals: DataFrame, users: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute features for each registered rider with a rental in the interval [``start``, ``end``)."""
    start_time = F.col("start_time")
    riders = (
        rentals.filter(
            (start_time >= timestamp_literal(start))
            & (start_time < timestamp_literal(end))
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rentals"),
            F.datediff(
                timestamp_literal(end).cast("date"), F.max(start_time).cast("date")
            ).alias("days_since_last"),
            F.avg((F.weekday(start_time) >= 5).cast("int")).alias("weekend_share"),
        )
    )
    return riders.join(users, "user_id", "left_semi")


def _standardize_features(riders: DataFrame) -> Column | None:
    """Return a vector of features scaled to zero mean and unit variance, or None if all features are constant."""
    features = [F.col("days_since_last"), F.col("weekend_share"), F.log("rentals")]
    stats = riders.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    )
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats.first())
        if has_variance
    ]
    return array_to_vector(F.array(*scaled)) if scaled else None


def cluster_riders(
    features_df: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add ``segment``, numbered from 1 by descending size. Riders with identical features form one weighted point."""
    riders = materialize(features_df)
    feature_vector = _standardize_features(riders)
    if feature_vector is None:
        return riders.withColumn("segment", F.lit(1))
    points = (
        riders.groupBy(*FEATURE_COLUMNS).count().withColumn("features", feature_vector)
    )
    model = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=5e-3
    ).fit(points)
    cluster_sizes = model.transform(points).groupBy("prediction").sum("count").collect()
    clusters_by_size = [
        cluster
        for cluster, size in sorted(cluster_sizes, key=lambda row: (-row[1], row[0]))
    ]
    segment_id = F.array_position(F.lit(clusters_by_size), F.col("prediction")).cast(
        "int"
    )
    return model.transform(riders.withColumn("features", feature_vector)).select(
        *riders.columns, segment_id.alias("segment")
    )
