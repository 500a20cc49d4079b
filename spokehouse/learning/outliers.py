"""Unsupervised outlier detection for trips that the anomaly rules do not flag.

Log duration, log distance and log price are each modelled as a sum of plan, hour, route and rider effects.
A trip is scored by its residual, standardized by the spread among trips whose route and rider have similar
sample sizes.

Zeros are handled separately because log(0) is undefined. In plans where zero is common, such as a price of 0
under a flat rate, it is treated as expected. Otherwise it is replaced with half the smallest reportable unit.
"""

from collections.abc import Sequence
from math import pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.text import blank_to_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sequences import number_rows
from spokehouse.operators.totals import with_summary
from spokehouse.sources.scratch import materialize

MEASURE_COLUMNS = ("duration_sec", "distance_km", "price")
_RESIDUAL_COLUMNS = [f"{measure}_residual" for measure in MEASURE_COLUMNS]
_TRIP_COLUMNS = (
    "rental_id",
    "user_id",
    "start_station_id",
    "end_station_id",
    "start_time",
    "plan_type",
)

# Log residuals are clipped to this magnitude during fitting to limit the influence of outliers.
_RESIDUAL_CLIP = 2.0
# Floor the standard deviation at 5%; otherwise any deviation from a fixed fare would get an infinite score.
_MIN_STDDEV = 0.05

_HALF_UNITS = {"duration_sec": 0.5, "distance_km": 0.0005, "price": 0.005}
# Zero is treated as an expected value for a plan when it occurs in at least this fraction of the plan's trips.
_COMMON_ZERO_THRESHOLD = 0.05


def _clip_residual(residual_col: str) -> Column:
    value = F.col(residual_col)
    return (
        F.when(value > _RESIDUAL_CLIP, _RESIDUAL_CLIP)
        .when(value < -_RESIDUAL_CLIP, -_RESIDUAL_CLIP)
        .otherwise(value)
    )


def _remove_group_effect(
    trips: DataFrame, group_cols: Sequence[str], peer_count_col: str, prior_trips: float
) -> DataFrame:
    """Subtract the group effect from each residual and add the number of other trips in the group as ``peer_count_col``.

    The effect is a leave-one-out mean, and ``prior_trips`` shrinks the effects of small groups towards 0.
    Group statistics are materialized so that Spark can tell they are small before shuffling the trips for the join.
    """
    group_stats = trips.groupBy(*group_cols).agg(
        (F.count("*") - 1).alias(peer_count_col),
        *(
            F.struct(
                F.sum(_clip_residual(r)).alias("total"), F.count(r).alias("trips")
            ).alias(f"_{r}")
            for r in _RESIDUAL_COLUMNS
        ),
    )

    def group_effect(residual_col: str) -> Column:
        stats = F.col(f"_{residual_col}")
        return F.coalesce(
            F.try_divide(
                stats["total"] - _clip_residual(residual_col),
                stats["trips"] - 1 + prior_trips,
            ),
            F.lit(0),
        )

    adjusted_df = lookup_join(trips, materialize(group_stats), group_cols).withColumns(
        {r: F.col(r) - group_effect(r) for r in _RESIDUAL_COLUMNS}
    )
    return adjusted_df.drop(*(f"_{r}" for r in _RESIDUAL_COLUMNS))


def _with_log_measures(trips: DataFrame) -> DataFrame:
    """Initialize each residual to the log of its measure, or null for a missing value or an expected zero."""
    zero_rates = trips.groupBy("plan_type").agg(
        *(F.avg((F.col(m) == 0).cast("int")).alias(f"_{m}") for m in MEASURE_COLUMNS)
    )
    log_cols = {
        r: F.log(
            F.when(F.col(m) > 0, F.col(m)).when(
                (F.col(m) == 0) & (F.col(f"_{m}") < _COMMON_ZERO_THRESHOLD), half_unit
            )
        )
        for r, (m, half_unit) in zip(_RESIDUAL_COLUMNS, _HALF_UNITS.items())
    }
    joined_df = lookup_join(
        trips, materialize(zero_rates), ["plan_type"], nulls_match=True
    )
    return joined_df.withColumns(log_cols).select(*trips.columns, *log_cols)


def _compute_residuals(trips: DataFrame) -> DataFrame:
    """Remove all effects from the residuals and add ``familiarity``, a bucket of route and rider sample sizes."""
    log_cols = {residual_col: F.col(residual_col) for residual_col in _RESIDUAL_COLUMNS}
    means = trips.agg(
        F.struct(*(F.avg(value).alias(r) for r, value in log_cols.items())).alias(
            "mean"
        )
    )
    centred_df = with_summary(trips, means).withColumns(
        {r: value - F.col("mean")[r] for r, value in log_cols.items()}
    )
    keyed_df = centred_df.drop("mean").withColumns(
        {"hour": F.hour("start_time"), "rider": blank_to_null("user_id")}
    )
    plan_hour_adjusted_df = _remove_group_effect(
        _remove_group_effect(keyed_df, ["plan_type"], "plan_peers", 5),
        ["hour"],
        "hour_peers",
        20,
    )
    route_adjusted_df = _remove_group_effect(
        plan_hour_adjusted_df,
        ["start_station_id", "end_station_id"],
        "route_peers",
        0.5,
    )
    pruned_df = route_adjusted_df.select(
        *_TRIP_COLUMNS, *MEASURE_COLUMNS, *_RESIDUAL_COLUMNS, "route_peers", "rider"
    )
    residuals = _remove_group_effect(
        materialize(pruned_df, bulky=True), ["rider"], "rider_peers", 5
    )

    def bucketize(peer_count_col: str) -> Column:
        return F.least(
            F.floor(F.log2(F.coalesce(peer_count_col, F.lit(0)) + 1)), F.lit(3)
        )

    sample_size_bucket = bucketize("route_peers") * 4 + bucketize("rider_peers")
    return residuals.select(
        *_TRIP_COLUMNS,
        *MEASURE_COLUMNS,
        *_RESIDUAL_COLUMNS,
        sample_size_bucket.alias("familiarity"),
    )


def rank_trip_outliers(facts: DataFrame) -> DataFrame:
    """Rank all rentals with no anomaly flags by descending outlier score.

    ``outlier_score`` is the deviation of ``oddest_measure`` from its expected value, in standard deviations.
    A rental with no usable measures has a null ``oddest_measure`` and a score of 0.
    """
    unflagged_df = materialize(
        facts.filter("anomaly_score = 0").select(*_TRIP_COLUMNS, *MEASURE_COLUMNS),
        bulky=True,
    )
    residuals = materialize(
        _compute_residuals(_with_log_measures(unflagged_df)), bulky=True
    )
    # Estimate the standard deviation from the mean absolute deviation, assuming a normal distribution.
    stddevs = residuals.groupBy("familiarity").agg(
        *(
            F.greatest(
                F.avg(F.abs(_clip_residual(r))) * sqrt(pi / 2), F.lit(_MIN_STDDEV)
            ).alias(f"_{r}")
            for r in _RESIDUAL_COLUMNS
        )
    )
    z_scores = [
        F.struct(
            F.round(F.abs(r) / F.col(f"_{r}"), 3).alias("outlier_score"),
            F.lit(m).alias("oddest_measure"),
        )
        for m, r in zip(MEASURE_COLUMNS, _RESIDUAL_COLUMNS)
    ]
    expected_cols = [
        F.round(F.greatest(m, F.lit(_HALF_UNITS[m])) / F.exp(r), 2).alias(
            f"expected_{m}"
        )
        for m, r in zip(MEASURE_COLUMNS, _RESIDUAL_COLUMNS)
    ]
    max_z_score_df = lookup_join(
        residuals, materialize(stddevs), ["familiarity"]
    ).withColumn("oddest", F.greatest(*z_scores))
    score = F.col("oddest.outlier_score")
    measure = F.when(score.isNotNull(), F.col("oddest.oddest_measure")).alias(
        "oddest_measure"
    )
    scored_df = max_z_score_df.select(
        *_TRIP_COLUMNS,
        *MEASURE_COLUMNS,
        *expected_cols,
        F.coalesce(score, F.lit(0)).alias("outlier_score"),
        measure,
    )
    ranked_df = number_rows(
        scored_df, [F.desc("outlier_score"), "rental_id"], "outlier_rank"
    )
    return ranked_df.select("outlier_rank", *scored_df.columns)
