"""Forecast hourly departures per zone as a recent level multiplied by a weekly seasonal profile."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import to_hour_index, timestamp_literal
from spokehouse.layers.facts import with_zone
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

_HOUR = timedelta(hours=1)


def _hourly_departures(
    rentals: DataFrame,
    stations: DataFrame,
    start: datetime,
    train_hours: int,
    total_hours: int,
) -> DataFrame:
    """Return zero-filled hourly counts over ``total_hours`` for each zone with a rental in the first ``train_hours``."""
    hour = (
        to_hour_index(F.col("start_time")) - to_hour_index(timestamp_literal(start))
    ).cast("int")
    in_range_df = rentals.select("start_station_id", hour.alias("hour")).filter(
        F.col("hour").between(0, total_hours - 1)
    )
    counts = (
        with_zone(in_range_df, stations)
        .filter("city_zone IS NOT NULL")
        .groupBy("city_zone", "hour")
        .count()
    )
    zones = counts.groupBy("city_zone").agg(
        F.min("hour").alias("first_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("counts"),
    )
    dense_counts = F.transform(
        F.sequence(F.lit(0), F.lit(total_hours - 1)),
        lambda i: F.coalesce(F.col("counts")[i], F.lit(0)),
    )
    hourly_df = zones.filter(F.col("first_hour") < train_hours).select(
        "city_zone", F.posexplode(dense_counts).alias("hour", "actual_rentals")
    )
    return hourly_df.withColumn(
        "hour_start", timestamp_literal(start) + F.make_dt_interval(hours="hour")
    )


def forecast_zone_demand(
    rentals: DataFrame,
    stations: DataFrame,
    start: datetime,
    cutoff: datetime,
    horizon: timedelta = timedelta(weeks=2),
    half_life: timedelta = timedelta(days=10),
    prior_rentals: float = 100.0,
) -> DataFrame:
    """Train from ``start`` up to ``cutoff`` and return hourly forecasts and actuals over the ``horizon``.

    The seasonal profile assigns a weight to each weekday hour and each weekend hour. Each zone's profile is
    shrunk towards the network-wide profile, with ``prior_rentals`` as the prior strength. The level is the ratio
    of the zone's volume to its profile, with older hours decaying exponentially according to ``half_life``.
    """
    train_hours = (cutoff - start) // _HOUR
    slot = F.hour("hour_start") + F.when(F.weekday("hour_start") >= 5, 24).otherwise(0)
    grid = _hourly_departures(
        rentals, stations, start, train_hours, train_hours + horizon // _HOUR
    )
    hourly_df = materialize(grid.withColumn("slot", slot))
    is_train = F.col("hour") < train_hours
    actual = F.col("actual_rentals")

    def train_sum(value: Column, *partition_cols: str) -> Column:
        return F.sum(F.when(is_train, value).otherwise(0)).over(
            Window.partitionBy("city_zone", *partition_cols)
        )

    network_profile = F.col("common")
    zone_profile = F.col("shape")
    expected = (
        train_sum(network_profile, "slot")
        * train_sum(actual)
        / train_sum(network_profile)
    )
    decay = F.pow(0.5, (train_hours - F.col("hour")) / (half_life / _HOUR))
    network_df = (
        hourly_df.filter(is_train).groupBy("slot").agg(F.avg(actual).alias("common"))
    )
    forecast = (
        lookup_join(hourly_df, network_df, ["slot"])
        .fillna(0, ["common"])
        .withColumn(
            "shape",
            network_profile
            * (train_sum(actual, "slot") + prior_rentals)
            / (expected + prior_rentals),
        )
        .withColumn("baseline_rentals", train_sum(actual) / train_hours)
        .withColumn(
            "predicted_rentals",
            zone_profile * train_sum(actual * decay) / train_sum(zone_profile * decay),
        )
    )
    return forecast.filter(~is_train).select(
        "city_zone",
        "hour_start",
        "actual_rentals",
        "baseline_rentals",
        "predicted_rentals",
    )
