"""Traffic and revenue by zone, channel and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.text import blank_to_null
from spokehouse.layers.facts import with_zone
from spokehouse.layers.kpis import priced_rentals
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sequences import with_running_total
from spokehouse.sources.scratch import materialize

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
TRIP_MEASURES = ("duration_sec", "distance_km", "speed_kmh", "price")


def distinct_rider_count() -> Column:
    return F.count_distinct(blank_to_null("user_id")).alias("riders")


def _sum_amount(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")


def zone_flows(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate rentals, riders, revenue and exact lower median duration by zone pair, weekday and hour.

    The median comes from a cumulative histogram of durations, which avoids collecting each group's values.
    """
    keys = ["start_city_zone", "end_city_zone", "day_of_week", "hour_of_day"]
    zoned = with_zone(
        facts.filter("start_time IS NOT NULL"),
        stations,
        "start_station_id",
        "start_city_zone",
    )
    zoned = with_zone(zoned, stations, "end_station_id", "end_city_zone")
    duration = F.when(F.col("duration_sec") > 0, F.col("duration_sec")).alias("seconds")
    trips = materialize(zoned.select(*keys, "user_id", "price", duration))

    totals = trips.groupBy(*keys).agg(
        F.count("*").alias("rentals"),
        distinct_rider_count(),
        _sum_amount(F.col("price")).alias("revenue"),
        F.count("seconds").alias("timed"),
    )
    # Null durations form a bin with count 0, so groups with no valid duration stay in the result.
    histogram = trips.groupBy(*keys, "seconds").agg(F.count("seconds").alias("height"))
    ranked = lookup_join(
        with_running_total(histogram, keys, "seconds", "height", "rank"),
        totals,
        keys,
        nulls_match=True,
    )
    median = F.min(F.when(F.col("rank") * 2 >= F.col("timed"), F.col("seconds")))
    return ranked.groupBy(*keys, "rentals", "riders", "revenue").agg(
        median.alias("median_duration_sec")
    )


def revenue_rollup(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up revenue by start zone, channel and bucket. ``grain`` distinguishes subtotals from null groups."""
    levels = ["city_zone", "channel", "revenue_bucket"]
    grain = F.get(
        F.lit(["BUCKET", "CHANNEL", "ZONE", "TOTAL"]), F.bit_count(F.grouping_id())
    )
    price = F.col("price")
    metrics = [
        F.count("*").alias("rentals"),
        distinct_rider_count(),
        _sum_amount(price).alias("revenue"),
        _sum_amount(F.when(F.col("is_high_risk"), price)).alias("high_risk_revenue"),
    ]
    report = (
        with_zone(priced_rentals(facts), stations)
        .rollup(*levels)
        .agg(grain.alias("grain"), *metrics)
    )
    return report.select(
        "grain", *levels, "rentals", "riders", "revenue", "high_risk_revenue"
    )


def trip_quantiles(
    facts: DataFrame, measures: Sequence[str] = TRIP_MEASURES, accuracy: int = 5_000
) -> DataFrame:
    """Compute approximate quantiles per channel and measure, with relative rank error at most ``1 / accuracy``."""
    wide = facts.select(
        F.upper("channel").alias("channel"),
        *(F.col(m).cast("decimal(14,3)") for m in measures),
    )
    values = wide.unpivot("channel", list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )
    estimates = F.percentile_approx("value", list(QUANTILES.values()), accuracy)
    return values.groupBy("channel", "measure").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("value").alias("max_value"),
    )
