"""Active rider counts over time, by region and by zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import percent
from spokehouse.layers.facts import with_zone
from spokehouse.layers.kpis import ACTIVE_WINDOW_DAYS
from spokehouse.layers.quality import SKETCH_BITS
from spokehouse.operators.joins import union_all


def engagement_trend(
    rentals: DataFrame,
    users: DataFrame,
    start_date: date,
    end_date: date,
    active_days: int = ACTIVE_WINDOW_DAYS,
) -> DataFrame:
    """Count registered, active, dormant and never-active riders per region as of the start of each day.

    To avoid cross joining riders with days, each rider emits +1/-1 deltas to three counters on the days they
    register, become active and lapse. The report is the cumulative sum of those deltas.
    """
    origin = F.lit(start_date.isoformat()).cast("date")
    last_offset = (end_date - start_date).days

    def effective_day_offset(column: str) -> Column:
        return F.datediff(F.col(column).cast("date"), origin) + 1

    # Clamp rides older than the first day's activity window to one offset, which bounds the rows per rider.
    ride_days = (
        rentals.filter(effective_day_offset("start_time") <= last_offset)
        .select(
            "user_id",
            F.greatest(effective_day_offset("start_time"), F.lit(-active_days)).alias(
                "ride"
            ),
        )
        .distinct()
    )
    riders = users.select(
        "user_id",
        "region",
        F.greatest(effective_day_offset("registration_date"), F.lit(0)).alias("joined"),
    )
    rider_window = Window.partitionBy("user_id").orderBy("ride")
    ride_day = F.col("ride")
    active_intervals = riders.join(ride_days, "user_id", "left").withColumns(
        {
            "is_first": F.row_number().over(rider_window) == 1,
            "lapse": F.least(
                ride_day + active_days, F.lead(ride_day).over(rider_window)
            ),
        }
    )
    deltas = active_intervals.selectExpr(
        "region",
        """stack(4,
            IF(is_first, joined, NULL), 'registered', 1,
            IF(is_first AND ride IS NOT NULL, greatest(joined, ride), NULL), 'rode', 1,
            IF(ride IS NOT NULL, greatest(joined, ride), NULL), 'active', 1,
            IF(ride IS NOT NULL, greatest(joined, lapse), NULL), 'active', -1
        ) AS (day, counter, step)""",
    )
    date_spine = (
        users.select("region")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(last_offset))))
    )
    counters = ["registered", "rode", "active"]
    daily_deltas = (
        union_all([deltas.filter(F.col("day") <= last_offset), date_spine])
        .groupBy("region", "day")
        .agg(
            *(
                F.sum(
                    F.when(F.col("counter") == name, F.col("step")).otherwise(0)
                ).alias(name)
                for name in counters
            )
        )
    )
    registered, ever_rode, active = (
        F.sum(name).over(Window.partitionBy("region").orderBy("day"))
        for name in counters
    )
    report = daily_deltas.select(
        F.date_add(origin, F.col("day")).alias("report_date"),
        "region",
        registered.alias("registered_riders"),
        active.alias("active_riders"),
        (ever_rode - active).alias("dormant_riders"),
        (registered - ever_rode).alias("never_rode"),
    )
    return report.withColumn(
        "engagement_pct", percent("active_riders", "registered_riders")
    )


def active_rider_estimates(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate distinct riders by start zone and week. Subtotals merge the zone-week HyperLogLog sketches."""
    zoned = with_zone(
        rentals.filter("start_time IS NOT NULL AND user_id != ''"), stations
    )
    sketches = zoned.groupBy(
        "city_zone",
        F.trunc(F.col("start_time").cast("date"), "week").alias("week_start"),
    ).agg(
        F.count("*").alias("rentals"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("riders"),
    )
    report = sketches.cube("city_zone", "week_start").agg(
        F.get(
            F.lit(["ZONE_WEEK", "ZONE", "WEEK", "TOTAL"]), F.grouping_id().cast("int")
        ).alias("grain"),
        F.sum("rentals").alias("rentals"),
        F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("approx_riders"),
    )
    return report.select("grain", "city_zone", "week_start", "rentals", "approx_riders")
