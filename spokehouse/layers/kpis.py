"""The five KPIs and the anomaly rule catalog. ``stations``, ``bikes`` and ``users`` must hold current versions only."""

from datetime import datetime, timedelta
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import percent, safe_divide
from spokehouse.functions.logic import first_matching_label
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers.facts import with_zone
from spokehouse.operators.columns import alias_columns
from spokehouse.operators.joins import union_all
from spokehouse.operators.totals import report_total, share_of_total, with_summary


class AnomalyRule(NamedTuple):
    flag: str
    count_column: str
    name: str
    definition: str
    use_case: str


# Published descriptions of the anomaly rules, in catalog order.
ANOMALY_RULES = (
    AnomalyRule(
        "flag_ultra_short_trip",
        "cnt_ultra_short",
        "Ultra-Short Trip",
        "duration_sec < 60 seconds",
        "Abuse, accidental unlock, theft risk",
    ),
    AnomalyRule(
        "flag_gps_mismatch",
        "cnt_gps_mismatch",
        "GPS Mismatch",
        "GPS-derived distance vs reported distance > 20%",
        "Telemetry manipulation, GPS spoofing",
    ),
    AnomalyRule(
        "flag_zero_battery_ebike",
        "cnt_zero_battery",
        "E-bike Zero Battery",
        "bike_type = EBIKE AND battery_level = 0",
        "Unreported usage, sensor failure, theft",
    ),
    AnomalyRule(
        "flag_unrealistic_speed",
        "cnt_unreal_speed",
        "Unrealistic Speed",
        "speed_kmh > 50 (derived from distance / duration)",
        "Data manipulation, motor tampering",
    ),
    AnomalyRule(
        "flag_device_reuse",
        "cnt_device_reuse",
        "Device Reuse Across Accounts",
        "Same device_info used by multiple user_ids within 24 hours",
        "Shared device abuse, account farming",
    ),
    AnomalyRule(
        "flag_outside_geofence",
        "cnt_outside_geofence",
        "Outside Station Geofence",
        "start_gps > ~500m from any known station",
        "Unauthorized pickup, station bypass",
    ),
)

# Utilization thresholds, in percent, above which a station needs rebalancing or monitoring.
REBALANCE_ABOVE, MONITOR_ABOVE = 80, 60
MINUTES_PER_DAY = 1440

# A rider counts as active for this many days after a rental.
ACTIVE_WINDOW_DAYS = 30

# Maintenance thresholds.
OPERATIONAL_STATUSES = ("ACTIVE", "AVAILABLE", "IN_SERVICE")
MIN_BATTERY = 25
MAX_DAYS_SINCE_SERVICE = 90
ODOMETER_LIMIT_KM = 10_000

_ZONE_METRIC_COLUMNS = ("zone_rentals", "zone_high_risk", "zone_anomaly_pct")


def _risk_counts() -> dict[str, Column]:
    hit_counts = {rule.count_column: F.count_if(rule.flag) for rule in ANOMALY_RULES}
    return {
        "total_rentals": F.count("*"),
        "high_risk_rentals": F.count_if("is_high_risk"),
        **hit_counts,
    }


def _risk_metrics() -> list[Column | str]:
    score = percent("high_risk_rentals", "total_rentals").alias(
        "anomalous_rental_probability_score"
    )
    return [
        "total_rentals",
        "high_risk_rentals",
        score,
        *(rule.count_column for rule in ANOMALY_RULES),
    ]


def anomaly_summary(facts: DataFrame) -> DataFrame:
    """Return a single row with the percentage of high-risk rentals and the hit count of each rule."""
    return facts.agg(*alias_columns(_risk_counts())).select(*_risk_metrics())


def _zone_counts(facts: DataFrame, stations: DataFrame) -> DataFrame:
    zones = (
        with_zone(facts, stations)
        .groupBy("city_zone")
        .agg(*alias_columns(_risk_counts()))
    )
    rental_count = F.col("total_rentals")
    high_risk_count = F.col("high_risk_rentals")
    return zones.withColumns(
        dict(
            zip(
                _ZONE_METRIC_COLUMNS,
                (rental_count, high_risk_count, percent(high_risk_count, rental_count)),
            )
        )
    )


def anomaly_by_zone(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the percentage of high-risk rentals per start zone. Unknown stations are grouped under a null zone."""
    return _zone_counts(facts, stations).select("city_zone", *_ZONE_METRIC_COLUMNS)


def anomaly_score(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """KPI 1: Return :func:`anomaly_by_zone` with the overall metrics on every row, highest-risk zone first."""
    with_totals = _zone_counts(facts, stations).withColumns(
        {name: report_total(name) for name in _risk_counts()}
    )
    report = with_totals.select(*_risk_metrics(), "city_zone", *_ZONE_METRIC_COLUMNS)
    return report.orderBy(F.desc("zone_anomaly_pct"), "city_zone")


def anomaly_rule_catalog(facts: DataFrame) -> DataFrame:
    """Return the six rules with their hit rates. If there are no rentals, hit counts are null rather than 0."""
    rule_structs = [
        F.struct(
            F.lit(f"RULE_{number:02d}").alias("rule_id"),
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.definition).alias("rule_definition"),
            F.lit(rule.use_case).alias("use_case"),
            F.when(F.col("total_rentals") > 0, F.col(rule.count_column)).alias(
                "hit_count"
            ),
        )
        for number, rule in enumerate(ANOMALY_RULES, start=1)
    ]
    catalog = anomaly_summary(facts).select(
        F.inline(F.array(*rule_structs)), "total_rentals"
    )
    return catalog.withColumn("hit_rate_pct", percent("hit_count", "total_rentals"))


def station_availability(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """KPI 2: Score each station by rental minutes relative to one day of dock capacity, least available first.

    Missing durations are imputed with the station's mean duration.
    """
    usage = facts.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count("*").alias("rentals"),
        F.count("duration_min").cast("decimal(20,0)").alias("timed"),
        F.sum("duration_min").alias("minutes"),
    )
    total_minutes = F.col("minutes")
    duration_count = F.col("timed")
    utilization = F.col("estimated_utilization_pct")
    dock_minutes = F.col("capacity") * MINUTES_PER_DAY
    station_metrics = stations.join(usage, "station_id", "left").select(
        "station_id",
        "station_name",
        "city_zone",
        "neighborhood",
        "capacity",
        F.coalesce("rentals", F.lit(0)).alias("total_rentals"),
        F.try_divide(total_minutes.cast("double"), duration_count).alias(
            "avg_rental_duration_min"
        ),
        percent(
            total_minutes * F.col("rentals"),
            duration_count * dock_minutes,
            precision=18,
        ).alias("estimated_utilization_pct"),
    )
    score = (
        F.when(utilization > 100, 0)
        .otherwise(100 - utilization)
        .try_cast("decimal(18,2)")
    )
    status = (
        F.when(utilization > REBALANCE_ABOVE, "REBALANCE_NEEDED")
        .when(utilization > MONITOR_ABOVE, "MONITOR")
        .otherwise("HEALTHY")
    )
    report = station_metrics.withColumns(
        {"station_availability_score": score, "availability_status": status}
    )
    return report.orderBy(F.asc_nulls_last("station_availability_score"), "station_id")


def is_recent(as_of: datetime) -> Column:
    """Check whether a rental started within the activity window at ``as_of``. Future-dated rentals also match."""
    return F.col("start_time") >= timestamp_literal(
        as_of - timedelta(days=ACTIVE_WINDOW_DAYS)
    )


def _filter_recent(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to recent rentals. Stored facts are also pruned by ``start_date``, so only recent days are read."""
    if "start_date" in facts.columns:
        facts = facts.filter(
            F.col("start_date") >= (as_of - timedelta(days=ACTIVE_WINDOW_DAYS)).date()
        )
    return facts.filter(is_recent(as_of))


def engagement_by_region(
    facts: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Count registered and active riders per region."""
    active_riders = (
        _filter_recent(facts, as_of)
        .select("user_id")
        .distinct()
        .withColumn("is_active", F.lit(True))
    )
    regions = (
        users.join(active_riders, "user_id", "left")
        .groupBy("region")
        .agg(
            F.count("*").alias("region_total"),
            F.count("is_active").alias("region_active"),
        )
    )
    return regions.withColumn(
        "region_engagement_pct", percent("region_active", "region_total")
    )


def _engagement_metrics(registered_count: Column, active_count: Column) -> list[Column]:
    return [
        F.coalesce(registered_count, F.lit(0)).alias("total_registered_riders"),
        F.coalesce(active_count, F.lit(0)).alias("active_riders_last_30d"),
        percent(active_count, registered_count).alias("active_rider_engagement_ratio"),
    ]


def engagement_summary(
    facts: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a single row with the registered and active rider counts and the engagement ratio."""
    regions = engagement_by_region(facts, users, as_of)
    return regions.agg(
        *_engagement_metrics(F.sum("region_total"), F.sum("region_active"))
    )


def _mean(measure: str, scale: int = 2) -> Column:
    return safe_divide(F.sum(measure), F.count(measure), scale=scale)


def engagement_by_plan(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate recent activity per plan, including unregistered riders."""
    return (
        _filter_recent(facts, as_of)
        .groupBy("plan_type")
        .agg(
            F.count_distinct("user_id").alias("plan_active_riders"),
            _mean("price").alias("avg_price"),
            F.count("*").alias("rentals_in_30d"),
        )
    )


def rider_engagement(facts: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """KPI 3: Return the percentage of active riders, overall and per region, with every plan listed for each region.

    The facts are scanned once and pre-aggregated by rider and plan. A single further aggregation then produces
    both the region rows and the plan rows.
    """
    activity = (
        _filter_recent(facts, as_of)
        .groupBy("user_id", "plan_type")
        .agg(
            F.count("*").alias("rentals"),
            F.count("price").alias("priced"),
            F.sum("price").alias("revenue"),
        )
    )
    is_plan = F.isnotnull("rentals")
    riders = union_all([activity, users.select("user_id", "region")]).withColumns(
        {
            "is_plan": is_plan,
            "is_active": F.bool_or(is_plan).over(Window.partitionBy("user_id")),
        }
    )
    aggregated = riders.groupBy("is_plan", "region", "plan_type").agg(
        F.count_if(~F.col("is_plan")).alias("region_total"),
        F.count_if(~F.col("is_plan") & F.col("is_active")).alias("region_active"),
        F.count("user_id").alias("plan_active_riders"),
        safe_divide(F.sum("revenue").cast("decimal(20,2)"), F.sum("priced")).alias(
            "avg_price"
        ),
        F.sum("rentals").alias("rentals_in_30d"),
    )
    plan_metrics = F.when(
        F.col("is_plan"),
        F.struct("plan_type", "plan_active_riders", "avg_price", "rentals_in_30d"),
    )
    overall_metrics = _engagement_metrics(
        report_total("region_total"), report_total("region_active")
    )
    engagement_pct = percent("region_active", "region_total").alias(
        "region_engagement_pct"
    )
    plans = F.collect_list(plan_metrics).over(Window.partitionBy()).alias("plans")
    regions = aggregated.select(
        *overall_metrics,
        "region",
        "region_total",
        "region_active",
        engagement_pct,
        plans,
        "is_plan",
    )
    report = (
        regions.filter("NOT is_plan").drop("is_plan").select("*", F.inline("plans"))
    )
    return report.drop("plans").orderBy(
        F.desc("region_engagement_pct"), "region", "plan_type"
    )


def with_bike_health(bikes: DataFrame, as_of: datetime) -> DataFrame:
    """Add the four maintenance checks (null if the input is missing) and a label for the highest-priority failure."""
    service_cutoff = as_of.date() - timedelta(days=MAX_DAYS_SINCE_SERVICE)
    checks = {
        "is_battery_ok": F.when(
            F.col("is_ebike"), F.col("battery_level") >= MIN_BATTERY
        ).otherwise(True),
        "is_service_age_ok": F.col("last_service_date")
        >= F.lit(service_cutoff.isoformat()).cast("date"),
        "is_odometer_ok": F.col("odometer_km") < ODOMETER_LIMIT_KM,
        "is_status_ok": F.col("status").isin(*OPERATIONAL_STATUSES),
    }
    checks_by_priority = {
        "SERVICE_OVERDUE": "is_service_age_ok",
        "LOW_BATTERY": "is_battery_ok",
        "HIGH_ODOMETER": "is_odometer_ok",
        "INACTIVE": "is_status_ok",
    }
    label = first_matching_label(
        {name: ~checks[check] for name, check in checks_by_priority.items()}, "HEALTHY"
    )
    readings = bikes.select(
        "bike_id",
        "bike_type",
        "status",
        "battery_level",
        "odometer_km",
        "last_service_date",
        "is_ebike",
    )
    return readings.withColumns(
        {
            "is_healthy": reduce(and_, checks.values()),
            **checks,
            "maintenance_flag": label,
        }
    )


def fleet_summary(bikes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single row with the percentage of healthy bikes and the failure count of each check."""
    total_count = F.count("*")
    healthy_count = F.count_if("is_healthy")
    return with_bike_health(bikes, as_of).agg(
        total_count.alias("total_bikes"),
        healthy_count.alias("healthy_bikes"),
        percent(healthy_count, total_count).alias("fleet_maintenance_health_index"),
        F.count_if("is_ebike").alias("total_ebikes"),
        F.count_if(~F.col("is_battery_ok")).alias("low_battery_ebikes"),
        F.count_if(~F.col("is_service_age_ok")).alias("overdue_service_bikes"),
        F.count_if(~F.col("is_odometer_ok")).alias("high_odometer_bikes"),
        F.count_if(~F.col("is_status_ok")).alias("inactive_bikes"),
    )


def fleet_health(bikes: DataFrame, as_of: datetime) -> DataFrame:
    """KPI 4: Return each bike's checks with the fleet totals, unhealthy and high-mileage bikes first."""
    report = with_summary(
        with_bike_health(bikes, as_of).drop("is_ebike", "is_status_ok"),
        fleet_summary(bikes, as_of),
    )
    return report.orderBy(
        F.asc_nulls_last("is_healthy"), F.desc_nulls_first("odometer_km"), "bike_id"
    )


def priced_rentals(facts: DataFrame) -> DataFrame:
    """Return rentals with a non-null price, with channel and plan uppercased for the revenue reports."""
    return facts.filter("price IS NOT NULL").withColumns(
        {name: F.upper(name) for name in ("channel", "plan_type")}
    )


def _revenue_metrics() -> dict[str, Column]:
    return {
        "total_rentals": F.count("*"),
        "total_revenue": F.sum("price"),
        "arr_by_channel": _mean("price"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "avg_duration_min": _mean("duration_min"),
        "avg_distance_km": _mean("distance_km", scale=3),
        "unique_riders": F.count_distinct("user_id"),
        "high_risk_count": F.count_if("is_high_risk"),
    }


def revenue_by_channel(facts: DataFrame) -> DataFrame:
    """Aggregate revenue and trip statistics per channel, with its share of total revenue (no double counting)."""
    channels = (
        priced_rentals(facts).groupBy("channel").agg(*alias_columns(_revenue_metrics()))
    )
    return channels.withColumn("channel_share_pct", share_of_total("total_revenue"))


def revenue_by_channel_plan(facts: DataFrame) -> DataFrame:
    """Aggregate rental count, revenue and mean price per channel and plan."""
    return (
        priced_rentals(facts)
        .groupBy("channel", "plan_type")
        .agg(
            F.count("*").alias("rentals"),
            F.sum("price").alias("revenue"),
            _mean("price").alias("avg_revenue"),
        )
    )


def revenue_shares(facts: DataFrame) -> DataFrame:
    """Return revenue and revenue shares per channel and plan, counting each rental once."""
    channel_plans = revenue_by_channel_plan(facts).drop("avg_revenue")
    return channel_plans.withColumns(
        {
            "channel_share_pct": percent(
                report_total("revenue", "channel"), report_total("revenue")
            ),
            "plan_share_pct": share_of_total("revenue", "channel"),
            "total_share_pct": share_of_total("revenue"),
        }
    )


def average_revenue(facts: DataFrame) -> DataFrame:
    """KPI 5: Return each channel's metrics repeated for each of its plans, highest mean revenue first.

    Rentals with a null channel are not broken down by plan. ``revenue_share_pct`` divides by the sum over the
    output rows, so it counts a channel once per plan; use :func:`revenue_shares` to avoid this double counting.
    """
    metrics = _revenue_metrics()
    has_channel = F.isnotnull("channel")
    # Use grouping sets to compute both grains in a single pass over the facts.
    aggregated = (
        priced_rentals(facts)
        .withColumn("plan_type", F.when(has_channel, F.col("plan_type")))
        .groupingSets([["channel"], ["channel", "plan_type"]], "channel", "plan_type")
        .agg(
            F.struct(*alias_columns(metrics)).alias("own"),
            (F.grouping("plan_type") == 1).alias("is_channel"),
        )
    )
    channel_metrics = F.max(F.when(F.col("is_channel"), F.col("own"))).over(
        Window.partitionBy("channel")
    )
    channel_plans = (
        aggregated.withColumn("whole", channel_metrics)
        .filter("NOT is_channel")
        .select("*", "whole.*")
    )
    plan_metrics = F.when(has_channel, F.col("own"))
    return channel_plans.select(
        "channel",
        *metrics,
        share_of_total("total_revenue").alias("revenue_share_pct"),
        "plan_type",
        plan_metrics["total_rentals"].alias("plan_rentals"),
        plan_metrics["arr_by_channel"].alias("plan_avg_revenue"),
        plan_metrics["total_revenue"].alias("plan_total_revenue"),
    ).orderBy(F.desc("arr_by_channel"), "channel", "plan_type")
