"""Headline KPIs per staff login, with row filters applied."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import percent
from spokehouse.functions.masks import OPS
from spokehouse.layers.facts import with_zone
from spokehouse.layers.governance import is_unrestricted
from spokehouse.layers.kpis import fleet_summary, is_recent
from spokehouse.layers.star import StarSchema
from spokehouse.operators.joins import lookup_join, union_all


def _scope_key(zone: str | None = None, region: str | None = None) -> Column:
    """Build the join key for an access scope from the given zone and region columns. Omit both for the global scope.

    The key is null if any given column is null, so it never matches in a join.
    """
    parts = [
        F.concat(F.length(name), F.lit(":"), name) if name else F.lit("*")
        for name in (zone, region)
    ]
    return F.concat(*parts)


def _is_rolled_up(column_name: str) -> Column:
    return F.grouping(column_name) == 1


def _metrics_by_scope(star: StarSchema, as_of: datetime) -> DataFrame:
    """Aggregate each metric globally and at the grain its row filter applies to: zone, region or both."""
    station_metrics = star.stations.rollup("city_zone").agg(
        F.when(_is_rolled_up("city_zone"), _scope_key())
        .otherwise(_scope_key(zone="city_zone"))
        .alias("scope"),
        F.count("*").alias("stations"),
    )
    rider_metrics = star.users.rollup("region").agg(
        F.when(_is_rolled_up("region"), _scope_key())
        .otherwise(_scope_key(region="region"))
        .alias("scope"),
        F.count("*").alias("riders"),
    )

    per_recent_rider = (
        with_zone(star.fact_rentals, star.stations)
        .groupBy(
            "city_zone", F.when(is_recent(as_of), F.col("user_id")).alias("user_id")
        )
        .agg(
            F.count("*").alias("rentals"),
            F.count_if("is_high_risk").alias("risky"),
            F.sum("price").alias("revenue"),
        )
    )
    registered_riders = star.users.selectExpr(
        "user_id", "user_id AS registered_id", "region"
    )
    is_grand_total = _is_rolled_up("city_zone")
    is_region_rolled_up = _is_rolled_up("region")
    rental_metrics = (
        lookup_join(per_recent_rider, registered_riders, ["user_id"])
        .rollup("city_zone", "region")
        .agg(
            F.when(is_grand_total, _scope_key())
            .when(is_region_rolled_up, _scope_key(zone="city_zone"))
            .otherwise(_scope_key("city_zone", "region"))
            .alias("scope"),
            *(
                F.when(is_region_rolled_up, F.sum(name)).alias(name)
                for name in ("rentals", "risky", "revenue")
            ),
            F.when(
                is_grand_total | ~is_region_rolled_up, F.count_distinct("registered_id")
            ).alias("active"),
        )
    )
    return union_all([station_metrics, rider_metrics, rental_metrics]).drop(
        "city_zone", "region"
    )


def kpis_by_login(
    star: StarSchema, role_mapping: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row of KPIs per login. Tables are aggregated once by zone and region, regardless of login count."""
    ops_scopes = F.array(
        _scope_key(zone="mapped_zone"),
        _scope_key(region="mapped_region"),
        _scope_key("mapped_zone", "mapped_region"),
    )
    scopes = F.when(is_unrestricted(), F.array(_scope_key())).when(
        F.col("role_type") == OPS, ops_scopes
    )
    login_scopes = role_mapping.select(
        "login", "role_type", F.explode_outer(scopes).alias("scope")
    )

    def sum_or_zero(column_name: str) -> Column:
        return F.coalesce(F.sum(column_name), F.lit(0))

    report = (
        login_scopes.join(_metrics_by_scope(star, as_of), "scope", "left")
        .groupBy("login", "role_type")
        .agg(
            sum_or_zero("stations").alias("total_stations"),
            sum_or_zero("rentals").alias("total_rentals"),
            sum_or_zero("risky").alias("high_risk_rentals"),
            percent(sum_or_zero("risky"), sum_or_zero("rentals")).alias(
                "anomalous_rental_probability_score"
            ),
            sum_or_zero("revenue").cast("decimal(20,2)").alias("total_revenue"),
            sum_or_zero("riders").alias("total_registered_riders"),
            sum_or_zero("active").alias("active_riders_last_30d"),
            percent(sum_or_zero("active"), sum_or_zero("riders")).alias(
                "active_rider_engagement_ratio"
            ),
        )
    )
    health_column = "fleet_maintenance_health_index"
    return report.withColumn(
        health_column, fleet_summary(star.bikes, as_of).select(health_column).scalar()
    )
