"""The curated star schema and the views over it."""

from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.layers import kpis, views
from spokehouse.layers.dimensions import current_versions
from spokehouse.operators.joins import union_all
from spokehouse.session import run_concurrently


@dataclass(frozen=True)
class StarSchema:
    """The three dimension tables, including their full version history, and the fact table."""

    dim_stations: DataFrame
    dim_bikes: DataFrame
    dim_users: DataFrame
    fact_rentals: DataFrame

    @cached_property
    def stations(self) -> DataFrame:
        return current_versions(self.dim_stations)

    @cached_property
    def bikes(self) -> DataFrame:
        return current_versions(self.dim_bikes)

    @cached_property
    def users(self) -> DataFrame:
        return current_versions(self.dim_users)

    @cached_property
    def rentals_full(self) -> DataFrame:
        return views.rentals_full(
            self.fact_rentals, self.users, self.bikes, self.stations
        )

    @cached_property
    def anomaly_rentals(self) -> DataFrame:
        """The anomaly view. Facts are filtered first, so only high-risk rentals are joined to the dimensions."""
        high_risk_rentals = self.fact_rentals.filter("is_high_risk")
        return views.anomaly_rentals(
            views.rentals_full(
                high_risk_rentals, self.users, self.bikes, self.stations, few=True
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


VIEWS: dict[str, Callable[[StarSchema, datetime], DataFrame]] = {
    "rentals_full": lambda star, _: star.rentals_full,
    "anomaly_rentals": lambda star, _: star.anomaly_rentals,
    "kpi1_anomaly_score": lambda star, _: kpis.anomaly_score(
        star.fact_rentals, star.stations
    ),
    "kpi2_station_availability": lambda star, _: kpis.station_availability(
        star.fact_rentals, star.stations
    ),
    "kpi3_rider_engagement": lambda star, as_of: kpis.rider_engagement(
        star.fact_rentals, star.users, as_of
    ),
    "kpi4_fleet_health": lambda star, as_of: kpis.fleet_health(star.bikes, as_of),
    "kpi5_arr_by_channel": lambda star, _: kpis.average_revenue(star.fact_rentals),
    "anomaly_rule_catalog": lambda star, _: kpis.anomaly_rule_catalog(
        star.fact_rentals
    ),
}


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view called ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish(
    star: StarSchema, as_of: datetime, prefix: str = ""
) -> dict[str, DataFrame]:
    """Register the four tables and eight views as temporary views. No data is read."""
    view_dfs = run_concurrently(
        star.fact_rentals.sparkSession,
        [partial(build_view, star, as_of) for build_view in VIEWS.values()],
    )
    dfs_by_name = star.tables() | dict(zip(VIEWS, view_dfs))
    return {name: register_view(prefix + name, df) for name, df in dfs_by_name.items()}


def headline_metrics(views_by_name: dict[str, DataFrame]) -> DataFrame:
    """Return the primary metric of each published KPI view, per segment, as one long-format table."""
    overall_segment = F.lit("ALL")
    metrics_by_view = {
        "kpi1_anomaly_score": ("anomalous_rental_probability_score", overall_segment),
        "kpi2_station_availability": (
            "station_availability_score",
            F.col("station_id"),
        ),
        "kpi3_rider_engagement": ("active_rider_engagement_ratio", overall_segment),
        "kpi4_fleet_health": ("fleet_maintenance_health_index", overall_segment),
        "kpi5_arr_by_channel": ("arr_by_channel", F.col("channel")),
    }
    return union_all(
        views_by_name[view_name]
        .select(F.lit(kpi), segment, F.col(kpi).cast("decimal(18,2)"))
        .toDF("kpi", "segment", "kpi_value")
        for view_name, (kpi, segment) in metrics_by_view.items()
    ).distinct()
