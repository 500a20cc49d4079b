"""Station flow and availability metrics for rebalancing planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import percent
from spokehouse.functions.times import timestamp_literal, to_second_index
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.latest import latest_per_key
from spokehouse.operators.random_walk import compute_stationary_distribution
from spokehouse.operators.sequences import with_running_total
from spokehouse.sources.scratch import materialize


def dock_events(rentals: DataFrame) -> DataFrame:
    """Unpivot rentals into departure and arrival events: ``station_id``, ``time`` and ``change`` in docked bikes."""
    return rentals.selectExpr(
        "stack(2, start_station_id, start_time, -1, end_station_id, end_time, 1) AS (station_id, time, change)"
    ).dropna()


def daily_net_flow(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Return departures, arrivals and cumulative net flow per station for each day that has an event."""
    daily_flows = (
        dock_events(rentals)
        .groupBy("station_id", F.col("time").cast("date").alias("flow_date"))
        .agg(
            F.count_if(F.col("change") < 0).alias("departures"),
            F.count_if(F.col("change") > 0).alias("arrivals"),
            F.sum("change").alias("net_flow"),
        )
    )
    surplus = F.sum("net_flow").over(
        Window.partitionBy("station_id").orderBy("flow_date")
    )
    return daily_flows.join(stations, "station_id").select(
        "station_id",
        "flow_date",
        "city_zone",
        "departures",
        "arrivals",
        "net_flow",
        surplus.alias("running_net_flow"),
    )


def opening_stock(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's latest count at or before ``as_of``, skipping rows with nulls. Ties go to the largest."""
    valid = (
        counts.dropna()
        .filter(F.col("counted_at") <= timestamp_literal(as_of))
        .withColumn("station_id", F.trim("station_id"))
    )
    latest = latest_per_key(valid, ["station_id"], ["counted_at", "bikes_docked"])
    return latest.selectExpr("station_id", "bikes_docked AS opening_stock")


def time_weighted_availability(
    rentals: DataFrame,
    stations: DataFrame,
    counts: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute the seconds in a period that each station was empty, full or available (a bike and a free dock).

    Stock is the opening count plus the running total of dock events and is never clamped. Entering a state adds
    the remaining seconds of the period to it and leaving subtracts them, so no ``lead`` over events is needed.
    """
    period_sec = int((end - start).total_seconds())
    initial_stock = stations.select("station_id", "capacity").join(
        opening_stock(counts, start), "station_id", "left"
    )
    offset_sec = to_second_index(F.col("time")) - to_second_index(
        timestamp_literal(start)
    )
    changes = (
        dock_events(rentals)
        .withColumn("second", offset_sec)
        .filter(F.col("second").between(0, period_sec - 1))
        .groupBy("station_id", "second")
        .agg(F.sum("change").alias("change"))
    )
    cumulative_changes = with_running_total(
        changes, ["station_id"], "second", "change", "drift"
    )
    timeline = lookup_join(cumulative_changes, initial_stock, ["station_id"], "inner")

    def state_flags(stock: Column) -> dict[str, Column]:
        is_full = stock >= F.greatest("capacity", F.lit(1))
        return {
            "empty_seconds": (stock < 1).cast("long"),
            "full_seconds": is_full.cast("long"),
        }

    stock = F.col("opening_stock") + F.col("drift")
    initial = state_flags(F.col("opening_stock"))
    before = state_flags(stock - F.col("change"))
    after = state_flags(stock)
    remaining_sec = period_sec - F.col("second")
    deltas = timeline.groupBy("station_id").agg(
        *(F.sum((after[s] - before[s]) * remaining_sec).alias(s) for s in after)
    )
    durations = {
        s: F.when(
            F.isnotnull("capacity"), initial[s] * period_sec + F.coalesce(s, F.lit(0))
        )
        for s in after
    }
    return (
        initial_stock.join(deltas, "station_id", "left")
        .withColumns(durations)
        .withColumn(
            "available_seconds",
            period_sec - F.col("empty_seconds") - F.col("full_seconds"),
        )
        .withColumn("availability_pct", percent("available_seconds", F.lit(period_sec)))
    )


def fleet_stationary_distribution(
    rentals: DataFrame, stations: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Estimate each station's long-run share of the fleet from a random walk over the observed trips."""
    nodes = materialize(stations.selectExpr("station_id AS node"))
    edges = (
        rentals.groupBy("start_station_id", "end_station_id")
        .count()
        .toDF("source", "target", "weight")
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, nodes.toDF(endpoint), [endpoint], "left_semi")
    edges = materialize(edges)
    traffic = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    shares = (
        compute_stationary_distribution(nodes, edges, damping)
        .join(traffic, "node", "left")
        .fillna(0)
    )
    return shares.selectExpr(
        "node AS station_id", "departures", "arrivals", "share AS fleet_share"
    )
