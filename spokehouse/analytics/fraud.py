"""Fraud investigation reports and an audit of the anomaly rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import percent
from spokehouse.layers.anomalies import RISK_SCHEMA
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.totals import share_of_total
from spokehouse.sources.scratch import materialize

# Channels where riders use their own device. Kiosks are excluded because they are shared by design.
PERSONAL_CHANNELS = ("app", "corporate")


def flag_combination_agreement(facts: DataFrame) -> DataFrame:
    """For each observed combination of anomaly flags, report how often the source system also flagged the rental."""
    combinations = facts.groupBy(*RISK_SCHEMA).agg(
        F.count("*").alias("rentals"),
        F.count("is_flagged").alias("labelled_rentals"),
        F.count_if("is_flagged").alias("source_flagged"),
    )
    return combinations.withColumns(
        {
            "source_flagged_pct": percent("source_flagged", "labelled_rentals"),
            "rental_share_pct": share_of_total("rentals"),
        }
    )


def riskiest_riders(facts: DataFrame, users: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each region's top riders by high-risk rental count. Unregistered riders fall under the null region."""
    rider_stats = (
        facts.filter("user_id != ''")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if("is_high_risk").alias("high_risk_rentals"),
            F.sum("anomaly_score").alias("total_score"),
            F.max(F.when(F.col("is_high_risk"), F.col("start_time"))).alias(
                "last_high_risk_at"
            ),
        )
        .filter("high_risk_rentals > 0")
    )
    risk_window = Window.partitionBy("region").orderBy(
        F.desc("high_risk_rentals"), F.desc("total_score"), "user_id"
    )
    ranked = rider_stats.join(users, "user_id", "left").select(
        "user_id",
        "region",
        F.row_number().over(risk_window).alias("risk_rank"),
        *rider_stats.columns[1:]
    )
    return ranked.filter(F.col("risk_rank") <= top_n)


def device_sharing_rings(rentals: DataFrame) -> DataFrame:
    """Find connected components of riders who share personal devices. ``ring_id`` is the ring's lowest user id.

    To avoid generating all pairs, each user of a device is linked only to its lowest user id (``keeper``).
    """
    personal = rentals.filter(F.col("channel").isin(*PERSONAL_CHANNELS)).filter(
        "user_id != '' AND device_info != ''"
    )
    usage = materialize(
        personal.groupBy("user_id", "device_info").agg(F.count("*").alias("rentals"))
    )
    usage = lookup_join(
        usage,
        usage.groupBy("device_info").agg(F.min("user_id").alias("keeper")),
        ["device_info"],
    )
    riders = usage.groupBy("user_id").agg(
        F.count_if(F.col("keeper") == F.col("user_id")).alias("devices"),
        F.sum("rentals").alias("rentals"),
    )
    rings = connected_components(usage.select("user_id", "keeper")).toDF(
        "user_id", "ring_id"
    )
    members = riders.join(rings, "user_id", "left").withColumn(
        "ring_id", F.coalesce("ring_id", "user_id")
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_riders"),
        F.sum("devices").alias("ring_devices"),
        F.sum("rentals").alias("ring_rentals"),
    )
    return lookup_join(
        members.select("user_id", "ring_id"),
        ring_stats.filter("ring_riders > 1"),
        ["ring_id"],
        "inner",
    )
