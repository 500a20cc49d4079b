"""Checks on the curated tables, to run after every load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.layers.anomalies import with_score
from spokehouse.layers.dimensions import DIMENSIONS, STAMPS, Dimension
from spokehouse.layers.facts import FACT_SCHEMA, LINKS
from spokehouse.layers.star import Star
from spokehouse.operators.joins import lookup, union_all
from spokehouse.operators.upsert import differences

# For each curated table, its natural key and the column that a preview shows beside it.
_PREVIEWED = {
    "dim_stations": ("station_id", "station_name"),
    "dim_bikes": ("bike_id", "bike_type"),
    "dim_users": ("user_id", "region"),
    "fact_rentals": ("rental_id", "channel"),
}


def curated_row_counts(star: Star) -> DataFrame:
    """All and current rows of each table. Every fact is current."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            (
                F.count_if("is_current")
                if "is_current" in table.columns
                else F.count("*")
            ).alias("current_rows"),
        )
        for name, table in star.tables().items()
    )


def orphan_counts(star: Star) -> DataFrame:
    """How many facts name a rider, bike or start station that has no current version.

    The facts are read once, and counted per id before they meet the dimensions.
    """
    checks = {
        "orphan_rentals_no_user": ("user_id", star.users.select("user_id")),
        "orphan_rentals_no_bike": ("bike_id", star.bikes.select("bike_id")),
        "orphan_rentals_no_start_station": (
            "start_station_id",
            star.stations.select("station_id"),
        ),
    }
    pair = ["id", "check_name"]
    known = union_all(
        ids.withColumn("check_name", F.lit(name)).toDF(*pair)
        for name, (_, ids) in checks.items()
    )
    named = star.fact_rentals.select(
        *(F.col(column).alias(name) for name, (column, _) in checks.items())
    )
    used = (
        named.unpivot([], list(checks), "check_name", "id")
        .dropna()
        .groupBy(*pair)
        .count()
    )
    orphans = lookup(used, known, pair, "left_anti")
    violations = (
        F.sum(F.when(F.col("check_name") == name, F.col("count"))).alias(name)
        for name in checks
    )
    return (
        orphans.agg(*violations)
        .fillna(0)
        .unpivot([], list(checks), "check_name", "violations")
    )


def _history_faults(versions: DataFrame, dimension: Dimension) -> dict[str, DataFrame]:
    successor = F.lead("valid_from").over(
        Window.partitionBy(dimension.feed.key).orderBy("valid_from")
    )
    joins_up = "valid_to <=> successor AND is_current <=> (successor IS NULL) AND NOT (valid_from <=> successor)"
    return {
        "broken_periods": versions.withColumn("successor", successor).filter(
            f"NOT ({joins_up})"
        ),
        "shared_surrogate_keys": versions.groupBy(dimension.surrogate_key)
        .count()
        .filter("count > 1"),
    }


def _fact_faults(star: Star) -> dict[str, DataFrame]:
    facts = star.fact_rentals
    faults = {
        "repeated_rentals": facts.groupBy("rental_id").count().filter("count > 1"),
        "wrong_scores": with_score(
            facts.withColumnRenamed("anomaly_score", "stored")
        ).filter("anomaly_score != stored"),
    }
    for link, (id_column, dimension) in LINKS.items():
        versions = star.tables()[dimension.name].select(
            dimension.surrogate_key, dimension.feed.key
        )
        used = facts.select(link, id_column).filter(F.isnotnull(link)).distinct()
        faults[f"unresolved_{link}"] = used.join(
            versions.toDF(*used.columns), used.columns, "left_anti"
        )
    return faults


def integrity_violations(star: Star) -> DataFrame:
    """Count breaches of what the jobs guarantee about the stored tables. Unlike orphans, all must be 0.

    A key's versions meet without gap or overlap and only the last is current; surrogate keys and rental ids
    are unique; a fact's surrogate keys name versions of its own ids; and its score is the number of its flags.
    """
    faults = {
        dimension.name: _history_faults(star.tables()[dimension.name], dimension)
        for dimension in DIMENSIONS
    }
    return union_all(
        rows.agg(
            F.lit(f"{table}_{check}").alias("check_name"),
            F.count("*").alias("violations"),
        )
        for table, found in {**faults, "fact_rentals": _fact_faults(star)}.items()
        for check, rows in found.items()
    )


def fact_discrepancies(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """The stored facts that are ``STALE``, the expected ones that are ``MISSING``, and the ``DIFFERENT`` pairs."""
    compared = [name for name in FACT_SCHEMA if name not in STAMPS]
    return differences(
        stored.select(*compared), expected.select(*compared), ["rental_id"]
    ).selectExpr(
        "rental_id",
        "CASE WHEN new IS NULL THEN 'STALE' WHEN old IS NULL THEN 'MISSING' ELSE 'DIFFERENT' END AS finding",
        "changed_columns AS differing_columns",
        "old.price AS stored_price",
        "new.price AS expected_price",
        "old.anomaly_score AS stored_score",
        "new.anomaly_score AS expected_score",
    )


def preview(star: Star, rows: int = 3) -> DataFrame:
    """The ``rows`` current rows with the smallest keys from each table, so that samples are repeatable."""
    current = Star(star.stations, star.bikes, star.users, star.fact_rentals).tables()

    def sample(name: str, key: str, detail: str) -> DataFrame:
        shown = current[name].selectExpr(
            f"{key} AS natural_key", f"{detail} AS detail", "_source_file"
        )
        first = (
            shown.orderBy("natural_key")
            .limit(rows)
            .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
        )
        numbered = first.select(F.posexplode("rows"))
        return numbered.select(
            F.lit(name).alias("table_name"),
            (F.col("pos") + 1).alias("sample_no"),
            "col.*",
        )

    return union_all(sample(name, *columns) for name, columns in _PREVIEWED.items())
