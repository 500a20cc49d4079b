"""Queries that return the data visible to each role and staff login."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.layers import governance, staff_kpis
from spokehouse.layers.dimensions import DIM_STATIONS, DIM_USERS, VALIDITY_PERIOD_SCHEMA
from spokehouse.layers.facts import with_zone
from spokehouse.layers.star import publish
from spokehouse.plans.context import AS_OF, load_snapshot


def mask_user_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rider's email address and phone number, masked per role."""
    return governance.apply_masks_per_role(
        load_snapshot(spark, folder).users.select("user_id", "email", "phone")
    )


def mask_rental_gps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rental's start and end positions, masked per role."""
    return governance.apply_masks_per_role(
        load_snapshot(spark, folder).rentals.select("rental_id", "start_gps", "end_gps")
    )


def rentals_for_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rentals visible to each login."""
    snapshot = load_snapshot(spark, folder)
    rentals_with_zone = with_zone(
        snapshot.rentals, snapshot.stations, name="start_city_zone"
    )
    projected = rentals_with_zone.select(
        "rental_id", "start_station_id", "start_city_zone", "start_time", "price"
    )
    return governance.rows_per_login_by_zone(
        projected, snapshot.inputs.role_mapping(), "start_city_zone"
    )


def stations_for_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station versions visible to each login, with coordinates hidden from field staff."""
    snapshot = load_snapshot(spark, folder)
    versions = snapshot.history(DIM_STATIONS).versions.select(
        *DIM_STATIONS.attributes, *VALIDITY_PERIOD_SCHEMA
    )
    return governance.rows_per_login_by_zone(versions, snapshot.inputs.role_mapping())


def users_for_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rider versions visible to each login, with contact data masked for its role."""
    snapshot = load_snapshot(spark, folder)
    versions = snapshot.history(DIM_USERS).versions.select(
        *DIM_USERS.attributes, *VALIDITY_PERIOD_SCHEMA
    )
    return governance.rows_per_login_by_region(versions, snapshot.inputs.role_mapping())


def governed_rentals_full(
    spark: SparkSession, folder: str, login: str | None = None
) -> DataFrame:
    """Return the denormalized rental view for every login.

    Also publishes the tables and views for ``login`` (by default the session user) as ``governed_<name>``.
    """
    snapshot = load_snapshot(spark, folder)
    role_mapping = snapshot.inputs.role_mapping()
    publish(
        governance.apply_access_policies(
            snapshot.star, governance.get_grant(role_mapping, login)
        ),
        snapshot.as_of,
        prefix="governed_",
    )
    return governance.rentals_full_per_login(snapshot.star.rentals_full, role_mapping)


def governed_kpis(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the headline KPIs over the rows visible to each login."""
    snapshot = load_snapshot(spark, folder, as_of)
    return staff_kpis.kpis_by_login(
        snapshot.star, snapshot.inputs.role_mapping(), as_of
    )
