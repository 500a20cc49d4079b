"""Row filters and column masks by staff role.

Managers and analysts see every row. Field staff (``OPS``) see the stations of their zone, the rentals that
start there and the riders of their region. Any other role sees none of these; bikes are open to all.

These functions shape what each reader is served. They are no substitute for access control on the files.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.masks import (
    ANALYST,
    MANAGER,
    OPS,
    mask_coordinate,
    mask_email,
    mask_phone,
    mask_position,
)
from spokehouse.layers.star import StarSchema
from spokehouse.layers.views import END_COLUMNS, RIDER_COLUMNS
from spokehouse.operators.joins import lookup_join

ROLES = (MANAGER, ANALYST, OPS)
UNRESTRICTED_ROLES = (MANAGER, ANALYST)

COLUMN_MASKS: dict[str, Callable[[str, Column], Column]] = {
    "email": mask_email,
    "phone": mask_phone,
    "start_gps": mask_position,
    "end_gps": mask_position,
    "latitude": mask_coordinate,
    "longitude": mask_coordinate,
    "start_lat": mask_coordinate,
    "start_lon": mask_coordinate,
}


class Grant(NamedTuple):
    """One login's row of the role mapping. The defaults are those of a login that is not listed."""

    role_type: str | None = None
    mapped_region: str | None = None
    mapped_zone: str | None = None


def get_grant(mapping: DataFrame, login: str | None = None) -> Grant:
    """Look up a login, by default the session's own user."""
    wanted = F.current_user() if login is None else F.lit(login)
    return Grant(
        *mapping.filter(F.col("login") == wanted).select(*Grant._fields).first() or ()
    )


def is_unrestricted() -> Column:
    return F.col("role_type").isin(*UNRESTRICTED_ROLES)


def apply_masks(rows: DataFrame, role: Column) -> DataFrame:
    """Mask whichever sensitive columns ``rows`` has."""
    present = COLUMN_MASKS.keys() & set(rows.columns)
    return rows.withColumns({name: COLUMN_MASKS[name](name, role) for name in present})


def apply_masks_per_role(rows: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Every row once per role, as that role would see it."""
    per_role = rows.select(F.explode(F.lit(list(roles))).alias("role_type"), "*")
    return apply_masks(per_role, F.col("role_type"))


def apply_access_policies(star: StarSchema, grant: Grant) -> StarSchema:
    """The tables as one login sees them. Every view built on the result inherits the policies.

    The grant enters the plan as constants, so its filters reach the scans and a manager pays nothing.
    """
    role, region, zone = (F.lit(value).cast("string") for value in grant)
    stations = star.dim_stations
    users = star.dim_users
    facts = star.fact_rentals
    if grant.role_type not in UNRESTRICTED_ROLES:
        in_zone = (role == OPS) & (F.col("city_zone") == zone)
        stations = stations.filter(in_zone)
        users = users.filter((role == OPS) & (F.col("region") == region))
        own_stations = star.stations.filter(in_zone).selectExpr(
            "station_id AS start_station_id"
        )
        facts = lookup_join(facts, own_stations, ["start_station_id"], "left_semi")
    return StarSchema(
        apply_masks(stations, role),
        star.dim_bikes,
        apply_masks(users, role),
        apply_masks(facts, role),
    )


def _join_authorized_logins(
    rows: DataFrame, mapping: DataFrame, area: str, mapped_area: str
) -> DataFrame:
    """Join each row to the logins that may see it.

    A row is offered to two audiences, the unrestricted roles and the field staff of its area, which makes
    the policy an equality join that only produces rows to be kept.
    """
    everywhere = F.lit("*")

    def only_in(name: str) -> Column:
        return F.concat(F.lit("="), name)

    audience = F.when(is_unrestricted(), everywhere).when(
        F.col("role_type") == OPS, only_in(mapped_area)
    )
    offered = rows.withColumn(
        "_audience", F.explode(F.array(everywhere, only_in(area)))
    )
    return lookup_join(
        offered, mapping.withColumn("_audience", audience), ["_audience"], "inner"
    ).drop("_audience")


def rows_per_login_by_zone(
    rows: DataFrame, mapping: DataFrame, zone: str = "city_zone"
) -> DataFrame:
    """Every row once per login that may see its zone, masked for that login."""
    readers = _join_authorized_logins(rows, mapping, zone, "mapped_zone")
    return apply_masks(readers, F.col("role_type")).selectExpr("login", *rows.columns)


def rows_per_login_by_region(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every row once per login that may see its region, masked for that login."""
    readers = _join_authorized_logins(rows, mapping, "region", "mapped_region")
    return apply_masks(readers, F.col("role_type")).selectExpr("login", *rows.columns)


def rentals_full_per_login(full: DataFrame, mapping: DataFrame) -> DataFrame:
    """The wide rental view of every login at once.

    Each login's rows equal the view over its :func:`governed_star`, but the dimensions are joined only once:
    what a row filter would have kept out of a join is blanked afterwards.
    """
    masked = apply_masks(
        _join_authorized_logins(full, mapping, "start_city_zone", "mapped_zone"),
        F.col("role_type"),
    )
    sees_rider = is_unrestricted() | (F.col("region") == F.col("mapped_region"))
    sees_end = is_unrestricted() | (F.col("end_city_zone") == F.col("mapped_zone"))
    visible = dict.fromkeys(RIDER_COLUMNS, sees_rider) | dict.fromkeys(
        END_COLUMNS, sees_end
    )
    blanked = masked.withColumns(
        {name: F.when(seen, F.col(name)) for name, seen in visible.items()}
    )
    return blanked.selectExpr("login", *full.columns)
