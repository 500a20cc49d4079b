"""Role-based column masking. Managers see full values, analysts partial values, and other roles a placeholder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.geo import exact_point
from spokehouse.functions.text import extract_digits

# Staff role names, as they appear in the role mapping.
MANAGER = "MANAGER"
ANALYST = "ANALYST"
OPS = "OPS"

# Placeholders for masked values.
MASKED_TEXT = "****"
MASKED_POSITION = "0.000000,0.000000"


def _mask_by_role(
    column: str, role: Column, partial_value: Column, placeholder: str
) -> Column:
    return (
        F.when(role == MANAGER, F.col(column))
        .when(role == ANALYST, partial_value)
        .otherwise(placeholder)
    )


def mask_email(column: str, role: Column) -> Column:
    """Mask an email address. Analysts see the first character and the domain."""
    domain = F.split_part(column, F.lit("@"), F.lit(2))
    partial_value = F.concat(
        F.substring(column, 1, 1), F.lit(f"{MASKED_TEXT}@"), domain
    )
    return _mask_by_role(column, role, partial_value, MASKED_TEXT)


def mask_phone(column: str, role: Column) -> Column:
    """Mask a phone number. Analysts see the last four digits."""
    partial_value = F.concat(
        F.lit(MASKED_TEXT), F.substring(extract_digits(F.col(column)), -4, 4)
    )
    return _mask_by_role(column, role, partial_value, MASKED_TEXT)


def mask_position(column: str, role: Column) -> Column:
    """Mask a GPS position. Analysts see two decimal places, a precision of about one kilometre."""
    coarse_point = exact_point(column, precision=12, scale=2)
    partial_value = F.concat(
        coarse_point.lat.cast("string"), F.lit(","), coarse_point.lon.cast("string")
    )
    return _mask_by_role(column, role, partial_value, MASKED_POSITION)


def mask_coordinate(column: str, role: Column) -> Column:
    """Mask a station's latitude or longitude with zero for all roles except managers and analysts."""
    return F.when(role.isin(MANAGER, ANALYST), F.col(column)).otherwise(
        F.lit(0).cast("decimal(10,6)")
    )
