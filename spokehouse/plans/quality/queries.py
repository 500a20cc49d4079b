"""Data quality checks and profiling for the raw feeds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from spokehouse.feeds import BIKES, LINEAGE_SCHEMA, RENTALS, USERS, Feed
from spokehouse.functions import formats
from spokehouse.layers import quality
from spokehouse.sources.inputs import Inputs


def _apply_field_check(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    check: Callable[[str], Column],
    **fields: str
) -> DataFrame:
    """Apply ``check`` to a feed's raw rows. ``fields`` maps each result column name to the field to check."""
    result_cols = (check(field).alias(alias) for alias, field in fields.items())
    return (
        Inputs(spark, folder)
        .raw(feed)
        .select(feed.key, *fields.values(), *result_cols, *LINEAGE_SCHEMA)
    )


def check_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each raw email address matches the strict format."""
    return _apply_field_check(spark, folder, USERS, formats.is_email, email_ok="email")


def check_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each raw phone number has a plausible number of digits."""
    return _apply_field_check(spark, folder, USERS, formats.is_phone, phone_ok="phone")


def check_gps(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each raw start and end position is a valid GPS coordinate."""
    return _apply_field_check(
        spark,
        folder,
        RENTALS,
        formats.is_position,
        start_gps_ok="start_gps",
        end_gps_ok="end_gps",
    )


def check_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each raw battery level is a valid percentage."""
    return _apply_field_check(
        spark, folder, BIKES, formats.is_percentage, battery_ok="battery_level"
    )


def safe_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that cast successfully in each numeric, date and timestamp field."""
    return quality.union_feed_reports(
        Inputs(spark, folder).raw_tables(), quality.conversion_losses
    )


def all_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw row with all of its rule violations, not just the first."""
    return quality.union_feed_reports(
        Inputs(spark, folder).raw_tables(), quality.row_errors
    )


def load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, changed, unchanged and invalid records, duplicates and rows with a missing key per load."""
    return quality.union_feed_reports(
        Inputs(spark, folder).raw_tables(), quality.load_outcomes
    )


def approx_raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw field for missing values, padding, length and approximate distinct count."""
    return quality.union_feed_reports(
        Inputs(spark, folder).raw_tables(), quality.field_profile
    )


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each raw table."""
    return quality.union_feed_reports(
        Inputs(spark, folder).raw_tables(), quality.row_count
    )
