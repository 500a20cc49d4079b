"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import integer_divide


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_second_index(timestamp: Column) -> Column:
    """Return the seconds since ``datetime.min``, truncating any fraction."""
    return (timestamp - timestamp_literal(datetime.min)).cast("long")


def to_hour_index(timestamp: Column) -> Column:
    """Return the whole hours since ``datetime.min``, so that differences count the hour boundaries crossed."""
    return integer_divide(to_second_index(timestamp), 3600)
