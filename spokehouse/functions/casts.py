"""Safe casts from raw strings that return null on invalid input.

Spark's built-in casts are too lenient for feed data (they parse ``2024`` and ``2024-01-05 approx`` as dates),
so each cast is guarded by a regex for the exact formats it accepts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.text import WHITESPACE_PATTERN, matches

_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"[eE][+-]?[0-9]+"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_UTC_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def to_number(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero. Return null for non-numeric input or on overflow."""
    value = F.trim(text)
    # Treat tiny values as 0: rescaling 1e-99999999 would compute a power of ten with 100 million digits.
    scientific = F.when(F.abs(value.try_cast("double")) < 1e-40, "0").otherwise(value)
    number = F.when(matches(value, _MANTISSA), value).when(
        matches(value, _MANTISSA + _EXPONENT), scientific
    )
    return number.try_cast(f"decimal({precision},{scale})")


def to_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``dd-MMM-yyyy`` format."""
    value = F.trim(text)
    return (
        F.when(matches(value, _ISO_DATE), value.try_cast("date"))
        .when(
            matches(value, "[0-9]{2}/[0-9]{2}/" + _YEAR),
            F.try_to_date(value, "MM/dd/yyyy"),
        )
        .when(
            matches(value, "[0-9]{2}-[A-Za-z]{3}-" + _YEAR),
            F.try_to_date(value, "dd-MMM-yyyy"),
        )
    )


def to_time(text: Column) -> Column:
    """Parse an ISO 8601 date with an optional time as ``timestamp_ntz``. Any UTC offset is ignored."""
    value = F.trim(text)
    local_time = F.when(matches(value, f"{_ISO_DATE}(?:{_TIME_OF_DAY})?"), value).when(
        matches(value, _ISO_DATE + _TIME_OF_DAY + _UTC_OFFSET),
        F.regexp_replace(value, _UTC_OFFSET + r"\z", ""),
    )
    return local_time.try_cast("timestamp_ntz")


def parse_leading_number(text: Column) -> Column:
    """Parse the numeric prefix of a string as a double, so ``85%`` gives 85. Values that overflow become infinite."""
    pattern = rf"\A{WHITESPACE_PATTERN}({_MANTISSA}(?:{_EXPONENT})?)"
    return F.regexp_extract(text, pattern, 1).try_cast("double")
