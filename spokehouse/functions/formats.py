"""Strict format validators for raw strings. Each returns false rather than null for a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.casts import parse_leading_number
from spokehouse.functions.geo import measured_point, is_valid_point
from spokehouse.functions.logic import is_true
from spokehouse.functions.text import WHITESPACE_PATTERN, extract_digits, matches

# Matches a well-formed email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def is_email(column: str) -> Column:
    return is_true(
        matches(F.col(column), WHITESPACE_PATTERN + EMAIL_PATTERN + WHITESPACE_PATTERN)
    )


def is_phone(column: str) -> Column:
    """Check for ten digits, or eleven with a leading 1, ignoring non-digit characters."""
    return is_true(matches(extract_digits(F.col(column)), "1?[0-9]{10}"))


def is_position(column: str) -> Column:
    return is_true(is_valid_point(measured_point(column)))


def is_percentage(column: str) -> Column:
    return is_true(parse_leading_number(F.col(column)).between(0, 100))
