"""String cleaning functions. Trimming removes spaces only; tabs and other whitespace are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches zero or more Unicode whitespace characters, including no-break spaces and byte order marks.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x{FEFF}]*"

# Values parsed as true in a yes/no field.
TRUE_VALUES = ("Y", "YES", "TRUE", "1")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_not_blank(text: Column | str) -> Column:
    """Check that a string is not null, empty or all spaces. Never returns null."""
    return F.isnotnull(text) & (F.trim(text) != "")


def upper_case(text: Column) -> Column:
    return F.upper(F.trim(text))


def lower_case(text: Column) -> Column:
    return F.lower(F.trim(text))


def title_case(text: Column) -> Column:
    """Capitalize each word and lowercase the rest. Avoids ``initcap``, which would turn sharp s (U+00DF) into Ss."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(F.split(F.trim(text), " "), capitalize), " ")


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def yes_or_no(text: Column) -> Column:
    """Parse a yes/no field: true for ``TRUE_VALUES`` (case-insensitive), false for other text, null for null."""
    return upper_case(text).isin(*TRUE_VALUES)


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")
