"""Strict parsers for raw strings from cameras and device files. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platetrace.settings import PLACEHOLDER_PLATES

# Validate with a regex first, since Spark's casts also accept other formats, 'NaN' and hexadecimal.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMESTAMP_LENGTH = 19
_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_time(text: Column) -> Column:
    """Parse a valid leading ``yyyy-MM-dd HH:mm:ss`` timestamp, ignoring trailing characters."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, _TIMESTAMP_LENGTH).try_cast("timestamp"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point, exponent and surrounding spaces."""
    # A failed cast throws internally, which is expensive, so only matching strings are cast.
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def is_placeholder(plate: Column) -> Column:
    """Return whether the value exactly matches an unread-plate placeholder; null for null input."""
    return plate.isin(*PLACEHOLDER_PLATES)


def has_plate(plate: Column) -> Column:
    """Return whether the camera read a plate. The result is never null."""
    return plate.isNotNull() & ~is_placeholder(plate)
