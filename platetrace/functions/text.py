"""String formats that downstream consumers of the key/value tables expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp formats for keys and cells. Flow and companion keys use different minute formats.
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
FLOW_MINUTE_FORMAT = "yyyy-MM-dd-HH-mm"
COMPANION_MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

# Enough decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "%.325f"


def device_minute_key(device_id: Column, timestamp: Column) -> Column:
    """Build the row key of a flow cell, such as ``B-2024-01-01-10-00``."""
    return F.concat(device_id, F.lit("-"), F.date_format(timestamp, FLOW_MINUTE_FORMAT))


def decimal_text(number: Column) -> Column:
    """Format a double losslessly as a decimal string, without scientific notation.

    The minus sign in an exponent such as ``5.0E-4`` would be mistaken for a field separator.
    """
    text = number.cast("string")
    fixed_point = F.regexp_replace(
        F.format_string(_FULL_PRECISION_FORMAT, number), r"(?<!\.)0+$", ""
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def concat_fields(separator: str, *fields: Column) -> Column:
    """Concatenate fields, replacing nulls with empty strings to preserve field positions."""
    return F.concat_ws(separator, *(F.coalesce(field, F.lit("")) for field in fields))
