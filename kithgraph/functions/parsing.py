"""Column expressions that parse text export fields without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, rtrim, split, when

# A decimal integer in ASCII digits, with an optional sign and padding spaces.
_ID_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# M/d/yyyy. Year 0000 is rejected because the calendar has no year 0.
_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split an unquoted line into fields, ignoring trailing separators."""
    return split(rtrim(line, lit(separator)), "\\" + separator)


def split_list_items(text: Column) -> Column:
    """Split a comma-separated list, returning null if it is empty or contains only commas."""
    return split(nullif(rtrim(text, lit(",")), lit("")), ",")


def parse_id(text: Column) -> Column:
    """Parse a 64-bit user id, or return null if invalid. ``007`` and ``+7`` parse as 7; ``7.0`` is invalid."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date, or return null if it is malformed or not a valid calendar date."""
    return when(
        text.rlike(_DATE_PATTERN),
        regexp_replace(text, _DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )
