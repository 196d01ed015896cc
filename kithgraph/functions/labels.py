"""Column expressions that format typed values for the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, concat, lit, transform, translate


def format_id_list(ids: Column) -> Column:
    """Format an array as ``id,id,id``, or as an empty string if it is empty."""
    return array_join(ids.cast("array<string>"), ",")


def join_fields(separator: str, *fields: Column) -> Column:
    """Concatenate fields without quoting. Nulls become empty strings to preserve field positions."""
    return array_join(array(*(field.cast("string") for field in fields)), separator, "")


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return translate(text, "\r\n", "  ")


def format_friend_labels(friends: Column) -> Column:
    """Format an array of structs with ``first_name`` and ``state`` as ``[name:state,name:state]``."""
    labels = transform(
        friends, lambda friend: join_fields(":", friend.first_name, friend.state)
    )
    return concat(lit("["), array_join(labels, ","), lit("]"))
