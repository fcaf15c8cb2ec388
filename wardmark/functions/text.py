"""String cleaning, plus strict and truncating conversions from a numeric district ID to a geoid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    format_string,
    raise_error,
    regexp_replace,
    size,
    sort_array,
    when,
)

_OUTER_WHITE_SPACE = r"(?U)\A\s+|\s+\z"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def join_distinct_values(text: Column) -> Column:
    """Aggregate the distinct values into a sorted, comma-separated string, or null if there are none."""
    values = collect_set(text)
    return when(size(values) > 0, array_join(sort_array(values), ","))


def geoid_checked(number: Column) -> Column:
    """Cast a whole number to an integer string (101.0 becomes "101"). A fractional or missing ID fails the job."""
    integer_id = number.try_cast("bigint")
    return when(integer_id == number, integer_id.cast("string")).otherwise(
        _raise_invalid_id(number)
    )


def geoid_truncated(number: Column) -> Column:
    """Truncate a number toward zero and cast it to an integer string. A missing ID fails the job."""
    return coalesce(number.try_cast("bigint").cast("string"), _raise_invalid_id(number))


def _raise_invalid_id(number: Column) -> Column:
    return raise_error(
        format_string("District id is missing or not a whole number: %s", number)
    )
