"""Strict parsers for dates, times and numbers stored as strings.

Spark's casts are too permissive (``1e3``, ``2024-1-5``, tabs), so a regex validates the format
first. Leading and trailing spaces are allowed. Invalid values become null and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_TIME_PATTERN = r"\A *(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *\z"


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def is_whole_number(text: Column) -> Column:
    """Check for an integer value: true for ``28`` and ``28.0``, false for ``28.5``."""
    return text.rlike(_INTEGER_PATTERN)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number, rounding half away from zero to the scale of ``decimal_type``."""
    return F.when(is_number(text), text.try_cast(decimal_type))


def parse_int(text: Column) -> Column:
    """Parse a number as an integer, rounding rather than truncating."""
    return F.when(is_number(text), text.try_cast("decimal(10,0)").try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Validate and trim an ``HH:mm:ss`` time. It stays a string, which sorts chronologically."""
    return F.when(text.rlike(_TIME_PATTERN), F.trim(text))


def parse(text: Column, field_type: str) -> Column:
    """Parse a string as ``date``, ``time``, ``int`` or ``decimal(p,s)``."""
    parsers = {"date": parse_date, "time": parse_time, "int": parse_int}
    if field_type in parsers:
        return parsers[field_type](text)
    return parse_decimal(text, field_type)
