"""Calendar attributes of a date, shared by the date dimension and the reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_to_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: str) -> Column:
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def month_start(day: Column | str = "order_date") -> Column:
    return F.trunc(day, "month").alias("month_start")


def year_month(day: Column | str = "month_start") -> Column:
    """Format a date as ``yyyy-MM``. Formatting is slow, so group by :func:`month_start` first."""
    return F.date_format(day, "yyyy-MM").alias("year_month")


def year(day: Column | str = "order_date") -> Column:
    return F.year(day).alias("year")


def weekday_num(day: Column | str = "order_date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(day) + 1).alias("weekday_num")


def day_bit(day: str = "order_date") -> Column:
    """Return a bitmask with one bit set for the day of the month.

    A bitwise OR per customer and month gives that customer's distinct days. This allows exact
    order and customer counts from a single pre-aggregated shuffle.
    """
    return F.expr(f"shiftleft(1, dayofmonth({day}) - 1)")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
