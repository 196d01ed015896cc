"""Age, birthday and UTC date expressions, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    lit,
    make_date,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)


def to_micros(interval: timedelta) -> int:
    return interval // timedelta(microseconds=1)


def age_on(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``, which is negative for a future birth date.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    birth_month_day = month(birth_date) * 100 + dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def next_birthday(birth_date: Column | str, as_of: date) -> Column:
    """Return the first birthday on or after ``as_of``; 29 February maps to 1 March in non-leap years."""

    def get_birthday_in_year(year: int) -> Column:
        month_start = make_date(lit(year), month(birth_date), lit(1))
        return date_add(month_start, dayofmonth(birth_date) - 1)

    birthday = get_birthday_in_year(as_of.year)
    return when(birthday >= lit(as_of), birthday).otherwise(
        get_birthday_in_year(as_of.year + 1)
    )


def _floor_micros(timestamp: Column | str, interval: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(interval)))


def utc_floor(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned ``interval``."""
    return timestamp_micros(_floor_micros(timestamp, interval))


def utc_date(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    return date_from_unix_date(
        (_floor_micros(timestamp, day) / to_micros(day)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")
