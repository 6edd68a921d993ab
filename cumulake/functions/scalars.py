"""Scalar expressions on report rows.

Dates derived from ``Last_Update`` are UTC dates whatever the session time
zone: :func:`utc_date` counts whole days since the epoch from the instant's
microseconds instead of formatting it in the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal from a ``datetime.date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(str(value)))


def coordinates_key(lat: Column | str = "Lat", lon: Column | str = "Long_") -> Column:
    """Latitude and longitude joined by a comma, skipping nulls.

    One null gives the other number alone and two nulls give ``''``; the
    result is never null.  Numbers print as Spark casts doubles to text
    (``10.5``, ``-1.0``, ``1.0E-4``).
    """
    return F.concat_ws(",", _col(lat).cast("string"), _col(lon).cast("string"))


def place_label(province: Column | str = "Province_State", country: Column | str = "Country_Region") -> Column:
    """The province, or the country when the province is null."""
    return F.coalesce(_col(province), _col(country))


def utc_date(ts: Column | str = "Last_Update") -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def update_date(ts: Column | str = "Last_Update") -> Column:
    """Alias of :func:`utc_date`: the day a row was last updated."""
    return utc_date(ts)


def cutoff_date(as_of: dt.date | str | Column, days: int) -> Column:
    """``as_of`` minus ``days`` days."""
    base = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return F.date_sub(base, int(days))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    # dayofweek: Sunday=1 .. Saturday=7, so Monday gives 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def report_date_from_name(file_name: Column | str = "file_name") -> Column:
    """The ``MM-DD-YYYY`` report date at the start of a report file name, or null."""
    text = F.regexp_extract(_col(file_name), r"(\d{2}-\d{2}-\d{4})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "MM-dd-yyyy")


def report_labels(d: Column | str) -> tuple[Column, Column]:
    """The ``MM-DD-YYYY`` report name stem and the year folder of a report date."""
    d = _col(d)
    return F.date_format(d, "MM-dd-yyyy"), F.year(d)
