"""Column expressions for wall-clock timestamps.

Meters record local time without a time zone. These functions use `timestamp_ntz` throughout, so
results do not depend on the session time zone or daylight saving transitions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column

# Matches only the format yyyy-MM-dd HH:mm:ss. Year 0 is not a valid calendar year.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

SATURDAY = 5
HOURS_PER_WEEK = 7 * 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Candidate date formats for inference, in order of preference.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")

_MINUTES_PATTERN = r":[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_TIME_OF_DAY_PATTERN = rf"(?:(?:[01]\d|2[0-3]){_MINUTES_PATTERN}|(?:0[1-9]|1[0-2]){_MINUTES_PATTERN} [AP]M)"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp, returning null for other formats or invalid values."""
    text = column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_with_format(text: ColumnOrName, date_format: str) -> Column:
    """Parse a timestamp using one of the `DATE_FORMATS`, returning null if it is invalid.

    The date must be followed by a space or T, then HH:mm, optional seconds with up to six decimals,
    and an optional " AM" or " PM". Field widths and case are strict; time zones are not accepted.
    """
    text = column(text)

    def extract_int(start: int, length: int = 2) -> Column:
        return F.substring(text, start + 1, length).try_cast("int")

    year, month, day = (
        extract_int(date_format.index(part), len(part)) for part in ("yyyy", "MM", "dd")
    )
    hour_from_12h = extract_int(11) % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    hour = F.when(text.endswith("M"), hour_from_12h).otherwise(extract_int(11))
    seconds = F.regexp_extract(text, r"\A.{16}:([\d.]+)", 1).try_cast("decimal(8,6)")
    timestamp = F.try_make_timestamp_ntz(
        year, month, day, hour, extract_int(14), F.zeroifnull(seconds)
    )
    date_pattern = re.sub("[yMd]", "[0-9]", date_format)
    return F.when(
        text.rlike(rf"\A{date_pattern}[ T]{_TIME_OF_DAY_PATTERN}\z") & (year > 0),
        timestamp,
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed wall-clock seconds from `start` to `end` as a double."""
    return (column(end) - column(start)).cast("decimal(20,6)").cast("double")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday. Returns false for null."""
    return F.coalesce(F.weekday(column(timestamp)) >= SATURDAY, F.lit(False))


def week_of_month(timestamp: ColumnOrName) -> Column:
    """Return 1 for days 1 to 7, 2 for days 8 to 14, and so on up to 5. Unrelated to ISO weeks."""
    return F.ceil(F.dayofmonth(column(timestamp)) / 7).cast("int")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(column(timestamp).cast("date"), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour without `date_trunc`, which converts through the session time zone."""
    timestamp = column(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert to whole wall-clock seconds since 1970-01-01, for timestamp arithmetic."""
    return (column(timestamp) - F.expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of `to_epoch_seconds`."""
    return F.expr(_EPOCH) + column(seconds).cast("interval second")


def days_spanned(start_seconds: Column, end_seconds: Column) -> Column:
    """Return the epoch days covered by an inclusive `to_epoch_seconds` range, in order."""
    start_day, end_day = (
        F.floor(seconds / SECONDS_PER_DAY) for seconds in (start_seconds, end_seconds)
    )
    return F.sequence(start_day, end_day)


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(column(timestamp)) * 24 + F.hour(column(timestamp))
