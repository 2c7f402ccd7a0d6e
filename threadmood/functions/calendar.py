"""UTC date and time helpers, computed from epoch seconds to avoid the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("hour", "day", "week", "month")

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
_FIRST_MONDAY_EPOCH = 4 * DAY

# Valid epoch seconds: 0001-01-01 00:00:00 through 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range to avoid failing the job."""
    return F.timestamp_seconds(
        F.when(epoch_seconds.between(*_EPOCH_RANGE), epoch_seconds)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / HOUR).cast("int")


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm``."""
    minute = (F.pmod(F.unix_seconds(timestamp), F.lit(HOUR)) / MINUTE).cast("int")
    return F.concat(
        _pad_two_digits(utc_hour(timestamp)), F.lit(":"), _pad_two_digits(minute)
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def bucket_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if grain == "month":
        first_day = F.trunc(utc_date(timestamp), "month")
        return F.timestamp_seconds(F.unix_date(first_day).cast("long") * DAY)
    seconds = F.unix_seconds(timestamp)
    bucket_size = {"hour": HOUR, "day": DAY, "week": WEEK}[grain]
    return F.timestamp_seconds(
        seconds - F.pmod(seconds - _FIRST_MONDAY_EPOCH, F.lit(bucket_size))
    )


def bucket_label(start: Column | str, grain: Column | str) -> Column:
    """Format a bucket's start as ``yyyy-MM-dd HH:mm:ss`` for hours, otherwise ``yyyy-MM-dd``.

    ``grain`` is a grain name or a column of grain names. Labels sort chronologically.
    """
    date = utc_date(start).cast("string")
    date_and_time = F.concat(
        date, F.lit(" "), _pad_two_digits(utc_hour(start)), F.lit(":00:00")
    )
    return F.when(F.lit(grain) == "hour", date_and_time).otherwise(date)


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
