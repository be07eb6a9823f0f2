"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schema import TIME_FORMAT

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``. Unlike a day interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_timestamp(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned time bucket."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(bucket_size)))
    )


def utc_hour(timestamp: Column | str) -> Column:
    return floor_timestamp(timestamp, HOUR)


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the bucket index of ``timestamp``, counted from the epoch. ``bucket_size`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given ``time_bucket_index``."""
    return F.timestamp_micros(bucket_index.cast("long") * to_micros(bucket_size))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def event_date() -> Column:
    """Return the UTC date of ``event_timestamp``."""
    return utc_date("event_timestamp").alias("event_date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    return microseconds / float(to_micros(SECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return micros_to_seconds(micros_between(start, end))


def parse_utc(text: Column) -> Column:
    """Parse a timestamp string in the producer format as UTC, returning null if it is invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{TIME_FORMAT}X"))
