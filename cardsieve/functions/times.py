"""Calendar keys and time features.

Timestamps are wall-clock values (``timestamp_ntz``), independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format for CSV files, and month format for filters and partition names.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONTH_FORMAT = "MM-yyyy"

TIME_FEATURES = ("tx_hour", "tx_weekday", "tx_is_weekend", "tx_is_night")
SATURDAY = 5
LAST_NIGHT_HOUR = 6

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def month_key(timestamp: Column | str) -> Column:
    """Format the month as ``MM-yyyy``.

    This key does not sort chronologically; use :func:`month_start` for grouping and sorting.
    """
    return F.date_format(F.to_date(timestamp), MONTH_FORMAT)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_number_to_date(month_index: Column) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return F.add_months(F.lit("0000-01-01").cast("date"), month_index.cast("int"))


def epoch_days(timestamp: Column | str) -> Column:
    """Return days since 1970-01-01."""
    return F.unix_date(F.to_date(timestamp))


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since 1970-01-01 00:00."""
    return epoch_days(timestamp).cast("long") * 24 + F.hour(timestamp)


def epoch_micros(name: str) -> Column:
    """Return microseconds since the epoch. ``unix_micros`` would apply the session time zone."""
    since_midnight = F.col(name) - F.to_date(name).cast("timestamp_ntz")
    return epoch_days(name).cast("long") * MICROS_PER_DAY + (
        since_midnight * MICROS_PER_SECOND
    ).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. A cast would apply the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_interval(seconds: int) -> Column:
    """Build a day-time interval for timestamp arithmetic and duration comparisons."""
    return F.make_dt_interval(secs=F.lit(seconds))


def is_at_or_after(start: str) -> Column:
    """Return whether ``tx_datetime`` is at or after ``start``, an ISO date or timestamp."""
    return F.col("tx_datetime") >= F.lit(start).cast("timestamp_ntz")


def time_features(timestamp: Column) -> dict[str, Column]:
    """Derive hour (0-23), weekday (Monday is 0) and 0/1 flags for weekend and night (hours 0-6)."""
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    is_weekend = weekday >= SATURDAY
    is_night = hour <= LAST_NIGHT_HOUR
    return dict(
        zip(
            TIME_FEATURES, [hour, weekday, is_weekend.cast("int"), is_night.cast("int")]
        )
    )
