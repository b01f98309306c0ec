"""UTC date, hour and partition column helpers.

Spark's calendar functions depend on the session time zone. These use epoch arithmetic instead, so a
row lands in the same hourly partition regardless of which session writes it.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    try_make_timestamp,
    unix_date,
    unix_seconds,
)

PARTITION_COLUMNS = ("year", "month", "day", "hour")
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Makes Spark's JSON and CSV writers keep microseconds, which they truncate by default.
ISO_MICROS_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR_SECONDS), lit(24))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    epoch_seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return timestamp_seconds(epoch_seconds)


def hour_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Return zero-padded ``year``, ``month``, ``day`` and ``hour`` columns for ``withColumns``."""
    day = utc_day(timestamp)
    parts = (F.year(day), F.month(day), dayofmonth(day), utc_hour_of_day(timestamp))
    return {
        name: lpad(part.cast("string"), 4 if name == "year" else 2, "0")
        for name, part in zip(PARTITION_COLUMNS, parts)
    }


def partition_start_time() -> Column:
    """Return the start timestamp of a row's hourly partition, or null for the null partition."""
    year, month, day, hour = (col(name).try_cast("int") for name in PARTITION_COLUMNS)
    return try_make_timestamp(year, month, day, hour, lit(0), lit(0), lit("UTC"))
