"""Calendar attributes and UTC timestamp conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    day,
    lit,
    month,
    quarter,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
    weekofyear,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a `timestamp_ntz` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def iso_text(timestamp: Column | str) -> Column:
    """Format `timestamp` as an ISO-8601 string in UTC, such as `2025-01-05T16:00:11.396388+00:00`."""
    formatted = translate(to_utc_timestamp_ntz(timestamp).cast("string"), " ", "T")
    return concat(formatted, lit("+00:00"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return trunc(date, "week").alias("week_start")


def month_start(date: Column | str) -> Column:
    """Return the first day of the month containing `date`."""
    return trunc(date, "month").alias("month_start")


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes for `date`.

    `week` is the ISO week while `year` is the calendar year: 2024-12-30 is week 1 of year 2024.
    """
    return {
        "date_key": (year(date) * 10_000 + month(date) * 100 + day(date)).cast(
            "bigint"
        ),
        "day": day(date),
        "day_name": date_format(date, "EEEE"),
        "week": weekofyear(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "quarter": quarter(date),
        "year": year(date),
    }
