"""UTC timestamp, date and month helpers that are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampType

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DATETIME_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal, which allows Parquet predicate pushdown."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month. Months are kept as dates until formatted for output."""
    return F.trunc(utc_day(timestamp), "month")


def format_month(month: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(month, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(first_month: Column, last_month: Column) -> Column:
    """Return an array of month start dates from ``first_month`` to ``last_month``, inclusive."""
    return F.sequence(first_month, last_month, F.expr("interval 1 month"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Unlike timestamp subtraction, this is unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_instant(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[(T| )hh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]]`` as a timestamp, or return null if invalid.

    The zone defaults to UTC and the time to midnight. Spark's built-in cast is too lenient
    (it accepts ``2025`` and ``2025-1-1``) and would apply the session time zone.
    """
    trimmed = F.trim(text)
    has_time = F.length(trimmed) > len("YYYY-MM-DD")
    offset = F.right(trimmed, F.lit(len("+hh:mm")))
    has_offset = has_time & F.left(offset, F.lit(1)).isin("+", "-")
    local_datetime = F.when(
        has_time, F.regexp_extract(trimmed, r"^.{11}[\d:.]+", 0)
    ).otherwise(F.concat(trimmed, F.lit("T00:00:00")))
    offset_minutes = F.when(
        has_offset, offset.try_cast("interval hour to minute").cast("long")
    ).otherwise(0)
    micros = F.unix_micros(F.concat(local_datetime, F.lit("Z")).try_cast("timestamp"))
    return F.when(
        trimmed.rlike(_ISO_DATETIME_PATTERN),
        F.timestamp_micros(micros - offset_minutes * 60_000_000),
    )


def to_utc_timestamp(value: Column, data_type: DataType) -> Column:
    """Convert a string, date, timezone-naive timestamp or epoch nanoseconds to a UTC timestamp."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, LongType):
        return F.timestamp_micros(
            F.call_function("div", value - F.pmod(value, 1000), F.lit(1000))
        )
    return parse_instant(value.cast("string"))


@dataclass(frozen=True)
class Period:
    """A range of UTC dates from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must end after it starts: {self.start} to {self.end}"
            )

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def last_month(self) -> date:
        return (self.end - timedelta(days=1)).replace(day=1)

    @property
    def month_count(self) -> int:
        return (
            (self.last_month.year - self.start.year) * 12
            + self.last_month.month
            - self.start.month
            + 1
        )

    def is_ahead(self, timestamp_col: str) -> Column:
        """Return true if the timestamp is before the start of the period."""
        return F.col(timestamp_col) < utc_midnight(self.start)

    def is_past(self, timestamp_col: str) -> Column:
        """Return true if the timestamp is at or after the end of the period."""
        return F.col(timestamp_col) >= utc_midnight(self.end)

    def contains(self, timestamp_col: str) -> Column:
        """Return true if the timestamp is within the period, or null if the timestamp is null."""
        return ~(self.is_ahead(timestamp_col) | self.is_past(timestamp_col))


STUDY_PERIOD = Period(date(2025, 1, 1), date(2026, 3, 1))


def month_period(month: str) -> Period:
    """Return the period covering a ``YYYY-MM`` month."""
    start = date.fromisoformat(f"{month}-01")
    return Period(start, (start + timedelta(days=31)).replace(day=1))
