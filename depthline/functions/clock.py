"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone.

Timestamps are passed as column names or SQL expressions.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def period_index(timestamp: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from the epoch."""
    return F.expr(f"{_floor_micros_sql(timestamp, period_micros)} div {period_micros}")


def period_start(timestamp: str, period_micros: int, origin: str = "0") -> Column:
    """Floor `timestamp` to the start of its period, aligned to `origin` (epoch microseconds)."""
    return F.expr(
        f"timestamp_micros({_floor_micros_sql(timestamp, period_micros, origin)})"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(timestamp, DAY_MICROS)} div {DAY_MICROS}))"
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def is_after_day(timestamp_col: str, day: date) -> Column:
    """Return a filter for timestamps after the UTC `day` that supports Parquet predicate pushdown."""
    return F.col(timestamp_col) >= utc_midnight(day + timedelta(days=1))


def day_label(timestamp: str) -> Column:
    """Format the UTC date as a chart label, such as "Jan 05"."""
    day = utc_day(timestamp)
    return F.concat(F.monthname(day), F.lit(" "), _zero_pad(F.dayofmonth(day), 2))


def format_iso_time(timestamp: str) -> Column:
    """Format as ISO 8601 (2024-01-31T09:05:00+00:00), with fractional seconds only if nonzero."""
    hour = F.pmod(period_index(timestamp, HOUR_MICROS), F.lit(24))
    minute = F.pmod(period_index(timestamp, MINUTE_MICROS), F.lit(60))
    second = F.pmod(period_index(timestamp, SECOND_MICROS), F.lit(60))
    microsecond = F.pmod(F.unix_micros(timestamp), F.lit(SECOND_MICROS))
    return F.concat(
        utc_day(timestamp).cast("string"),
        F.lit("T"),
        F.concat_ws(
            ":", _zero_pad(hour, 2), _zero_pad(minute, 2), _zero_pad(second, 2)
        ),
        F.when(
            microsecond > 0, F.concat(F.lit("."), _zero_pad(microsecond, 6))
        ).otherwise(""),
        F.lit("+00:00"),
    )


def _floor_micros_sql(timestamp: str, period_micros: int, origin: str = "0") -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}) - {origin}, {period_micros}))"


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
