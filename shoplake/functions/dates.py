"""Date and timestamp helpers. All expressions are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the warehouse's storage convention."""
    return to_naive_utc(datetime.now(UTC))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(moment).isoformat(sep=' ')}'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    moment = F.timestamp_add("SECOND", seconds, timestamp_ntz_literal(EPOCH))
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), moment)


def date_key(moment: Column | str) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    return month_key(moment) * 100 + F.dayofmonth(moment)


def month_key(moment: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(moment) * 100 + F.month(moment)


def to_date_key(day: date) -> int:
    """Return the ``date_key`` for a Python date."""
    return month_key_of(day) * 100 + day.day


def month_key_of(day: date) -> int:
    """Return the ``month_key`` for a Python date."""
    return day.year * 100 + day.month


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), F.to_date(moment).cast("timestamp_ntz")
    )


def is_date_in(column: str, dates: Iterable[date]) -> Column:
    """Return whether the column's date is in ``dates``; false for null."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(
        f"`{column}` IS NOT NULL AND to_date(`{column}`) IN ({date_literals})"
        if date_literals
        else "false"
    )


def is_timestamp_in(moment: Column, timestamps: Iterable[datetime]) -> Column:
    """Return whether ``moment`` is in ``timestamps``."""
    return moment.isin([timestamp_ntz_literal(ts) for ts in timestamps])


def days_until(day: date, moment: Column | str) -> Column:
    """Return the number of days from the date of ``moment`` to ``day``."""
    return F.datediff(F.lit(day), F.to_date(moment))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
