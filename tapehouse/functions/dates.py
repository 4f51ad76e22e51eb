"""Date and time helpers. Business days are Monday to Friday; holidays are not excluded."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def previous_weekday(day: date) -> date:
    """Return the last weekday strictly before ``day``."""
    day -= timedelta(days=1)
    while day.weekday() >= _SATURDAY:
        day -= timedelta(days=1)
    return day


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` falls on Monday to Friday."""
    return F.weekday(day) < _SATURDAY


def count_weekdays(start_date: Column | str, end_date: Column | str) -> Column:
    """Count weekdays from ``start_date`` to ``end_date`` inclusive, without generating a date sequence."""
    start_weekday = F.weekday(start_date)
    end_weekday = F.weekday(end_date)
    whole_weeks = (F.datediff(end_date, start_date) + start_weekday - end_weekday) / 7
    weekdays_before_start = F.least(start_weekday, F.lit(_SATURDAY))
    return (
        whole_weeks * 5
        - weekdays_before_start
        + F.least(end_weekday + 1, F.lit(_SATURDAY))
    ).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour. Unlike ``date_trunc``, this ignores the session time zone."""
    return _with_minute(timestamp, F.lit(0))


def truncate_to_minute(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the minute, ignoring the session time zone."""
    return _with_minute(timestamp, F.minute(timestamp))


def _with_minute(timestamp: Column | str, minute: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        minute,
        F.lit(0),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` literal in UTC. Naive values are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` with the first matching fixed-width format, or return null if none matches.

    Signed years and year zero are rejected as invalid, although Spark's parser accepts them.
    """
    candidates = [
        F.when(F.length(text) == len(fmt), F.try_to_date(text, fmt)) for fmt in formats
    ]
    parsed = F.coalesce(*candidates)
    return F.when(F.year(parsed) >= 1, parsed)


def reporting_periods(year: Column | str, quarter: Column | str) -> Column:
    """Return the three periods a quarter rolls up into, such as ``['2023-Q1', '2023', 'all']``."""
    return F.array(
        F.format_string("%d-Q%d", year, quarter),
        F.format_string("%d", year),
        F.lit("all"),
    )
