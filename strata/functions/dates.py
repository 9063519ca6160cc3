"""Date and time expressions: creation dates of posts, weekday names, request bounds and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A creation time is readable when it starts with a calendar date followed by nothing, 'T' or a space.
LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[T ])"
STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def event_date(text: Column) -> Column:
    """Date written at the start of an ISO-like timestamp string, ignoring any offset.

    ``2024-01-01T23:00:00-03:00`` gives 2024-01-01: the date as written, not shifted to UTC.
    Empty, malformed or impossible values give null.
    """
    lead = F.regexp_extract(text, LEADING_DATE, 1)
    return F.when(lead != "", F.try_to_date(lead, "yyyy-MM-dd"))


def strict_date(text: Column) -> Column:
    """Date of a string that is exactly ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(STRICT_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def weekday_name(date: Column) -> Column:
    """Three-letter English weekday name, ``Mon`` to ``Sun``; null for a null date."""
    return F.date_format(date, "E")


def parse_instant(text: Column) -> Column:
    """Instant of an ISO-8601 timestamp string with a ``Z`` or numeric offset; null otherwise.

    Strings without an explicit zone are not instants and give null.
    """
    zoned = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(zoned, F.try_to_timestamp(text))


def request_bounds(anchor: Column, start_days: int, end_days: int) -> tuple[Column, Column]:
    """Shift a run date into a request range: ``(-1, 0)`` for prices, ``(0, 7)`` for weather."""
    return F.date_add(anchor, start_days), F.date_add(anchor, end_days)


def day_start(date: Column) -> Column:
    """Midnight UTC at the start of ``date`` as a timestamp (session time zone must be UTC)."""
    return F.to_timestamp(date)


def iso_label(ts: Column) -> Column:
    """Request time label ``yyyy-MM-ddTHH:mm:ss.00Z``; the ``.00Z`` suffix is literal."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'.00Z'")


def ds_label(date: Column) -> Column:
    """Run label ``yyyy-MM-dd``."""
    return F.date_format(date, "yyyy-MM-dd")


def ds_nodash_label(date: Column) -> Column:
    """Run label ``yyyyMMdd``, used in file names."""
    return F.date_format(date, "yyyyMMdd")
