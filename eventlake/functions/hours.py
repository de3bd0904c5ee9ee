"""Batch hours: parsing hour bounds and naming their archive files.

A batch hour is a zoneless ``datetime`` at the start of an hour. Bounds can be
given as ``datetime`` objects or as strings such as ``"2024-03-10 14"``,
``"2024-03-10T14:00"`` or ``"2024-03-10"`` (hour 0).
"""

from __future__ import annotations

from datetime import datetime, timedelta

HourLike = "datetime | str"


def to_hour(value) -> datetime:
    """Parse a bound into a naive datetime truncated to the hour."""
    if isinstance(value, datetime):
        ts = value.replace(tzinfo=None)
    else:
        text = str(value).strip().replace("T", " ")
        if len(text) == 10:
            text += " 00"
        if len(text) == 13:
            text += ":00"
        ts = datetime.fromisoformat(text)
    return ts.replace(minute=0, second=0, microsecond=0)


def hours_between(start, end) -> list[datetime]:
    """Every batch hour from start to end, inclusive."""
    first, last = to_hour(start), to_hour(end)
    if last < first:
        raise ValueError(f"last hour {last} is before first hour {first}")
    out, h = [], first
    while h <= last:
        out.append(h)
        h += timedelta(hours=1)
    return out


def archive_file_name(hour: datetime) -> str:
    """Archive file name of a batch hour; the hour is not zero-padded."""
    return f"{hour:%Y-%m-%d}-{hour.hour}.json.gz"


def archive_file_names(start, end) -> list[str]:
    return [archive_file_name(h) for h in hours_between(start, end)]


def ntz_literal(hour: datetime) -> str:
    return f"TIMESTAMP_NTZ'{hour:%Y-%m-%d %H:%M:%S}'"
