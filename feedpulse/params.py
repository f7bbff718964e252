"""Parsing of the date and instant parameters that queries take."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone


def as_date(value: date | datetime | str) -> date:
    """A calendar date from a ``date``, a ``datetime`` or ``'YYYY-MM-DD'`` text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def as_instant(value: datetime | str) -> datetime:
    """A UTC-aware instant; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def day_start(day: date) -> datetime:
    """00:00 UTC of ``day`` as an aware instant."""
    return datetime.combine(day, time(0), tzinfo=timezone.utc)


def day_range(first: date, last: date) -> tuple[datetime, datetime]:
    """Half-open instant range covering the UTC dates ``first`` to ``last`` inclusive."""
    return day_start(first), day_start(last + timedelta(days=1))


def bucket_floor(instant: datetime, minutes: int = 15) -> datetime:
    """Start of the ``minutes``-long bucket, aligned to UTC midnight, holding ``instant``."""
    instant = as_instant(instant)
    midnight = day_start(instant.date())
    step = timedelta(minutes=minutes)
    return midnight + ((instant - midnight) // step) * step
