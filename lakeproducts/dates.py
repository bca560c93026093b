"""Date and time helpers for job parameters."""

from datetime import UTC, date, datetime


def validate_iso_date(date_str: str) -> str:
    """Validate and return a yyyy-MM-dd date. This format is required for string comparisons."""
    try:
        is_valid = date.fromisoformat(date_str).isoformat() == date_str
    except (TypeError, ValueError):
        is_valid = False
    if not is_valid:
        raise ValueError(f"expected a day like 2026-09-23, got {date_str!r}")
    return date_str


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching all timestamps in the lake."""
    return as_utc(datetime.now(UTC))
