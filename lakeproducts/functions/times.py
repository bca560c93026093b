"""ISO 8601 and UTC timestamp helpers, independent of the session time zone and ANSI mode."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    overlay,
    raise_error,
    regexp_substr,
    translate,
    when,
)

from lakeproducts.dates import as_utc

SECONDS_PER_HOUR = 3600

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
_OFFSET_PATTERN = r"[+-]\d{2}:\d{2}"
_ISO_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal in UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date. Empty strings become null; invalid input fails the job."""
    return _raise_if_unparsed(
        text, when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC. Empty strings become null; invalid input fails the job.

    Date-only values default to midnight, and values without an offset are treated as UTC.
    """
    offset = regexp_substr(text, lit(_OFFSET_PATTERN)).try_cast(
        "interval hour to minute"
    )
    utc_ts = text.try_cast("timestamp_ntz") - coalesce(
        offset, expr("INTERVAL 0 MINUTES")
    )
    return _raise_if_unparsed(text, when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_ts))


def format_timestamp(timestamp: Column) -> Column:
    """A timestamp as ISO text with six decimals, like `2026-09-23T05:00:35.095000`."""
    # `date_format` would convert through the session time zone and shift times in its DST gaps.
    text = translate(timestamp.cast("string"), " ", "T")
    return overlay(lit("0000-00-00T00:00:00.000000"), text, 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def _raise_if_unparsed(text: Column, parsed: Column) -> Column:
    parse_error = raise_error(concat(lit("not an ISO date or timestamp: "), text))
    return when(text != "", coalesce(parsed, parse_error))
