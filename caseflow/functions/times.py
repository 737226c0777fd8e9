"""Expressions for wall-clock (``TIMESTAMP_NTZ``) timestamps. Every day has 24 hours in any session time zone."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


class TimestampFormat(NamedTuple):
    """A timestamp format: a datetime ``pattern`` with fixed-width fields and a ``shape`` regex that matches it."""

    pattern: str
    shape: str


# Timestamp formats used by the source. Year 0000 is invalid.
_YEAR = r"(?!0000)\d{4}"
_CLOCK = r"(?:0[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm]"
MONTH_FIRST = TimestampFormat("MM/dd/yyyy hh:mm:ss a", rf"\d\d/\d\d/{_YEAR} {_CLOCK}")
YEAR_FIRST = TimestampFormat("yyyy/MM/dd hh:mm:ss a", rf"{_YEAR}/\d\d/\d\d {_CLOCK}")
ISO = TimestampFormat(
    "yyyy-MM-dd'T'HH:mm:ss.SSS", rf"{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d"
)

# Expected format of each timestamp column. All of them also accept the ISO format.
COLUMN_FORMATS = {
    "opened": MONTH_FIRST,
    "closed": MONTH_FIRST,
    "updated": MONTH_FIRST,
    "data_as_of": YEAR_FIRST,
    "data_loaded_at": YEAR_FIRST,
}

# Preserves microsecond precision in JSON and CSV.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def matches_format(text: Column, fmt: TimestampFormat) -> Column:
    """Check whether ``text`` fully matches the format's regex. The date itself may still be invalid."""
    return text.rlike(rf"\A{fmt.shape}\z")


def parse_time(text: Column, fmt: TimestampFormat) -> Column:
    """Parse a timestamp in the 12-hour format ``fmt`` or the ISO format; null for any other input.

    The string is rearranged into ISO order and cast, which rejects invalid dates. This is twice as fast
    as pattern-based parsing and is independent of the time zone.
    """

    def extract_field(field: str) -> Column:
        return F.substring(text, fmt.pattern.index(field) + 1, len(field))

    date_str = F.concat_ws(
        "-", extract_field("yyyy"), extract_field("MM"), extract_field("dd")
    )
    hour = extract_field("hh").try_cast("int") % 12 + F.when(
        extract_field("a").isin("P", "p"), 12
    ).otherwise(0)
    iso_str = F.concat(
        date_str, F.lit("T"), hour.cast("string"), extract_field(":mm:ss")
    )
    return (
        F.when(matches_format(text, fmt), iso_str)
        .when(matches_format(text, ISO), text)
        .try_cast("timestamp_ntz")
    )


def starts_with_day(text: Column, fmt: TimestampFormat, day: dt.date) -> Column:
    """Build a prefix filter that matches every parseable timestamp on ``day`` and supports predicate pushdown."""
    year, month, day_of_month = day.isoformat().split("-")

    def format_date(pattern: str) -> str:
        return (
            pattern[: len("yyyy-MM-dd")]
            .replace("yyyy", year)
            .replace("MM", month)
            .replace("dd", day_of_month)
        )

    return text.startswith(format_date(fmt.pattern)) | text.startswith(
        format_date(ISO.pattern)
    )


def _interval_since_min_date(col_name: str) -> Column:
    return F.col(col_name) - timestamp_ntz_literal(dt.date.min)


def whole_seconds(col_name: str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return _interval_since_min_date(col_name).cast("bigint")


def micros(col_name: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return F.call_function(
        "div", _interval_since_min_date(col_name), F.lit(dt.timedelta(microseconds=1))
    )


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(col_name), F.to_date(col_name).cast("timestamp_ntz")
    )


def days_to_close() -> Column:
    """Return the calendar days from ``opened`` to ``closed``; negative if the close date is earlier."""
    return F.datediff("closed", "opened")


def hours_to_close() -> Column:
    """Return the hours from ``opened`` to ``closed``, with both truncated to whole seconds."""
    return (whole_seconds("closed") - whole_seconds("opened")) / 3600
