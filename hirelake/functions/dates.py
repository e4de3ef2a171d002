"""Date parsing and UTC calendar fields, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lower,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

from hirelake.functions.common import ColumnOrName, map_lookup

SECOND_MICROS = 1_000_000
DAY_MICROS = 86_400 * SECOND_MICROS

# Number of days in each unit of a French relative date.
DAYS_PER_UNIT = {"jour": 1, "semaine": 7, "mois": 30, "an": 365}
RELATIVE_MARKER = "il y a"

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d?:\d\d?:\d\d?"
_YEAR_FIRST_PATTERN = (
    rf"{_YEAR}-\d\d?-\d\d?(?:[T ]{_TIME}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?)?"
)
_DAY_FIRST_PATTERN = rf"\d\d?/\d\d?/{_YEAR}(?: {_TIME})?"
_ISO_TIME = r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?"
_ISO_PATTERN = rf"\A({_YEAR})-?(\d\d)-?(\d\d){_ISO_TIME}\z"


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a TIMESTAMP_NTZ."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def utc_month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(to_utc_date(timestamp), "month")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """An instant like `2025-06-01T08:30:00Z`."""
    return _format_utc(timestamp, "$1-$2-$3T$4:$5:$6Z")


def format_file_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC for file names, e.g. `20250601_083000`."""
    return _format_utc(timestamp, "$1$2$3_$4$5$6")


def utc_midnight(day: ColumnOrName) -> Column:
    return timestamp_micros(unix_date(day).cast("bigint") * DAY_MICROS)


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any time or zone. Return null if it is missing or invalid."""
    return regexp_extract(text, rf"\A{_YEAR}-\d\d-\d\d", 0).try_cast("date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse year-month-day or day/month/year with an optional time, assuming UTC unless a zone is given.

    Return null for unsupported formats and invalid dates.
    """
    matched = regexp_extract(
        text, rf"\A(?:{_YEAR_FIRST_PATTERN}|{_DAY_FIRST_PATTERN})\z", 0
    )
    year_first = regexp_replace(matched, r"\A(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    with_time = regexp_replace(year_first, r"\A[\d-]+\z", "$0 0:0:0")
    with_zone = regexp_replace(with_time, r"\A[\d-]+[T ][\d:.]+\z", "$0Z")
    return with_zone.try_cast("timestamp")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 calendar date with an optional time and zone (default UTC). Return null if invalid."""
    # Zero-pad the time components to fill in missing ones; only the last two digits of each are kept.
    padded = regexp_replace(
        regexp_extract(text, _ISO_PATTERN, 0),
        _ISO_PATTERN,
        "$1-$2-$3T00$4:00$5:00$6.$7\\0$8",
    )
    normalised = regexp_replace(padded, r"(?<=[T:])00(?=\d\d)", "")
    return regexp_replace(normalised, r"\.\d+\z", "$0Z").try_cast("timestamp")


def parse_relative_timestamp(
    text: ColumnOrName, reference_time: ColumnOrName
) -> Column:
    """Resolve a French "il y a 2 semaines" against the moment it was read; null for other texts."""
    pattern = rf"{RELATIVE_MARKER} (\d{{1,3}}) ({'|'.join(DAYS_PER_UNIT)})"
    lowered = lower(text)
    count, unit = (regexp_extract(lowered, pattern, group) for group in (1, 2))
    days = count.try_cast("bigint") * map_lookup(unit, DAYS_PER_UNIT)
    return timestamp_micros(unix_micros(reference_time) - days * DAY_MICROS)


def _format_utc(timestamp: ColumnOrName, template: str) -> Column:
    # Avoid `date_format`: it converts through the session time zone, which skips an hour when DST starts.
    return regexp_replace(
        to_utc_ntz(timestamp).cast("string"),
        r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+).*",
        template,
    )
