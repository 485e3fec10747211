"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def local_date(timestamp: Column, time_zone: Column) -> Column:
    """Return the local date of a timestamp in an IANA time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_date(text: Column) -> Column:
    """Parse a date strictly as yyyy-MM-dd, returning null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp without time zone strictly as yyyy-MM-dd HH:mm:ss, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. A UTC offset is required to avoid ambiguity."""
    is_instant = text.rlike(
        rf"^{_DATE_PATTERN}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
    )
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(is_instant, with_seconds.try_cast("timestamp"))


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss. `date_format` would shift times in a DST gap of the session time zone."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
