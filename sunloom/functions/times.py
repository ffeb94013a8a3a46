"""UTC timestamp parsing and calendar keys.

Keys are computed with epoch arithmetic rather than ``date_trunc`` or ``to_date``, which use
the session time zone and would silently shift hours and days on a cluster set to local time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_extract,
    rpad,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from sunloom.functions import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000

DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_DATE_WIDTH = len("2025-01-31")
_MINUTE_WIDTH = len("2025-01-31T09:00")


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator; return null for any other input.

    A UTC offset is applied if present; otherwise the timestamp is assumed to be in UTC.
    """
    text = as_column(text)
    suffix = _suffix_after_minutes(text)
    # Spark only parses an offset if the seconds field is present.
    normalized = concat(
        substring(text, 1, _MINUTE_WIDTH),
        when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        when(suffix.rlike("[Z+-]"), "").otherwise("Z"),
    )
    is_iso = text.rlike(rf"^{DATE_PATTERN}[T ]{_CLOCK_PATTERN}{_OFFSET_PATTERN}?\z")
    # Fast paths: the two most common formats skip splitting the string and searching for an offset.
    prefix_pattern = rf"^{DATE_PATTERN}[T ]\d\d:\d\d"
    return (
        when(
            (octet_length(text) == _MINUTE_WIDTH) & text.rlike(prefix_pattern),
            concat(text, lit(":00Z")),
        )
        .when(text.rlike(rf"{prefix_pattern}:\d\d{_OFFSET_PATTERN}\z"), text)
        .when(is_iso, normalized)
        .try_cast("timestamp_ltz")
    )


def parse_local_date(text: ColumnOrName) -> Column:
    """Extract the local date from a string accepted by ``parse_utc``, without time zone conversion."""
    return substring(text, 1, _DATE_WIDTH).try_cast("date")


def written_offset(text: ColumnOrName) -> Column:
    """Extract the UTC offset, formatted like ``+02:00``, from a string accepted by ``parse_utc``; null if absent."""
    offset = regexp_extract(_suffix_after_minutes(text), _OFFSET_PATTERN, 0)
    compact_offset = rpad(translate(offset, "Z:", "+"), 5, "0")
    return when(
        offset != "",
        concat_ws(
            ":", substring(compact_offset, 1, 3), substring(compact_offset, 4, 2)
        ),
    )


def _suffix_after_minutes(text: ColumnOrName) -> Column:
    return substr(text, lit(_MINUTE_WIDTH + 1))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format; return null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def to_epoch_hour(instant: ColumnOrName) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(instant) / HOUR_SECONDS)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_seconds(as_column(epoch_hour) * HOUR_SECONDS)


def floor_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(instant))


def hour_of_day(instant: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(to_epoch_hour(instant), 24).cast("int")


def hour_label(instant: ColumnOrName) -> Column:
    """Format the UTC hour of day as a zero-padded two-digit string."""
    return lpad(hour_of_day(instant).cast("string"), 2, "0")


def to_epoch_day(instant: ColumnOrName) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(instant) / DAY_SECONDS).cast("int")


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_epoch_day(instant))


def day_start(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)


def week_start(instant: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(instant)
    return date_sub(day, weekday(day))


def add_hours(instant: ColumnOrName, hours: Column | int) -> Column:
    """Add an exact number of hours to a timestamp, regardless of daylight saving transitions."""
    shift_micros = lit(hours).cast("long") * (HOUR_SECONDS * MICROS_PER_SECOND)
    return timestamp_micros(unix_micros(instant) + shift_micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
