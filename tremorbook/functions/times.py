"""Conversions between TIMESTAMP_NTZ values in UTC, epoch offsets and ISO-8601 strings.

Spark's ``unix_micros``, ``timestamp_micros`` and ``date_trunc`` go through the session time zone,
which shifts values and loses the hour skipped by daylight saving. Interval arithmetic on
TIMESTAMP_NTZ avoids both problems.
"""

from datetime import UTC, date, datetime

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# The first and last microsecond of the years 1 to 9999.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_OFFSET_PATTERN = r"Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))(?:{_OFFSET_PATTERN})?\z"
)


def timestamp_literal(moment: datetime) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal in UTC. Naive values are assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def date_literal(day: date) -> str:
    """Format a date as a DATE literal."""
    return f"DATE '{day.isoformat()}'"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) div {_MICROSECOND})"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(_EPOCH, timestamp)


def epoch_millis(timestamp: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_div(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; null outside the years 1 to 9999."""
    in_range = f"{micros} BETWEEN {_MIN_EPOCH_MICROS} AND {_MAX_EPOCH_MICROS}"
    return f"IF({in_range}, {_EPOCH} + {micros} * {_MICROSECOND}, NULL)"


def from_epoch_millis(millis: str) -> str:
    """Convert integer epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return from_epoch_micros(f"try_multiply({millis}, 1000L)")


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"({timestamp} - pmod({epoch_micros(timestamp)}, {MICROS_PER_HOUR}) * {_MICROSECOND})"


def iso_local_part(text: str) -> str:
    """Strip the UTC offset from an ISO-8601 string; any other format yields an empty string.

    Spark's cast alone is too lenient: it accepts a bare year, and assumes today for a bare time.
    """
    return f"regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 1)"


def iso_to_epoch_micros(text: str, local_part: str) -> str:
    """Convert ISO-8601 text to epoch microseconds, given its ``iso_local_part``; null if invalid."""
    offset = f"rpad(replace(substr({text}, length({local_part}) + 1), ':', ''), 5, '0')"
    abs_minutes = f"try_cast(substr({offset}, 2, 2) AS INT) * 60 + try_cast(right({offset}, 2) AS INT)"
    offset_minutes = (
        f"IF(length({text}) <= length({local_part}) + 1, 0, "
        f"IF(startswith({offset}, '-'), -1, 1) * ({abs_minutes}))"
    )
    local_micros = epoch_micros(f"try_cast({local_part} AS TIMESTAMP_NTZ)")
    return f"({local_micros} - {offset_minutes} * {60 * MICROS_PER_SECOND}L)"
