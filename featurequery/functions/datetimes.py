"""Parse and format ISO 8601 date-times independently of the session time zone.

The accepted format is ``YYYY-MM-DDThh:mm[:ss[.fraction]]`` followed by nothing (UTC), ``Z`` or an offset
``(+|-)hh[:mm[:ss]]`` of up to 18 hours. A ``[Region]`` after the zone is ignored, and fractions are truncated
to microseconds. ``T24:00:00Z`` is the next midnight and ``T23:59:60Z`` is clamped to second 59. Spark's built-in
cast rejects some of these forms and accepts strings that are not instants, such as a time without a date.
"""

import re

import numpy as np

from featurequery.functions.sqltext import let

# Capture groups: date, hour, minute, second, fraction, and the offset's sign, hours, minutes and seconds.
_DATETIME_PATTERN = (
    r"(\d{4}-\d\d-\d\d)[Tt]([01]\d|2[0-3]|24(?=:00:00[Zz])):([0-5]\d)"
    r"(?::([0-5]\d|(?<=23:59:)60(?=[Zz]))(?:\.(\d{1,9}))?)?"
    r"(?:(?:[Zz]|([-+])(0\d|1[0-7]|18(?![:0]*[1-9]))(?::([0-5]\d)(?::([0-5]\d))?)?)(?:\[[^\[\]\s]+\])?)?"
)


def parse_timestamp(text: str) -> str:
    """Parse a date-time string into a timestamp; null if it is invalid."""
    pattern = rf"r'\A{_DATETIME_PATTERN}\z'"
    timestamp = let(
        "field",
        f"split(regexp_replace({text}, {pattern}, '$1,$2,$3,0$4,$5,$6,0$7,0$8,0$9'), ',')",
        """timestamp_micros(int(rpad(field[4], 6, '0')) + 1000000 * (
               86400L * unix_date(try_cast(field[0] AS DATE))
               + 3600 * int(field[1]) + 60 * int(field[2]) + least(int(field[3]), 59)
               + IF(field[5] = '-', 1, -1) * (3600 * int(field[6]) + 60 * int(field[7]) + int(field[8]))))""",
    )
    return f"IF({text} RLIKE {pattern}, {timestamp}, NULL)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as a UTC date-time string with microsecond precision."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"concat(replace(date_format({utc_ntz}, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), ' ', 'T'), 'Z')"


def timestamp_literal(text: str) -> str:
    """Build a timestamp constant that supports predicate pushdown. Raises ``ValueError`` for an invalid date-time."""
    match = re.fullmatch(_DATETIME_PATTERN, text, re.ASCII)
    if not match:
        raise ValueError(f"{text!r} is not a date-time")
    date, hour, minute, second, fraction, sign, *offset = match.groups("0")
    midnight_epoch = int(np.datetime64(date, "s").astype(np.int64))
    seconds_of_day = 3600 * int(hour) + 60 * int(minute) + min(int(second), 59)
    offset_seconds = sum(
        unit * int(part) for unit, part in zip((3600, 60, 1), offset)
    ) * (-1 if sign == "-" else 1)
    return f"timestamp_micros({(midnight_epoch + seconds_of_day - offset_seconds) * 1_000_000 + int(fraction.ljust(6, '0')[:6])}L)"
