"""Event-time parsing and rendering.

Every function here is independent of ``spark.sql.session.timeZone``: wall-clock times are
handled as ``timestamp_ntz`` and converted to instants only with an explicit zone. Rendering
goes through ``cast(... AS STRING)`` on the zone-less value, never ``date_format``, which
routes through the session zone and moves times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow._cols import ColumnOrName, col

# The accepted event-time text: a date, 'T' or one space, a time with hour 00-23, and an
# optional fraction of 1 to 6 digits, with nothing before or after. ``\z`` (not ``$``) so that
# a trailing newline is rejected.
EVENT_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?\z"
)


def parse_event_time(text: ColumnOrName) -> Column:
    """Event-time text to a wall-clock ``timestamp_ntz``, microseconds kept.

    Text of any other shape, or naming no real calendar time (2023-02-30), gives null and
    never an error. The shape guard matters: a bare cast would accept a year alone, drop a
    zone offset silently and read ``now`` as the current time.
    """
    c = col(text)
    return F.when(c.rlike(EVENT_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def wall_clock_to_instant(wall_clock: ColumnOrName, zone: str = "UTC") -> Column:
    """Read a ``timestamp_ntz`` wall-clock time in ``zone`` and return the instant.

    The wall clock is first moved to UTC with ``convert_timezone`` (zone-less arithmetic on
    both sides), then its fields become microseconds since the epoch. Nothing goes through the
    session zone, so a time in a daylight-saving gap of the session zone is not moved.
    """
    n = col(wall_clock)
    if zone.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        n = F.convert_timezone(F.lit(zone), F.lit("UTC"), n)
    days = F.unix_date(n.cast("date")).cast("bigint")
    minutes = F.hour(n).cast("bigint") * 60 + F.minute(n).cast("bigint")
    second_micros = (F.date_part(F.lit("SECOND"), n) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_micros(days * 86_400_000_000 + minutes * 60_000_000 + second_micros)


def iso_event_time(wall_clock: ColumnOrName) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus '.' and the fraction without trailing zeros (none for a
    whole second): the form change messages carry."""
    return F.replace(col(wall_clock).cast("string"), F.lit(" "), F.lit("T"))


def format_event_time(wall_clock: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` with always six fraction digits: the staged-file form.

    ``cast`` renders 19 characters plus an optional fraction with trailing zeros removed; the
    fraction is padded back to six digits.
    """
    s = col(wall_clock).cast("string")
    fraction = F.coalesce(F.substring(s, 21, 6), F.lit(""))
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(fraction, 6, "0"))


def utc_date(instant: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, computed from epoch microseconds (no session
    zone)."""
    days = F.floor(F.unix_micros(col(instant)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
