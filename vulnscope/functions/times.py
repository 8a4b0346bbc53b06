"""Time conversions to the reporting zone.

Every stored time is a wall clock of the reporting zone (``timestamp_ntz``).
The conversions below use only zone-free arithmetic, so they do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnscope.config import LOCAL_UTC_OFFSET_MINUTES
from vulnscope.functions.text import strip_ws

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ISO-8601 extended form: date, optional time (hour, minutes, seconds and a
# fraction of any length), optional zone (``Z`` is rewritten to +00:00 first).
ISO_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)



def instant_to_local(ts: Column, offset_minutes: int = LOCAL_UTC_OFFSET_MINUTES) -> Column:
    """A ``timestamp`` instant as the wall clock of the reporting zone."""
    micros = F.unix_micros(ts) + F.lit(offset_minutes * 60_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def iso_prepare(text: Column) -> Column:
    """Stripped ISO-8601 text ready for the cast, or null when it is not ISO.

    The cast needs seconds, so ``21:30Z`` becomes ``21:30:00Z``.
    """
    return iso_pad(strip_ws(text))


def iso_pad(s: Column) -> Column:
    """:func:`iso_prepare` for text that is already stripped.  ``s`` is read
    several times: pass a column, not an expression, over many rows."""
    padded = F.when(
        (F.length(s) >= 16) & (F.substring(s, 17, 1) != ":"),
        F.concat(F.substring(s, 1, 16), F.lit(":00"), F.substring(s, 17, 64)),
    ).otherwise(s)
    return F.when(s.rlike(ISO_PATTERN), padded)


def iso_prepared_to_local(prepared: Column, offset_minutes: int = LOCAL_UTC_OFFSET_MINUTES) -> Column:
    """Wall clock of the reporting zone for text from :func:`iso_prepare`.

    Spark's own timestamp cast parses: an instant when a zone is given, a UTC
    wall clock otherwise.
    """
    zone_part = F.substring(prepared, 11, 64)
    has_zone = zone_part.contains("+") | zone_part.contains("-") | zone_part.endswith("Z")
    as_instant = instant_to_local(prepared.try_cast("timestamp"), offset_minutes)
    as_utc_wall = F.timestamp_add("MINUTE", F.lit(offset_minutes), prepared.try_cast("timestamp_ntz"))
    return F.when(has_zone, as_instant).otherwise(as_utc_wall)


def parse_iso_local(text: Column, offset_minutes: int = LOCAL_UTC_OFFSET_MINUTES) -> Column:
    """Parse ISO-8601 text into the reporting zone's wall clock.

    No zone means UTC; a date alone means midnight UTC.  Anything that is not
    a valid ISO time (``now``, ``n/a``, ``31/12/2025``, 30 February) is null.
    In a projection over many rows, compute :func:`iso_prepare` as its own
    column first: the text is then read once instead of once per branch.
    """
    return iso_prepared_to_local(iso_prepare(text), offset_minutes)


def local_date(ts: Column) -> Column:
    """Calendar date of a reporting-zone wall clock."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds (fractional) between two wall clocks."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def ntz_literal(value) -> Column:
    """A wall-clock literal (``datetime``, ``date`` or ISO text) as ``timestamp_ntz``.

    Goes through text, so no zone is applied.  A Column passes through.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A date literal (``date``, ``datetime`` or ISO text) as ``date``."""
    if isinstance(value, Column):
        return F.to_date(value)
    text = value.date().isoformat() if hasattr(value, "hour") else str(value)[:10]
    return F.lit(text).cast("date")


def timestamp_hours(start: Column, end: Column) -> Column:
    """Elapsed hours (fractional) between two wall clocks."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def wall_clock_text(ts: Column) -> Column:
    """A wall clock (``timestamp_ntz``) as ``yyyy-MM-ddTHH:mm:ss.ffffff``.

    Built from the zone-free text cast (``yyyy-MM-dd HH:mm:ss`` plus a
    fraction with trailing zeros trimmed).  ``date_format`` would convert the
    wall clock through the session time zone, which moves times that fall in
    a daylight-saving gap of that zone and so changes content-derived ids.
    """
    text = ts.cast("string")
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d+)$", 1), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction)
