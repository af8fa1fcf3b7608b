"""Lenient parsing of the rental time text.

Accepted, after trimming surrounding spaces: ``yyyy-MM-dd``, optionally
followed by a space or ``T`` and ``HH:mm``, ``HH:mm:ss`` or
``HH:mm:ss.fraction``, optionally followed by ``Z`` or an offset such as
``+02:00`` (converted to UTC). A bare date means midnight. Anything else,
including impossible dates such as 30 February, becomes NULL instead of
failing the job, so one bad row never stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """Timestamp from rental time text, NULL when the text is not an accepted form."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(TIME_TEXT_PATTERN), trimmed.try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, the fraction cut off."""
    return F.unix_timestamp(_col(ts))


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Signed, unrounded hours between two timestamps, each cut to whole seconds."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)
