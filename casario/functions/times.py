"""Column expressions for local timestamps (``timestamp_ntz``). All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_dt_interval,
    substring,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

# Java regexes for the parts of an ISO timestamp. Calendar validation is left to the cast.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to the timestamp."""
    return timestamp - _epoch()


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing the timestamp. Indices never decrease over time."""
    return floor(since_epoch(timestamp).cast("long") / seconds)


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a local timestamp as UTC. Needed for watermarks, which do not support ``timestamp_ntz``."""
    return timestamp_seconds(since_epoch(timestamp).cast("decimal(20,6)"))


def to_local_time(instant: Column) -> Column:
    """Convert an instant back to a local timestamp; the inverse of ``to_utc_instant``."""
    return _epoch() + make_dt_interval(
        secs=unix_micros(instant).cast("decimal(20,0)") / 1_000_000
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits. Return null for any other input."""
    is_iso = text.rlike(rf"\A{DATE_PATTERN}T{TIME_PATTERN}(?:\.[0-9]{{1,6}})?\z")
    return when(is_iso, text.try_cast("timestamp_ntz"))


def format_run_id(started_at: Column | str) -> Column:
    """Format a run's start time as its ID, ``yyyy-MM-ddTHH-mm-ss``, so that IDs sort chronologically."""
    timestamp = col(started_at) if isinstance(started_at, str) else started_at
    return translate(substring(timestamp.cast("string"), 1, 19), " :", "T-")
