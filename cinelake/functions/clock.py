"""Helpers for timezone-naive timestamps (``timestamp_ntz``) and timestamped names.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps near a DST transition. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.fields import as_column

SECONDS_PER_HOUR = 3600
SNAPSHOT_PREFIX = "json_data"

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(as_column(timestamp).cast("string"), 1, 19)


def parse_time(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; return null for other formats or invalid values."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return format_timestamp(timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return as_column(timestamp) + F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    return F.floor(
        seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
        / bucket_seconds
    )


def format_timestamped_name(prefix: str, timestamp: Column | str) -> Column:
    """Return ``<prefix>_yyyyMMddHHmmss``, the format of snapshot names and message keys."""
    return F.concat(
        F.lit(f"{prefix}_"), F.translate(format_timestamp(timestamp), "-: ", "")
    )


def snapshot_name(timestamp: Column | str) -> Column:
    """Return the name of the archive snapshot taken at ``timestamp``."""
    return format_timestamped_name(SNAPSHOT_PREFIX, timestamp)
