"""Date and timestamp expressions that do not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_SECONDS_PER_DAY = 86_400


def utc_timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Any other input returns null."""
    iso_string = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0)
    return F.regexp_replace(iso_string, r"(T\d\d:\d\d)(?!:)", "$1:00").try_cast(
        "timestamp"
    )
