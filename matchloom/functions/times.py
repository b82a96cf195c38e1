"""Conversions between epoch values and UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAY_MS = 86_400_000

# The last millisecond of the year 9999.
_MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def valid_epoch_millis(column: str) -> Column:
    """Return epoch milliseconds, replacing placeholder values (below 1 or past the year 9999) with null."""
    return expr(f"CASE WHEN {column} BETWEEN 1 AND {_MAX_EPOCH_MS} THEN {column} END")


def utc_timestamp(millis: Column) -> Column:
    return expr(_EPOCH_SQL) + millis * expr("INTERVAL '0.001' SECOND")


def utc_timestamp_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return (
        f"({_EPOCH_SQL} + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND)"
    )


def epoch_micros(column: str) -> Column:
    return expr(
        f"CAST(CAST({column} - {_EPOCH_SQL} AS decimal(20, 6)) * 1000000 AS bigint)"
    )


def _to_naive_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_sql(dt: datetime) -> str:
    return f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat()}'"


def to_epoch_millis(dt: datetime) -> int:
    return (_to_naive_utc(dt) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
