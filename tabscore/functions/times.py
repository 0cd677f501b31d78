"""Date and timestamp functions in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampNTZType

MINUTE_MICROS = 60_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HOUR_MICROS = 60 * MINUTE_MICROS
_DAY_MICROS = 24 * _HOUR_MICROS


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (_truncated_micros(instant, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_truncated_micros(instant, _HOUR_MICROS))


def is_after(instant: Column, deadline: datetime | None) -> Column:
    """Return whether a timestamp is strictly after a deadline; false if either is null. A naive deadline is UTC."""
    if deadline is None:
        return lit(False)
    return coalesce(unix_micros(instant) > epoch_micros(deadline), lit(False))


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return (
        (moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - _EPOCH
    ) // timedelta(microseconds=1)


def column_epoch_micros(df: DataFrame, name: str) -> Column:
    """Convert a timestamp column to epoch microseconds. ``timestamp_ntz`` values are treated as UTC."""
    if df.schema[name].dataType == TimestampNTZType():
        # Avoid ``timestamp_diff``: it converts via the session time zone, which shifts times that fall in a DST gap.
        seconds = (col(name) - expr("timestamp_ntz'1970-01-01'")).cast("decimal(19, 6)")
        return (seconds * 1_000_000).cast("long")
    return unix_micros(name)


def utc_minute_of_day(instant: Column) -> Column:
    return floor(pmod(unix_micros(instant), lit(_DAY_MICROS)) / MINUTE_MICROS).cast(
        "int"
    )


def _truncated_micros(instant: Column, unit_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(unit_micros))
