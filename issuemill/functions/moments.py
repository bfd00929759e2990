"""Timestamp conversions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def from_epoch_nanos(nanos: Column, *, zoned: bool) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microsecond precision."""
    micros = F.call_function("div", nanos, F.lit(1000)) - (nanos % 1000 < 0).cast("int")
    timestamp = F.timestamp_micros(micros)
    return timestamp if zoned else to_utc_timestamp_ntz(timestamp)
