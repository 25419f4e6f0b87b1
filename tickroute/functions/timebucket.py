"""Time bucketing on epoch milliseconds.

A batch of a lane is the interval ``[batch_id * interval_ms,
(batch_id + 1) * interval_ms)`` in epoch milliseconds.  Integer arithmetic
with a positive modulo keeps ``floor`` semantics for times before 1970: the
"no timestamp" value -1 ms falls in batch -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def floor_div(value: Column, divisor) -> Column:
    """floor(value / divisor) for a positive divisor, in exact integers."""
    d = divisor if isinstance(divisor, Column) else F.lit(int(divisor)).cast("bigint")
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def batch_id(ts: Column, interval_ms) -> Column:
    """The index of the interval that holds a timestamp."""
    return floor_div(epoch_ms(ts), interval_ms)


def batch_start_ms(batch: Column, interval_ms) -> Column:
    iv = interval_ms if isinstance(interval_ms, Column) else F.lit(int(interval_ms)).cast("bigint")
    return batch * iv


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def truncate_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the unit (minute, hour, ...) holding an epoch-millisecond time."""
    return floor_div(ms, unit_ms) * F.lit(int(unit_ms)).cast("bigint")


MINUTE_MS = 60_000
HOUR_MS = 3_600_000
