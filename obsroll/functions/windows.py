"""Clock-aligned tumbling windows on epoch-millisecond event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsroll.schema import MAX_EPOCH_MS, UNIT_MS


def in_time_range(ms: Column) -> Column:
    """Whether epoch milliseconds are within Spark's timestamp range. No value, however extreme, overflows."""
    return ms.between(F.lit(-MAX_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def window_start_ms(on_ms: Column, duration_ms: int, offset_ms: int = 0) -> Column:
    """Start of the window holding ``on_ms``: floor((on - offset) / d) * d + offset.

    Integer arithmetic with ``pmod`` rounds toward minus infinity, so times
    before 1970 fall into the right window and large times lose no precision.
    A time so close to the 64-bit limits that its window start overflows
    gives null instead of failing the job.
    """
    d = F.lit(duration_ms).cast("long")
    if not offset_ms:
        return F.try_subtract(on_ms, F.pmod(on_ms, d))
    off = F.lit(offset_ms).cast("long")
    shifted = F.try_subtract(on_ms, off)
    return F.try_add(F.try_subtract(shifted, F.pmod(shifted, d)), off)


def midpoint_ms(start_ms: Column, unit: Column) -> Column:
    """Middle of a window given its start and unit name: start + duration / 2."""
    half = F.when(unit == F.lit("minutes"), F.lit(UNIT_MS["minutes"] // 2)).otherwise(
        F.lit(UNIT_MS["hours"] // 2)
    )
    return F.try_add(start_ms, half)


def duration_ms(unit: Column) -> Column:
    return F.when(unit == F.lit("minutes"), F.lit(UNIT_MS["minutes"])).otherwise(F.lit(UNIT_MS["hours"]))


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside Spark's timestamp range."""
    return F.when(in_time_range(ms), F.timestamp_millis(ms))


def watermark_clock(ms: Column) -> Column:
    """Epoch milliseconds on the clock that the live job's watermark runs on.

    Spark's watermark starts in 1970 and drops everything older, while a reading
    can be dated long before. This clock therefore counts the whole minutes
    since the earliest time a reading can have, one millisecond for each.
    Window ends are whole minutes, so nothing is lost.
    """
    minute = F.lit(UNIT_MS["minutes"]).cast("long")
    minutes = F.call_function("div", window_start_ms(ms, UNIT_MS["minutes"]), minute)
    return F.timestamp_millis(minutes + F.lit(MAX_EPOCH_MS // UNIT_MS["minutes"] + 2))


def unit_windows(on_ms: Column, hour_offset_ms: int = 0) -> Column:
    """Array of (unit, start) pairs: the minute and the hour window holding a time.

    Exploding it lets one aggregation compute both resolutions in a single
    scan and a single shuffle.
    """
    return F.array(
        F.struct(F.lit("minutes").alias("unit"), window_start_ms(on_ms, UNIT_MS["minutes"]).alias("start_ms")),
        F.struct(
            F.lit("hours").alias("unit"),
            window_start_ms(on_ms, UNIT_MS["hours"], hour_offset_ms).alias("start_ms"),
        ),
    )
