"""What a zero-or-fixed-delay streaming rollup emits, replayed over an arrival order.

A row is late for a window when, at its arrival, the watermark (largest
accepted event time seen in earlier records, minus the delay) has already
reached the window's end; such a row is dropped for that window only, so a
row late for its minute can still count in its open hour. A window is
emitted once the final watermark reaches its end; later windows stay open.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.operators.closing import latest_times, slowest, windows_with_lateness
from obsroll.operators.rollup import GROUP_KEY, stat_columns
from obsroll.session import checkpoint_root


def replay_windows(
    rows: DataFrame,
    order_cols: list[str],
    time_col: str = "event_time_ms",
    delay_ms: int = 0,
    units: Iterable[str] = ("minutes", "hours"),
    partition_col: str | None = None,
) -> DataFrame:
    """Accepted rows with their windows, ``late`` flag and the final watermark.

    With ``partition_col`` there is one watermark per partition and the slowest
    governs; ``rows`` then also holds those that only move it (``moves``), and
    flags those summarised (``accepted``). Without these columns all rows do both.
    """
    checkpoint_root(rows.sparkSession)
    kept = rows.checkpoint(eager=True)
    flagged = "moves" in rows.columns
    movers = kept.where("moves") if flagged else kept
    counted = kept.where("accepted").drop("accepted", "moves") if flagged else kept
    marks = latest_times(movers, time_col, partition_col)
    if partition_col:
        # A partition that never moves its watermark holds back all windows.
        marks = {**{part: None for (part,) in kept.select(partition_col).distinct().collect()}, **marks}
    windows = windows_with_lateness(counted, movers, order_cols, time_col, units, delay_ms, partition_col, dict.fromkeys(marks))
    return windows.withColumn("final_watermark_ms", F.lit(slowest(marks)).cast("long") - F.lit(delay_ms))


def emitted_windows(windows: DataFrame) -> DataFrame:
    """Statistics of the windows closed by the final watermark, over the rows
    that were not late."""
    counted = windows.where(~F.col("late"))
    agg = counted.groupBy(*GROUP_KEY).agg(
        *stat_columns(F.col("v")),
        F.max("final_watermark_ms").alias("_final"),
        F.max("window_end_ms").alias("_end"),
    )
    return agg.where(F.col("_end") <= F.col("_final")).drop("_final", "_end")


def late_rows(windows: DataFrame) -> DataFrame:
    """Rows dropped for a window because it had closed when they arrived."""
    return windows.where(F.col("late"))
