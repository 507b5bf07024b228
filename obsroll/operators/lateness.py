"""What a watermark delay costs: open windows to keep, and rows lost as late.

All functions take ``arrivals``: one row per record with its place in the topic,
its event time and the series of its accepted observations (see
:func:`obsroll.operators.intake.accepted_arrivals`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsroll.functions.windows import window_start_ms
from obsroll.operators.closing import windows_with_closing
from obsroll.operators.watermark import arrival_scan
from obsroll.schema import UNIT_MS

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
# A delay is found 16 bits at a time, so that each step counts at most 65,536 groups.
DIGIT_BITS = 16


def state_sizes(arrivals: DataFrame, delay_ms: int) -> DataFrame:
    """Per hour of arrival and unit: the windows open after it and its late rows.

    An hour stands for one micro-batch. A window adds one where its first row
    arrives and takes one off where the watermark closes it; the running sum is
    the number of open ones. ``arrivals`` are read several times: keep them before.
    """
    hour = F.date_trunc("hour", "kafka_ts")
    rows = arrivals.select(*ARRIVAL_ORDER, "event_time_ms", F.explode("cids").alias("cid"))
    movers = arrivals.where("event_time_ms IS NOT NULL")
    windows = windows_with_closing(rows, movers, ARRIVAL_ORDER, "event_time_ms", delay_ms=delay_ms).withColumn("batch_start", hour)
    late = (F.col("closed_at") < F.struct(*ARRIVAL_ORDER)).cast("long")
    # A row can only be late after its window's first one, so both counts come from one aggregation by window and hour.
    per_hour = windows.groupBy("cid", "unit", "window_start_ms", "batch_start").agg(
        F.coalesce(F.sum(late), F.lit(0)).alias("late_rows"), F.first(F.date_trunc("hour", F.col("closed_at.kafka_ts"))).alias("closed_in")
    )
    spans = per_hour.groupBy("cid", "unit", "window_start_ms").agg(F.min("batch_start").alias("opened_in"), F.first("closed_in").alias("closed_in"))
    closed_in = F.greatest("opened_in", "closed_in")
    steps = spans.select("unit", F.inline(F.array(
        F.struct(F.col("opened_in").alias("batch_start"), F.lit(1).alias("step")),
        F.struct(F.when(F.col("closed_in").isNotNull(), closed_in).alias("batch_start"), F.lit(-1).alias("step")),
    ))).where("batch_start IS NOT NULL")
    units = F.explode(F.array(*map(F.lit, UNIT_MS))).alias("unit")
    hours = arrivals.select(hour.alias("batch_start")).distinct().select("batch_start", units)
    zero = F.lit(0).cast("long")
    counts = (
        steps.groupBy("unit", "batch_start").agg(F.sum("step").alias("step"), zero.alias("late_rows"))
        .unionByName(per_hour.groupBy("unit", "batch_start").agg(zero.alias("step"), F.sum("late_rows").alias("late_rows")))
        .unionByName(hours.select("unit", "batch_start", zero.alias("step"), zero.alias("late_rows")))
        .groupBy("unit", "batch_start").agg(F.sum("step").alias("step"), F.sum("late_rows").alias("late_rows"))
    )
    # One row per hour by now.
    so_far = Window.partitionBy("unit").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("batch_start", "unit", F.sum("step").over(so_far).alias("open_windows"), "late_rows")


def needed_delays(arrivals: DataFrame) -> DataFrame:
    """Per record with accepted rows and unit: the smallest delay at which its rows are in time, and their number ``n``."""
    # Rows of one record share their time, so whether the record itself counts in the watermark changes nothing.
    scanned = arrival_scan(arrivals.select(*ARRIVAL_ORDER, "event_time_ms", F.size("cids").alias("n")), ARRIVAL_ORDER, "event_time_ms")
    ends = F.array(*[
        F.struct(F.lit(unit).alias("unit"), (window_start_ms(F.col("event_time_ms"), ms) + F.lit(ms)).alias("end_ms")) for unit, ms in UNIT_MS.items()
    ])
    rows = scanned.where("n > 0").select("n", "wm_through_ms", F.inline(ends))
    return rows.select("unit", "n", F.greatest(F.lit(0), F.col("wm_through_ms") - F.col("end_ms") + 1).alias("needed_ms"))


def shortest_delays(needed: DataFrame, max_loss_permille: Iterable[int]) -> DataFrame:
    """Per unit and allowed loss: the shortest delay that loses no more, the rows
    it loses and all rows.

    Exact, without sorting the rows: the delay is narrowed down from its highest
    bits to its lowest, each time by counting the rows per value of the next
    bits. ``needed`` is read once for each step: keep it before.
    """
    spark = needed.sparkSession
    totals = {unit: n for unit, n in needed.groupBy("unit").agg(F.sum("n")).collect()}
    # A handful of rows: one per unit and allowed loss. ``above`` counts rows that need more than the bits found so far.
    found = [(unit, loss, 0, 0, totals.get(unit, 0)) for unit in UNIT_MS for loss in max_loss_permille]
    schema = "unit string, max_loss_permille int, delay_ms long, above long, accepted_rows long"
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        target = F.broadcast(spark.createDataFrame(found, schema))
        step = F.shiftright("needed_ms", shift)
        inside = needed.where("needed_ms > 0").join(target, "unit").where(F.shiftright(step, DIGIT_BITS) == F.col("delay_ms"))
        key = schema.replace(" string", "").replace(" int", "").replace(" long", "").split(", ")
        counts = inside.groupBy(*key, (step.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))).alias("digit")).agg(F.sum("n").alias("n"))
        counts = counts.unionByName(target.select("*", F.lit(0).cast("long").alias("digit"), F.lit(0).cast("long").alias("n")))
        higher = Window.partitionBy("unit", "max_loss_permille").orderBy(F.desc("digit")).rangeBetween(Window.unboundedPreceding, -1)
        lost = F.col("above") + F.coalesce(F.sum("n").over(higher), F.lit(0))
        fits = counts.withColumn("lost", lost).where(F.col("lost") * 1000 <= F.col("max_loss_permille") * F.col("accepted_rows"))
        best = fits.groupBy(*key).agg(F.min(F.struct("digit", "lost")).alias("best"))
        rows = best.select("unit", "max_loss_permille", F.shiftleft("delay_ms", DIGIT_BITS) + F.col("best.digit"), "best.lost", "accepted_rows")
        found = [tuple(r) for r in rows.collect()]
    return spark.createDataFrame(found, schema).withColumnRenamed("above", "late_rows")
