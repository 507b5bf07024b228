"""Series followed through time: what held before and after each reading.

Both jobs here need the readings next to each other in time. A window over the
series id would put a hot series into one task, so rows are cut into slices by
series and time first; a series that spans slices is joined together again through
its first and last row in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsroll.functions.windows import duration_ms
from obsroll.operators.rollup import GROUP_KEY, with_windows
from obsroll.session import checkpoint_root

SLICE = "_slice"


def with_neighbours(rows: DataFrame, key: list[str], order: str, slices: int | None = None) -> DataFrame:
    """``rows`` with the structs ``before`` and ``after``: the other columns of the rows next to
    them in ``order`` among those with the same ``key`` (null at the ends), and with ``_slice``.

    ``key`` and ``order`` together are unique, and neither is null.
    """
    n = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [order, *[c for c in rows.columns if c not in (*key, order)]]
    row = F.struct(*others)
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(n, *key, order).withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)
    ends = ranged.groupBy(SLICE, *key).agg(F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"))
    along = Window.partitionBy(*key).orderBy(SLICE)
    beyond = ends.select(SLICE, *key, F.lag("last").over(along).alias("_left"), F.lead("first").over(along).alias("_right"))
    # A slice shares at most its first and its last series with others: no more than two rows for each slice.
    beyond = F.broadcast(beyond.where("_left IS NOT NULL OR _right IS NOT NULL"))
    inside = Window.partitionBy(SLICE, *key).orderBy(order)
    near = ranged.join(beyond, [SLICE, *key], "left")
    before, after = F.coalesce(F.lag(row).over(inside), "_left"), F.coalesce(F.lead(row).over(inside), "_right")
    return near.withColumn("before", before).withColumn("after", after).drop("_left", "_right")


def time_weighted(rows: DataFrame, slices: int | None = None) -> DataFrame:
    """Per (cid, unit, window_start_ms) with a reading: the average ``v``, weighted by how long each reading held.

    ``rows`` are numeric observations (``cid``, ``on``, ``v``). A reading holds until
    the next of its series, also into later windows; the last one holds on. Of
    readings at one time the largest counts; NaN and infinite ones never do.
    ``covered_ms`` is the part of the window in which a reading held.
    """
    finite = ~F.isnan("v") & (F.abs("v") < float("inf"))
    readings = rows.where(finite).groupBy("cid", "on").agg(F.max("v").alias("v"))
    windowed = with_windows(with_neighbours(readings, ["cid"], "on", slices))
    length = duration_ms(F.col("unit")).cast("long")
    passed = F.col("on") - F.col("window_start_ms")
    held = F.least(length - passed, F.try_subtract(F.col("after.on"), F.col("on")))
    # The first reading of a window also brings in the one that held when the window began.
    carried = F.when(F.col("before.on") < F.col("window_start_ms"), passed).otherwise(F.lit(0))
    earlier = F.when(carried > 0, F.col("before.v"))
    part = F.col("v") * (held / length) + F.coalesce(earlier * (carried / length), F.lit(0.0))
    sums = windowed.groupBy(*GROUP_KEY).agg(
        F.sum(part).alias("part"), F.sum(held + carried).alias("covered_ms"),
        F.min(F.least("v", earlier)).alias("low"), F.max(F.greatest("v", earlier)).alias("high"),
    )
    # Rounding must not take an average beyond the readings it is made of.
    mean = F.col("part") * (duration_ms(F.col("unit")) / F.col("covered_ms"))
    return sums.select(*GROUP_KEY, F.greatest("low", F.least("high", mean)).alias("v"), "covered_ms")


def stretches(observations: DataFrame, slices: int | None = None) -> DataFrame:
    """Per (cid, dataType): stretches of unchanged ``value``, from ``from_ms`` until the next one begins.

    Of a series' observations at one time, the one with the latest ``systemOn``
    counts, then the largest value. ``readings`` counts the times; the last stretch
    of a series has no end.
    """
    key = ["cid", "dataType"]
    current = observations.groupBy(*key, "on").agg(F.max(F.struct("systemOn", "value"))["value"].alias("value"))
    near = with_neighbours(current, key, "on", slices)
    begins = F.when(F.col("before").isNull() | (F.col("before.value") != F.col("value")), F.col("on"))
    ends = F.when(F.col("after.value") != F.col("value"), F.col("after.on"))
    so_far = Window.partitionBy(SLICE, *key).orderBy("on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each stretch and slice; a stretch that began in an earlier slice has no start here.
    parts = near.select(SLICE, *key, "value", F.max(begins).over(so_far).alias("from_ms"), ends.alias("until_ms"))
    parts = parts.groupBy(SLICE, *key, "from_ms").agg(F.max("until_ms").alias("until_ms"), F.max("value").alias("value"), F.count(F.lit(1)).alias("readings"))
    parts = parts.checkpoint(eager=True)
    earlier = Window.partitionBy(*key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    last = parts.groupBy(SLICE, *key).agg(F.max("from_ms").alias("last"), F.max(F.col("from_ms").isNull()).alias("open"))
    began = last.select(SLICE, *key, F.max("last").over(earlier).alias("_began"), "open").where("open").drop("open")
    # Only the first series of a slice can be open: at most one row for each slice.
    whole = parts.join(F.broadcast(began), [SLICE, *key], "left").withColumn("from_ms", F.coalesce("from_ms", "_began"))
    return whole.groupBy(*key, "from_ms").agg(F.max("until_ms").alias("until_ms"), F.max("value").alias("value"), F.sum("readings").alias("readings"))
