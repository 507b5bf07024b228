"""Event-time watermark along an arrival order, computed as a distributed scan.

A streaming job that sees records one by one holds, before each record, the
largest event time of the accepted rows that arrived earlier. Replaying a
topic export (for audits, backfills or reproducing what the live job
emitted) needs that running maximum for every row. It is a prefix scan over a
total order, done here without sending everything through one task:

1. range-partition the rows by arrival order into slices of equal size (the
   range partitioner samples the keys, so a burst of arrivals or a hot series
   does not make a slice large) and pin the slices with a reliable checkpoint;
2. take each slice's maximum and carry the maxima of earlier slices in (one
   row per slice, a table whose size is the chosen slice count);
3. finish with a running maximum inside each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsroll.session import checkpoint_root


def arrival_scan(
    rows: DataFrame,
    order_cols: list[str],
    time_col: str,
    slices: int | None = None,
    with_rank: bool = False,
) -> DataFrame:
    """Add ``wm_through_ms``: the largest ``time_col`` over this row and every
    row before it in ``order_cols`` order (nulls ignored), and ``wm_final_ms``:
    the largest over all rows. With ``with_rank``, also ``arrival_rank``
    (1-based position in the order; ties broken arbitrarily).
    """
    spark = rows.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order_cols).withColumn("_slice", F.spark_partition_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)

    per_slice = ranged.groupBy("_slice").agg(F.max(time_col).alias("_smax"), F.count(F.lit(1)).alias("_scount"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = per_slice.select(
        "_slice",
        F.max("_smax").over(before).alias("_carry_max"),
        F.coalesce(F.sum("_scount").over(before), F.lit(0)).alias("_carry_count"),
        F.max("_smax").over(everything).alias("wm_final_ms"),
    )
    # One row per slice: bounded by the slice count chosen above.
    joined = ranged.join(F.broadcast(carry), on="_slice")
    in_slice = Window.partitionBy("_slice").orderBy(*order_cols)
    running = F.max(time_col).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumn("wm_through_ms", F.greatest(F.col("_carry_max"), running))
    if with_rank:
        out = out.withColumn("arrival_rank", F.col("_carry_count") + F.row_number().over(in_slice))
    return out.drop("_slice", "_carry_max", "_carry_count")
