"""Consumer positions on the topic: where a group resumes and how far it lags.

The newest commit of a group in a partition is its position, even when an
operator reset moved it below older commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.operators.sizing import broadcast_if_small
from obsroll.sources.kafka import CONSUMER_GROUP
from obsroll.sources.messages import RECORD_KEY


def newest_commits(commits: DataFrame) -> DataFrame:
    """Per (group_id, kafka_partition): the offset of the newest commit
    (largest commit_ts; on equal commit_ts the largest offset)."""
    newest = F.max(F.struct("commit_ts", "committed_offset"))
    return commits.groupBy("group_id", "kafka_partition").agg(newest["committed_offset"].alias("committed_offset"))


def partition_ends(records: DataFrame) -> DataFrame:
    """Per partition: the next offset to be written (largest offset + 1)."""
    return records.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))


def _records_from(records: DataFrame, starts: DataFrame, start_col: str, keys: list[str]) -> DataFrame:
    """Count distinct records at or after a start offset, per ``keys``."""
    distinct = records.select(*RECORD_KEY).distinct()
    # One row per topic partition (and group): broadcast, so the records of a
    # busy partition are never gathered into one task by a shuffle join.
    joined = distinct.join(broadcast_if_small(starts), on="kafka_partition").where(F.col("kafka_offset") >= F.col(start_col))
    return joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition with a commit: newest position, topic end and
    the lag in offsets and in records."""
    pos = newest_commits(commits)
    ends = partition_ends(records)
    with_end = pos.join(ends, on="kafka_partition")
    counts = _records_from(records, pos, "committed_offset", ["group_id", "kafka_partition"])
    out = with_end.join(counts, on=["group_id", "kafka_partition"], how="left")
    return out.select(
        "group_id",
        "kafka_partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag_offsets"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("lag_records"),
    )


def resume_positions(commits: DataFrame, records: DataFrame, group: str = CONSUMER_GROUP) -> DataFrame:
    """Where ``group`` resumes in each partition of the topic and how many
    records remain. Without a commit it starts at the latest end."""
    pos = newest_commits(commits.where(F.col("group_id") == F.lit(group))).drop("group_id")
    ends = partition_ends(records)
    starts = ends.join(pos, on="kafka_partition", how="left").select(
        "kafka_partition",
        F.coalesce(F.col("committed_offset"), F.col("end_offset")).alias("start_offset"),
        F.col("committed_offset").isNotNull().alias("has_commit"),
    )
    counts = _records_from(records, starts, "start_offset", ["kafka_partition"])
    out = starts.join(counts, on="kafka_partition", how="left")
    return out.select(
        "kafka_partition",
        "start_offset",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("pending"),
        "has_commit",
    )


def records_from(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The records at or after their partition's ``start_offset``; ``records`` may be a stream.

    ``positions`` has one row per topic partition and is read once, so that a
    stream keeps its start however the commit log goes on. Records of other
    partitions are left out.
    """
    rows = positions.select("kafka_partition", "start_offset").collect()
    starts = records.sparkSession.createDataFrame(rows, "kafka_partition int, start_offset long")
    return records.join(F.broadcast(starts), "kafka_partition").where("kafka_offset >= start_offset").select(*records.columns)
