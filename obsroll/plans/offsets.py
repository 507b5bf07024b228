"""Consumer-position queries over commit logs and the topic export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsroll.operators import offsets
from obsroll.session import configure
from obsroll.sources.tables import read_commits, read_messages


def resume_positions(spark: SparkSession, base: str) -> DataFrame:
    """Where the downsampling group resumes per partition, and what remains."""
    configure(spark)
    records = read_messages(spark, base).select("kafka_partition", "kafka_offset")
    return offsets.resume_positions(read_commits(spark, base), records)


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per group and partition: newest position, topic end and lag."""
    configure(spark)
    records = read_messages(spark, base).select("kafka_partition", "kafka_offset")
    return offsets.consumer_lag(read_commits(spark, base), records)


# Expected-result SQL (DuckDB) for the position queries.

NEWEST_COMMITS_SQL = """
SELECT group_id, kafka_partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
FROM offset_commits GROUP BY 1, 2"""

RESUME_POSITIONS_SQL = f"""
WITH recs AS (SELECT DISTINCT kafka_partition, kafka_offset FROM metric_messages),
ends AS (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM recs GROUP BY 1),
pos AS (SELECT * FROM ({NEWEST_COMMITS_SQL}) WHERE group_id = 'aggregator'),
starts AS (
  SELECT e.kafka_partition, coalesce(p.committed_offset, e.end_offset) AS start_offset,
         p.committed_offset IS NOT NULL AS has_commit
  FROM ends e LEFT JOIN pos p USING (kafka_partition)
)
SELECT s.kafka_partition, s.start_offset,
       (SELECT count(*) FROM recs r WHERE r.kafka_partition = s.kafka_partition AND r.kafka_offset >= s.start_offset) AS pending,
       s.has_commit
FROM starts s"""

CONSUMER_LAG_SQL = f"""
WITH recs AS (SELECT DISTINCT kafka_partition, kafka_offset FROM metric_messages),
ends AS (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM recs GROUP BY 1),
pos AS ({NEWEST_COMMITS_SQL})
SELECT p.group_id, p.kafka_partition, p.committed_offset, e.end_offset,
       e.end_offset - p.committed_offset AS lag_offsets,
       (SELECT count(*) FROM recs r WHERE r.kafka_partition = p.kafka_partition AND r.kafka_offset >= p.committed_offset) AS lag_records
FROM pos p JOIN ends e USING (kafka_partition)"""
