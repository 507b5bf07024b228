"""Readers for the landed tables the jobs work on.

Each reader names its columns explicitly, so Spark prunes the parquet scan to
what the job needs and pushes filters down to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsroll.schema import OBSERVATION_FIELDS

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "payload"]
COMMIT_COLUMNS = ["group_id", "kafka_partition", "committed_offset", "commit_ts", "commit_metadata"]
ARCHIVE_COLUMNS = OBSERVATION_FIELDS + ["kafka_ts"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table in ``path``, or None before it was first written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_observations(spark: SparkSession, base: str) -> DataFrame:
    """Landed observations, one per row (``observations`` table)."""
    return spark.read.parquet(table_path(base, "observations")).select(*OBSERVATION_FIELDS)


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic records exported from the broker (``metric_messages`` table)."""
    return spark.read.parquet(table_path(base, "metric_messages")).select(*MESSAGE_COLUMNS)


def read_commits(spark: SparkSession, base: str) -> DataFrame:
    """Consumer-group offset commits (``offset_commits`` table)."""
    return spark.read.parquet(table_path(base, "offset_commits")).select(*COMMIT_COLUMNS)


def read_archive(spark: SparkSession, base: str) -> DataFrame:
    """Derived observations published earlier (``published_rollups`` table)."""
    return spark.read.parquet(table_path(base, "published_rollups")).select(*ARCHIVE_COLUMNS)
