"""Kafka connector settings for the live job.

The topic is both the input and the output of the job. These helpers only
set reader and writer options; Spark's Kafka connector must be on the
classpath where they run.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONSUMER_GROUP = "aggregator"


def kafka_reader_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> dict[str, str]:
    """Options for reading committed records of one topic from its latest end."""
    if not bootstrap_servers or not topic:
        raise ValueError("bootstrap servers and topic are required")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "kafka.isolation.level": "read_committed",
        "includeHeaders": "false",
        "failOnDataLoss": "true",
    }


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """The topic as a stream of records with the columns the decoder expects."""
    stream = spark.readStream.format("kafka").options(**kafka_reader_options(bootstrap_servers, topic, starting_offsets)).load()
    return stream.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def kafka_writer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    if not bootstrap_servers or not topic:
        raise ValueError("bootstrap servers and topic are required")
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def kafka_publisher(bootstrap_servers: str, topic: str) -> Callable[[DataFrame], None]:
    """A function that appends a batch of (msg_key, payload) messages to the topic, for the live job's ``publish``."""
    options = kafka_writer_options(bootstrap_servers, topic)

    def publish(messages: DataFrame) -> None:
        out = messages.select(F.col("msg_key").alias("key"), F.col("payload").alias("value"))
        out.write.format("kafka").options(**options).save()

    return publish


def starting_offsets(positions: DataFrame, topic: str) -> str:
    """``startingOffsets`` text that starts each partition at its ``start_offset`` (one row per partition)."""
    rows = positions.select("kafka_partition", "start_offset").collect()
    return json.dumps({topic: {str(r["kafka_partition"]): r["start_offset"] for r in sorted(rows)}})
