"""Builders of small observation and topic-record frames for the tests."""

import json
from datetime import datetime, timezone

from pyspark.sql import types as T

from obsroll.schema import OBSERVATION_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def obs(cid="a", sec=0, value="1.0", data_type="Number", aid="acct", loc=None, attributes=None, on=None):
    """One observation row; ``sec`` is seconds after 2024-01-01."""
    return (aid, cid, T0 + int(sec * 1000) if on is None else on, None, value, loc, attributes, data_type)


def obs_frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def payload(o):
    """JSON payload of one observation dict, or of a list of them."""
    return json.dumps(o).encode("utf-8")


def records_frame(spark, payloads, partition=0, start_offset=0, ts_ms=None):
    """Topic records in arrival order: offsets and broker times increase."""
    rows = []
    for i, p in enumerate(payloads):
        ts = datetime.fromtimestamp(((ts_ms or T0) + i) / 1000, tz=timezone.utc)
        data = p if isinstance(p, (bytes, type(None))) else p.encode("utf-8")
        rows.append((partition, start_offset + i, ts, None, data))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
