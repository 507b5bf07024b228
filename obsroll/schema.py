"""Data model: the observation record, statistics and window units."""

from __future__ import annotations

from pyspark.sql import types as T

# The observation record, in the field order used when it is written as JSON.
OBSERVATION_FIELDS = ["aid", "cid", "on", "systemOn", "value", "loc", "attributes", "dataType"]

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("aid", T.StringType()),
        T.StructField("cid", T.StringType()),
        T.StructField("on", T.LongType()),
        T.StructField("systemOn", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("loc", T.ArrayType(T.DoubleType())),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("dataType", T.StringType()),
    ]
)

# How a message payload is first read: every scalar as text, so that quoted
# numbers ("on": "12", "loc": ["1.5"]) survive and can be validated after
# parsing instead of being nulled silently by a typed schema.
RAW_OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("aid", T.StringType()),
        T.StructField("cid", T.StringType()),
        T.StructField("on", T.StringType()),
        T.StructField("systemOn", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("loc", T.ArrayType(T.StringType())),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("dataType", T.StringType()),
    ]
)

# A payload holds one observation object or an array of them; Spark's JSON
# reader wraps a lone object into a one-element array under this schema.
RAW_PAYLOAD_SCHEMA = T.ArrayType(RAW_OBSERVATION_SCHEMA)

# The tag put into derived series ids and filtered out on input.
SERVICE_NAME = "aggregator"

# Statistics in the order they are emitted.
STATS = ["AVG", "SUM", "MIN", "MAX", "COUNT"]

# Window units and their durations in milliseconds.
UNIT_MS = {"minutes": 60_000, "hours": 3_600_000}
UNITS = list(UNIT_MS)

# The data type whose readings are summarised (matched case-sensitively).
NUMERIC_TYPE = "Number"
BINARY_TYPE = "ByteArray"
MASKED_READING = "*removed*"

# Largest |epoch ms| that Spark can turn into a timestamp (microseconds must
# fit in a signed 64-bit integer).
MAX_EPOCH_MS = 9_223_372_036_854_775

# Reject reasons, in the order they are tested (first match wins).
REASONS = ["bad_json", "missing_on", "bad_on", "missing_cid", "bad_number"]
FUTURE_REASON = "future"
