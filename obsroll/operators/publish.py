"""Derived observations in the input's own format, ready for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsroll.schema import NUMERIC_TYPE
from obsroll.sources.messages import encode

# A compressed file is read by a single task, so no file gets more messages than this.
MESSAGES_PER_FILE = 1_000_000


def derived_observations(long: DataFrame) -> DataFrame:
    """Observation records for derived rows (``out_cid``, ``on_ms``, ``value``).

    ``on`` and ``systemOn`` are both the window middle. When the rows carry a
    ``meta`` struct (account, location, tags of the window's earliest row),
    those fields are copied; otherwise they are null and left out on encoding.
    """
    has_meta = "meta" in long.columns
    return long.select(
        (F.col("meta.aid") if has_meta else F.lit(None).cast("string")).alias("aid"),
        F.col("out_cid").alias("cid"),
        F.col("on_ms").alias("on"),
        F.col("on_ms").alias("systemOn"),
        F.col("value"),
        (F.col("meta.loc") if has_meta else F.lit(None).cast("array<double>")).alias("loc"),
        (F.col("meta.attributes") if has_meta else F.lit(None).cast("map<string,string>")).alias("attributes"),
        F.lit(NUMERIC_TYPE).alias("dataType"),
    )


def publish_messages(long: DataFrame) -> DataFrame:
    """Derived rows as topic messages keyed by the derived series id."""
    return encode(derived_observations(long), key_col="cid")


def write_messages(messages: DataFrame, out_dir: str) -> None:
    """Write topic messages to a folder as JSON lines, compressed: the five
    statistics of a window repeat nearly all of each other's text."""
    messages.write.mode("overwrite").options(compression="gzip", maxRecordsPerFile=MESSAGES_PER_FILE).json(out_dir)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages written to a folder by :func:`write_messages`."""
    return spark.read.schema("msg_key string, payload string").json(out_dir)
