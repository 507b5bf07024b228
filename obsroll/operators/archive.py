"""The archive of published derived series: current values and merges.

After restarts the job republishes some windows, so the archive can hold
several versions of one (cid, on). The current one is the latest published;
ties on publish time go to the largest value text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.functions.readings import parse_reading
from obsroll.schema import SERVICE_NAME, STATS, UNITS

ARCHIVE_KEY = ["cid", "on"]


def current_versions(archive: DataFrame) -> DataFrame:
    """One row per (cid, on) with the current value, its systemOn and kafka_ts,
    and ``versions``: the number of distinct (value, kafka_ts) pairs."""
    distinct_versions = archive.select("cid", "on", "value", "kafka_ts", "systemOn").dropDuplicates(
        ["cid", "on", "value", "kafka_ts"]
    )
    best = F.max(F.struct("kafka_ts", "value", "systemOn"))
    agg = distinct_versions.groupBy(*ARCHIVE_KEY).agg(best.alias("_cur"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        *ARCHIVE_KEY,
        F.col("_cur.systemOn").alias("systemOn"),
        F.col("_cur.value").alias("value"),
        F.col("_cur.kafka_ts").alias("kafka_ts"),
        "versions",
    )


def upsert(archive_current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge freshly computed rows (cid, on, v) over the current archive rows.

    A fresh row replaces the archive row with the same (cid, on) (origin
    ``new``); archive rows without a fresh row stay (origin ``kept``) with
    their text value read as a double.
    """
    old = archive_current.select(*ARCHIVE_KEY, F.col("value").try_cast("double").alias("_old_v"))
    new = fresh.select(*ARCHIVE_KEY, F.col("v").alias("_new_v"), F.lit(True).alias("_is_new"))
    merged = old.join(new, on=ARCHIVE_KEY, how="full_outer")
    return merged.select(
        *ARCHIVE_KEY,
        F.when(F.col("_is_new"), F.col("_new_v")).otherwise(F.col("_old_v")).alias("v"),
        F.when(F.col("_is_new"), F.lit("new")).otherwise(F.lit("kept")).alias("origin"),
    )


def series_history(archive: DataFrame, service: str = SERVICE_NAME) -> DataFrame:
    """One row per raw series, unit and window middle, with the current value of
    each statistic side by side: null if it is missing or unreadable.

    A derived id is read from its end, since the raw id before it can contain
    anything, the service name included. Rows with other ids are left out.
    """
    ending = rf"(?s)^(.*)\.{re.escape(service)}\.({'|'.join(STATS)})\.({'|'.join(UNITS)})\z"
    parts = [F.regexp_extract("cid", ending, i) for i in (1, 2, 3)]
    rows = archive.where(F.col("cid").rlike(ending)).select(
        parts[0].alias("series"), parts[1].alias("stat"), parts[2].alias("unit"), F.col("on").alias("on_ms"), F.struct("kafka_ts", "value").alias("version")
    )
    # Choosing the newest version per statistic here saves a shuffle by (cid, on).
    newest = [F.max(F.when(F.col("stat") == stat, F.col("version")))["value"].alias(stat.lower()) for stat in STATS]
    wide = rows.groupBy("series", "unit", "on_ms").agg(*newest)
    return wide.select("series", "unit", "on_ms", *[parse_reading(F.col(stat.lower())).alias(stat.lower()) for stat in STATS])
