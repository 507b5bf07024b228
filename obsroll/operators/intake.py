"""From decoded observations to the rows the rollup accepts.

Order of checks: reject reasons (unusable input), own output, numeric type,
and, for live streams, the future guard: a row whose event time is after the
wall clock (plus an allowed skew) is set aside, because it would push the
watermark ahead and make all later data late. Set-aside rows can be replayed
in batch once their time is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsroll.functions.readings import parse_reading
from obsroll.functions.series import has_service_tag
from obsroll.schema import FUTURE_REASON, NUMERIC_TYPE, SERVICE_NAME
from obsroll.sources.messages import RECORD_KEY, reject_reason


def summarisable(cid: Column, data_type: Column, reason: Column, service: str = SERVICE_NAME) -> Column:
    """Usable, raw (not own output) and numeric."""
    return reason.isNull() & ~has_service_tag(cid, service) & (data_type == F.lit(NUMERIC_TYPE))


def accepted_observations(flat: DataFrame, service: str = SERVICE_NAME, now_ms: int | Column | None = None) -> DataFrame:
    """Decoded observations the rollup summarises, with ``v``.

    With ``now_ms``, rows whose record event time is after it are left out
    (see :func:`future_rows`).
    """
    rows = flat.where(summarisable(F.col("cid"), F.col("dataType"), F.col("reason"), service))
    if now_ms is not None:
        rows = rows.where(F.col("event_time_ms") <= F.lit(now_ms))
    return rows.withColumn("v", parse_reading(F.col("value")))


def future_rows(flat: DataFrame, now_ms: int | Column, service: str = SERVICE_NAME) -> DataFrame:
    """Summarisable observations dated after ``now_ms``, with reason ``future``."""
    rows = flat.where(summarisable(F.col("cid"), F.col("dataType"), F.col("reason"), service))
    return rows.where(F.col("event_time_ms") > F.lit(now_ms)).withColumn("reason", F.lit(FUTURE_REASON))


def used_records(parsed: DataFrame, service: str = SERVICE_NAME) -> DataFrame:
    """The parsed records that the batch job needs: those with an observation to
    summarise or something to reject. The payload stays only for rejects.

    Most records of a topic that the job publishes to are its own output. They
    go here, before any shuffle.
    """
    rejected = F.col("obs").isNull() | F.exists("obs", lambda o: reject_reason(o).isNotNull())
    rows = parsed.select(*RECORD_KEY, "payload_text", "obs", "event_time_ms", rejected.alias("_rejected"))
    # Asked only of records without rejects.
    counted = F.exists("obs", lambda o: summarisable(o["cid"], o["dataType"], F.lit(None).cast("string"), service))
    payload = F.when(F.col("_rejected"), F.col("payload_text"))
    return rows.where(F.col("_rejected") | counted).withColumn("payload_text", payload).drop("_rejected")


def record_accepted_time(obs: Column, event_time: Column, service: str = SERVICE_NAME, now_ms: int | Column | None = None) -> Column:
    """A record's event time when it holds at least one accepted observation
    (the time that moves the watermark), else null. Works on the raw array,
    so no aggregation over observations is needed."""

    def ok(o: Column) -> Column:
        return summarisable(o["cid"], o["dataType"], reject_reason(o), service)

    has_accepted = F.coalesce(F.exists(obs, ok), F.lit(False))
    cond = has_accepted if now_ms is None else has_accepted & (event_time <= F.lit(now_ms))
    return F.when(cond, event_time)


def accepted_arrivals(parsed: DataFrame, service: str = SERVICE_NAME, now_ms: int | Column | None = None) -> DataFrame:
    """One row per record: its place in the topic, the series of its accepted
    observations (``cids``, one entry each) and their common event time, null
    if there are none."""

    def usable(o: Column) -> Column:
        return F.coalesce(summarisable(o["cid"], o["dataType"], reject_reason(o), service), F.lit(False))

    time = record_accepted_time(F.col("obs"), F.col("event_time_ms"), service, now_ms)
    rows = parsed.select(*RECORD_KEY, "kafka_ts", time.alias("event_time_ms"), F.transform(F.filter("obs", usable), lambda o: o["cid"]).alias("cids"))
    return rows.withColumn("cids", F.when(F.col("event_time_ms").isNotNull(), F.col("cids")).otherwise(F.array().cast("array<string>")))
