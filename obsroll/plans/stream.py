"""What the streaming job emits over a topic export, replayed in batch.

Records arrive in the order (kafka_ts, kafka_partition, kafka_offset). These
queries reproduce, record by record, the watermark, the late rows, the
quarantine and the published windows of the live job (see
``obsroll.streaming`` for the job itself), for audits and for backfilling
what a stopped job missed. The clock of the future guard is a parameter, so
a replay is deterministic.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsroll.operators import intake, rollup
from obsroll.operators.stream_rollup import emitted_windows, late_rows, replay_windows
from obsroll.operators.watermark import arrival_scan
from obsroll.plans.archive import write_results
from obsroll.plans.topic import RESULT_COLUMNS, batch_results, decoded, parsed_records
from obsroll.sources.messages import rejects
from obsroll.schema import SERVICE_NAME
from obsroll.session import configure, scratch_path
from obsroll.sources.messages import RECORD_KEY
from obsroll.sources.tables import MESSAGE_COLUMNS, table_path
from obsroll.streaming.job import (
    StreamSettings,
    read_late,
    read_quarantine,
    read_results,
    start_job,
    start_rejects_stream,
    start_topic_stream,
)

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
# What the replay carries per accepted row (the scan checkpoints these only).
REPLAY_COLUMNS = ARRIVAL_ORDER + ["obs_index", "cid", "event_time_ms", "v"]

# The wall clock the replays use for the future guard.
REPLAY_NOW_MS = int(datetime(2025, 6, 8, tzinfo=timezone.utc).timestamp() * 1000)


def _accepted(spark: SparkSession, base: str, now_ms: int) -> DataFrame:
    flat = decoded(spark, base, keep=RECORD_KEY + ["kafka_ts"])
    accepted = intake.accepted_observations(flat, SERVICE_NAME, now_ms)
    return accepted.select(*REPLAY_COLUMNS)


def replay_results(
    spark: SparkSession,
    base: str,
    units: tuple[str, ...] = ("minutes", "hours"),
    delay_ms: int = 0,
    now_ms: int = REPLAY_NOW_MS,
) -> DataFrame:
    """Published derived rows of the windows the streaming job closes,
    computed in batch from the export (for audits and backfills)."""
    windows = replay_windows(_accepted(spark, base, now_ms), ARRIVAL_ORDER, "event_time_ms", delay_ms, units)
    return rollup.derived_rows(rollup.to_long(emitted_windows(windows)), SERVICE_NAME)


def replay_late_rows(spark: SparkSession, base: str, now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """Accepted rows the streaming job drops as late, computed in batch."""
    windows = replay_windows(_accepted(spark, base, now_ms), ARRIVAL_ORDER, "event_time_ms", 0)
    return late_rows(windows).select(*RECORD_KEY, "obs_index", "unit", "cid", "event_time_ms", "window_start_ms")


def live_results(spark: SparkSession, base: str, settings: StreamSettings, name: str) -> DataFrame:
    """Run the streaming job over the export read as a stream; its published rows."""
    out_dir = run_topic_stream(spark, base, settings, name)
    return rollup.derived_rows(rollup.to_long(read_results(spark, out_dir)), SERVICE_NAME)


def downsample_stream(spark: SparkSession, base: str) -> DataFrame:
    """The streaming job with a zero-delay watermark, both units, and its
    quarantine as a second streaming query on the same records."""
    stream, out_dir = topic_stream(spark, base, "downsample_stream")
    for query in start_job(stream, out_dir, StreamSettings(now_ms=REPLAY_NOW_MS)):
        query.awaitTermination()
    published = rollup.derived_rows(rollup.to_long(read_results(spark, out_dir)), SERVICE_NAME)
    return published.select(*RESULT_COLUMNS)


def downsample_stream_delayed(spark: SparkSession, base: str) -> DataFrame:
    """The streaming job with a 10-minute watermark delay."""
    settings = StreamSettings(now_ms=REPLAY_NOW_MS, delay_ms=600_000)
    return live_results(spark, base, settings, "downsample_stream_delayed").select(*RESULT_COLUMNS)


def stream_minutes(spark: SparkSession, base: str) -> DataFrame:
    """The streaming rollup per minute: windows closed by the watermark."""
    settings = StreamSettings(now_ms=REPLAY_NOW_MS, units=("minutes",))
    return live_results(spark, base, settings, "stream_minutes").select("out_cid", "cid", "stat", "on_ms", "v")


def stream_hours(spark: SparkSession, base: str) -> DataFrame:
    """The streaming rollup per hour: windows closed by the watermark."""
    settings = StreamSettings(now_ms=REPLAY_NOW_MS, units=("hours",))
    return live_results(spark, base, settings, "stream_hours").select("out_cid", "cid", "stat", "on_ms", "v")


def stream_late_data(spark: SparkSession, base: str) -> DataFrame:
    """Rows the streaming job dropped for a window that had closed at their arrival."""
    out_dir = run_topic_stream(spark, base, StreamSettings(now_ms=REPLAY_NOW_MS), "stream_late_data")
    return read_late(spark, out_dir).select(*RECORD_KEY, "obs_index", "unit", "cid", "event_time_ms", "window_start_ms")


def partition_watermark_parity(spark: SparkSession, base: str) -> DataFrame:
    """The streaming job with one watermark per topic partition, the slowest
    governing: every decodable record dated no later than the clock moves its
    partition's watermark (also non-numeric and own-output records), so a
    lagging partition loses no rows."""
    configure(spark)
    # The topic's partitions, as a Kafka consumer learns them from the topic's metadata.
    partitions = sorted(r[0] for r in spark.read.parquet(table_path(base, "metric_messages")).select("kafka_partition").distinct().collect())
    settings = StreamSettings(now_ms=REPLAY_NOW_MS, partition_watermarks=True, partitions=partitions)
    return live_results(spark, base, settings, "partition_watermark_parity").select(*RESULT_COLUMNS)


def replay_partition_watermark(spark: SparkSession, base: str, now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """:func:`partition_watermark_parity` computed in batch from the export."""
    flat = decoded(spark, base, keep=RECORD_KEY + ["kafka_ts"])
    moves = F.col("event_time_ms").isNotNull() & (F.col("event_time_ms") <= F.lit(now_ms))
    ok = intake.summarisable(F.col("cid"), F.col("dataType"), F.col("reason"), SERVICE_NAME) & moves
    rows = flat.select(
        *ARRIVAL_ORDER, "obs_index", "cid", "event_time_ms",
        intake.parse_reading(F.col("value")).alias("v"), F.coalesce(moves, F.lit(False)).alias("moves"), F.coalesce(ok, F.lit(False)).alias("accepted"),
    )
    windows = replay_windows(rows, ARRIVAL_ORDER, partition_col="kafka_partition")
    out = rollup.derived_rows(rollup.to_long(emitted_windows(windows)), SERVICE_NAME)
    return out.select(*RESULT_COLUMNS)


def stream_watermark(spark: SparkSession, base: str, now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """The watermark after each record, with the record's place in arrival order."""
    parsed = parsed_records(spark, base)
    records = parsed.select(
        *RECORD_KEY,
        "kafka_ts",
        intake.record_accepted_time(F.col("obs"), F.col("event_time_ms"), SERVICE_NAME, now_ms).alias("_t"),
    )
    scanned = arrival_scan(records, ARRIVAL_ORDER, "_t", with_rank=True)
    return scanned.select(*RECORD_KEY, "arrival_rank", F.col("wm_through_ms").alias("watermark_ms"))


def set_aside_future(spark: SparkSession, base: str, now_ms: int, out_dir: str) -> DataFrame:
    """Write the observations dated after the clock to the quarantine in ``out_dir``, whole, so that they can be replayed."""
    intake.future_rows(decoded(spark, base), now_ms).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def future_guard(spark: SparkSession, base: str, now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """Observations set aside because their event time is after the clock."""
    future = set_aside_future(spark, base, now_ms, scratch_path(spark, "future_guard"))
    return future.select(*RECORD_KEY, "obs_index", "cid", "event_time_ms", "reason")


def future_replay(spark: SparkSession, base: str, now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """Batch summary of the set-aside future rows, once their time is known, published like the main job's results."""
    out_dir = scratch_path(spark, "future_replay")
    future = set_aside_future(spark, base, now_ms, out_dir).withColumn("v", intake.parse_reading(F.col("value")))
    long = batch_results(future, "event_time_ms", with_metadata=True)
    long.select(*RESULT_COLUMNS, "value", "meta").write.mode("overwrite").parquet(f"{out_dir}/results")
    results = spark.read.parquet(f"{out_dir}/results")
    write_results(results, f"{out_dir}/topic")
    return results.select(*RESULT_COLUMNS)


def replay_rejects(spark: SparkSession, base: str, now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """The quarantine of the streaming job, computed in batch."""
    parsed = parsed_records(spark, base)
    bad = rejects(parsed).select(*RECORD_KEY, "obs_index", "reason")
    future = intake.future_rows(decoded(spark, base), now_ms).select(*RECORD_KEY, "obs_index", "reason")
    return bad.unionByName(future)


def stream_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine stream beside the job, run as its own streaming query."""
    stream, out_dir = topic_stream(spark, base, "stream_rejects")
    settings = StreamSettings(now_ms=REPLAY_NOW_MS)
    start_rejects_stream(stream, f"{out_dir}/quarantine", f"{out_dir}/_checkpoint", settings).awaitTermination()
    return read_quarantine(spark, f"{out_dir}/quarantine").select(*RECORD_KEY, "obs_index", "reason")


def file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source lists a
    folder or a glob, not a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def topic_stream(spark: SparkSession, base: str, name: str) -> tuple[DataFrame, str]:
    """The topic export read as a stream, and a new folder for what a job makes of it."""
    configure(spark)
    path = table_path(base, "metric_messages")
    schema = spark.read.parquet(path).select(*MESSAGE_COLUMNS).schema
    stream = spark.readStream.schema(schema).parquet(file_glob(path)).select(*MESSAGE_COLUMNS)
    return stream, scratch_path(spark, name)


def run_topic_stream(spark: SparkSession, base: str, settings: StreamSettings, name: str) -> str:
    """Run the streaming job over the topic export read as a file stream until
    everything available is processed; returns its output folder."""
    stream, out_dir = topic_stream(spark, base, name)
    query = start_topic_stream(stream, out_dir, f"{out_dir}/_checkpoint", settings)
    query.awaitTermination()
    return out_dir
