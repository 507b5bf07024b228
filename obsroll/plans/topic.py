"""Batch jobs over the topic export (``metric_messages``): decoding,
quarantine, landing and the whole downsampling job in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsroll.functions.windows import ms_to_timestamp
from obsroll.operators import intake, rollup
from obsroll.schema import SERVICE_NAME
from obsroll.plans.archive import write_results
from obsroll.session import configure, scratch_path
from obsroll.sources import messages as msg
from obsroll.sources.messages import rejects
from obsroll.sources.tables import read_if_there, read_messages

RESULT_COLUMNS = ["out_cid", "cid", "unit", "stat", "on_ms", "v"]
DECODED_COLUMNS = [
    "kafka_partition", "kafka_offset", "obs_index", "aid", "cid", "on", "systemOn", "value", "loc", "attributes", "dataType",
]


def parsed_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct topic records with their payload parsed."""
    configure(spark)
    return msg.parse_records(msg.distinct_records(read_messages(spark, base)))


def decoded(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    return msg.flatten(parsed_records(spark, base), keep)


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic records to typed observations with record position and place."""
    return decoded(spark, base).select(*DECODED_COLUMNS)


def flatten_messages(spark: SparkSession, base: str) -> DataFrame:
    """Observations per distinct record, and whether the payload was an array."""
    return parsed_records(spark, base).select("kafka_partition", "kafka_offset", "n_obs", "is_array")


def reject_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: write every unusable record or observation with its reason
    to a quarantine folder; valid siblings go on."""
    quarantine = rejects(parsed_records(spark, base))
    out_dir = scratch_path(spark, "quarantine")
    quarantine.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reject reason: rejected rows and the distinct records they come from,
    for watching the health of the producers on the topic."""
    bad = rejects(parsed_records(spark, base))
    return bad.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("records"),
    )


def message_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Per record with a valid time: its earliest valid observation time."""
    parsed = parsed_records(spark, base)
    return parsed.where(F.col("event_time_ms").isNotNull()).select(
        "kafka_partition", "kafka_offset", "event_time_ms", "n_obs"
    )


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("obs_index", T.IntegerType()),
        T.StructField("cid", T.StringType()),
        T.StructField("on", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("dataType", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def land(flat: DataFrame, out_dir: str) -> None:
    """Add decoded observations to the table in ``out_dir``, partitioned by the UTC date of ``on``.

    Observations that the table has already, by record position and place in
    the record, are left out: running a batch again adds nothing, and what
    other batches landed on the same days stays.
    """
    spark = flat.sparkSession
    landed = flat.withColumn("event_date", F.to_date(ms_to_timestamp(F.col("on")))).select(*[f.name for f in LANDED_SCHEMA.fields])
    key = ["kafka_partition", "kafka_offset", "obs_index"]
    before = read_if_there(spark, out_dir, LANDED_SCHEMA)
    if before:
        landed = landed.join(before.select(*key), key, "left_anti")
    # Few files per date, while a busy date is still split over tasks.
    landed.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(out_dir)


def land_observations(spark: SparkSession, base: str) -> DataFrame:
    """Land the topic as a date-partitioned table of decoded observations."""
    out_dir = scratch_path(spark, "landed")
    land(decoded(spark, base), out_dir)
    return spark.read.schema(LANDED_SCHEMA).parquet(out_dir).select(
        "kafka_partition", "kafka_offset", "obs_index", "cid", "on", "value", "dataType", "event_date", "reason"
    )


def batch_results(accepted: DataFrame, time_col: str, service: str = SERVICE_NAME, with_metadata: bool = False) -> DataFrame:
    """Derived rows of accepted observations, windowed by ``time_col``; with
    ``with_metadata`` also the ``meta`` of each window's earliest observation."""
    extra = [rollup.metadata_aggs("on")[1]] if with_metadata else None
    wide = rollup.rollup_wide(accepted, time_col=time_col, extra_aggs=extra)
    return rollup.derived_rows(rollup.to_long(wide), service)


def downsample_messages(spark: SparkSession, records: DataFrame, out_dir: str, time_col: str = "event_time_ms") -> DataFrame:
    """The whole job in batch over topic records: decode, quarantine bad input
    (``out_dir/quarantine``), drop own output, keep numbers, summarise per
    minute and hour, and publish derived observations (``out_dir/topic``).
    Returns the result rows read back from ``out_dir/results``."""
    # Parsed once, read twice (quarantine and results): keep it.
    used = msg.distinct_records(intake.used_records(msg.parse_records(records)))
    used.write.mode("overwrite").parquet(f"{out_dir}/records")
    parsed = spark.read.schema(used.schema).parquet(f"{out_dir}/records")
    rejects(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    accepted = intake.accepted_observations(msg.flatten(parsed))
    long = batch_results(accepted, time_col, with_metadata=True)
    long.select(*RESULT_COLUMNS, "value", "meta").write.mode("overwrite").parquet(f"{out_dir}/results")
    written = spark.read.parquet(f"{out_dir}/results")
    write_results(written, f"{out_dir}/topic")
    return written.select(*RESULT_COLUMNS)


def downsample_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch run of the whole job over the topic export; observations inherit
    their record's event time."""
    configure(spark)
    return downsample_messages(spark, read_messages(spark, base), scratch_path(spark, "downsample_batch"))


def rollup_observation_time(spark: SparkSession, base: str) -> DataFrame:
    """Batch job where each observation keeps its own time."""
    accepted = intake.accepted_observations(decoded(spark, base))
    return batch_results(accepted, "on").select(*RESULT_COLUMNS)
