"""Batch jobs over landed observations and the archive of published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsroll.operators import archive, filters, rollup
from obsroll.operators.publish import publish_messages, read_published, write_messages
from obsroll.schema import SERVICE_NAME
from obsroll.session import configure, scratch_path
from obsroll.sources.tables import read_archive, read_observations

RESULT_COLUMNS = ["out_cid", "cid", "unit", "stat", "on_ms", "v"]


def derived_long(observations: DataFrame, service: str = SERVICE_NAME, with_metadata: bool = False) -> DataFrame:
    """Derived series rows (out_cid, cid, unit, stat, on_ms, v, value) from observations."""
    kept = filters.rollup_input(observations, service)
    extra = [rollup.metadata_aggs()[1]] if with_metadata else None
    wide = rollup.rollup_wide(kept, extra_aggs=extra)
    return rollup.derived_rows(rollup.to_long(wide), service)


def write_results(long: DataFrame, out_dir: str) -> None:
    """Write derived rows as observation messages (key, UTF-8 JSON value) to a folder."""
    write_messages(publish_messages(long), out_dir)


def downsample_observations(spark: SparkSession, observations: DataFrame, out_dir: str) -> DataFrame:
    """The batch job: derived minute and hour series from landed observations,
    published as observation records keyed by the derived id into ``out_dir``.
    Returns the result rows, read back from the written table."""
    long = derived_long(observations, with_metadata=True)
    table_dir = f"{out_dir}/results"
    long.select(*RESULT_COLUMNS, "value", "meta").write.mode("overwrite").parquet(table_dir)
    written = spark.read.parquet(table_dir)
    write_results(written, f"{out_dir}/messages")
    return written.select(*RESULT_COLUMNS)


def downsample_archive(spark: SparkSession, base: str) -> DataFrame:
    """Landed observations to derived series, written to a fresh output folder."""
    configure(spark)
    return downsample_observations(spark, read_observations(spark, base), scratch_path(spark, "downsample_archive"))


def publish_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Derived series as topic messages in the input's own format, carrying the
    account, location and tags of each window's earliest row."""
    configure(spark)
    long = derived_long(read_observations(spark, base), with_metadata=True)
    out_dir = scratch_path(spark, "publish_rollups")
    write_results(long, out_dir)
    return read_published(spark, out_dir)


def rollup_archive_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One current value per derived series and window middle."""
    configure(spark)
    return archive.current_versions(read_archive(spark, base))


def series_history(spark: SparkSession, base: str) -> DataFrame:
    """The archive as a table per raw series and window, for charts and reports."""
    configure(spark)
    return archive.series_history(read_archive(spark, base))


def rollup_archive_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge fresh results from landed observations into the archive and write
    the merged table in place of the archive copy it was built from."""
    configure(spark)
    fresh = derived_long(read_observations(spark, base)).select(
        F.col("out_cid").alias("cid"), F.col("on_ms").alias("on"), "v"
    )
    merged = archive.upsert(archive.current_versions(read_archive(spark, base)), fresh)
    out_dir = scratch_path(spark, "rollup_archive")
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Expected-result SQL (DuckDB) for the archive queries.

CURRENT_ARCHIVE_SQL = """
WITH v AS (SELECT DISTINCT cid, "on", value, kafka_ts, systemOn FROM published_rollups),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cid, "on" ORDER BY kafka_ts DESC, value DESC, systemOn DESC) AS rn,
         count(*) OVER (PARTITION BY cid, "on") AS n_rows
  FROM (SELECT DISTINCT ON (cid, "on", value, kafka_ts) * FROM v)
)
SELECT cid, "on", systemOn, value, kafka_ts, n_rows AS versions FROM ranked WHERE rn = 1"""


SERIES_HISTORY_SQL = r"""
WITH rows AS (
  SELECT regexp_extract(cid, '(?s)^(.*)\.aggregator\.(AVG|SUM|MIN|MAX|COUNT)\.(minutes|hours)\z', ['series', 'stat', 'unit']) AS id, *
  FROM published_rollups
  WHERE regexp_matches(cid, '(?s)^(.*)\.aggregator\.(AVG|SUM|MIN|MAX|COUNT)\.(minutes|hours)\z')),
newest AS (
  SELECT id.series AS series, id.unit AS unit, id.stat AS stat, "on" AS on_ms, arg_max(value, (kafka_ts, value)) AS value
  FROM rows GROUP BY ALL),
read AS (
  SELECT *, CASE WHEN regexp_matches(value, '^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
                 THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
  FROM newest)
SELECT series, unit, on_ms, max(v) FILTER (stat = 'AVG') AS avg, max(v) FILTER (stat = 'SUM') AS sum, max(v) FILTER (stat = 'MIN') AS min,
       max(v) FILTER (stat = 'MAX') AS max, max(v) FILTER (stat = 'COUNT') AS count
FROM read GROUP BY ALL"""


def archive_upsert_sql(fresh_rows_sql: str) -> str:
    """Fresh derived rows (a statement yielding out_cid, on_ms, v) merged over
    the current archive rows."""
    return f"""
WITH fresh AS ({fresh_rows_sql}),
cur AS ({CURRENT_ARCHIVE_SQL})
SELECT coalesce(f.out_cid, c.cid) AS cid, coalesce(f.on_ms, c."on") AS "on",
       CASE WHEN f.out_cid IS NOT NULL THEN f.v ELSE TRY_CAST(c.value AS DOUBLE) END AS v,
       CASE WHEN f.out_cid IS NOT NULL THEN 'new' ELSE 'kept' END AS origin
FROM fresh f FULL OUTER JOIN cur c ON f.out_cid = c.cid AND f.on_ms = c."on"
"""
