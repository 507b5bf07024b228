"""Queries over landed observations (the ``observations`` table).

Every rollup here reads the table once and computes the minute and the hour
resolution in one aggregation (rows exploded into their two windows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsroll.functions.readings import parse_reading
from obsroll.functions.windows import midpoint_ms, window_start_ms
from obsroll.operators import filters, rollup, timeline
from obsroll.schema import NUMERIC_TYPE, OBSERVATION_FIELDS, SERVICE_NAME, UNIT_MS
from obsroll.session import configure
from obsroll.sources.messages import encode
from obsroll.sources.tables import read_observations


def _kept(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return filters.rollup_input(read_observations(spark, base), SERVICE_NAME)


def _wide(spark: SparkSession, base: str, hour_offset_ms: int = 0) -> DataFrame:
    return rollup.rollup_wide(_kept(spark, base), hour_offset_ms=hour_offset_ms)


def rollup_wide(spark: SparkSession, base: str) -> DataFrame:
    """All five statistics per raw numeric series, unit and window, one row each."""
    wide = rollup.with_window_timestamp(_wide(spark, base))
    return wide.select("cid", "unit", "window_start", "avg", "sum", "min", "max", "count")


def _one_stat(spark: SparkSession, base: str, stat: str) -> DataFrame:
    wide = rollup.with_window_timestamp(_wide(spark, base))
    return wide.select("cid", "unit", "window_start", F.col(stat).alias("v"))


def rollup_count(spark: SparkSession, base: str) -> DataFrame:
    """COUNT of readings per series and window (repeats and NaN included)."""
    return _one_stat(spark, base, "count")


def rollup_sum(spark: SparkSession, base: str) -> DataFrame:
    """SUM of readings per series and window (NaN propagates)."""
    return _one_stat(spark, base, "sum")


def rollup_avg(spark: SparkSession, base: str) -> DataFrame:
    """AVG (sum / count, not time-weighted) per series and window."""
    return _one_stat(spark, base, "avg")


def rollup_min(spark: SparkSession, base: str) -> DataFrame:
    """MIN per series and window, skipping NaN."""
    return _one_stat(spark, base, "min")


def rollup_max(spark: SparkSession, base: str) -> DataFrame:
    """MAX per series and window, skipping NaN; exact for all-negative windows."""
    return _one_stat(spark, base, "max")


def rollup_long(spark: SparkSession, base: str, stats: str = "ALL") -> DataFrame:
    """One row per series, window and chosen statistic, as the job emits them."""
    long = rollup.to_long(_wide(spark, base), stats)
    return rollup.with_window_timestamp(long).select("cid", "unit", "window_start", "stat", "v")


def rollup_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Per window: earliest time, size, and the account, location, tags and
    type of the earliest row."""
    meta = rollup.rollup_metadata(_kept(spark, base))
    return rollup.with_window_timestamp(meta).select(
        "cid", "unit", "window_start", "first_on", "n", "aid", "loc", "attributes", "dataType"
    )


def window_contents(spark: SparkSession, base: str) -> DataFrame:
    """Per series and window (any data type): size and sorted readings, binary
    readings masked."""
    configure(spark)
    obs = filters.drop_derived(read_observations(spark, base), SERVICE_NAME)
    obs = obs.where(F.col("on").isNotNull())
    contents = rollup.window_contents(obs)
    return rollup.with_window_timestamp(contents).select("cid", "unit", "window_start", "size", "readings")


def format_results(spark: SparkSession, base: str) -> DataFrame:
    """COUNT, MIN and MAX as the text published in messages."""
    long = rollup.to_long(_wide(spark, base), ["MIN", "MAX", "COUNT"])
    return rollup.with_window_timestamp(long).select("cid", "unit", "window_start", "stat", "value")


def rollup_report(spark: SparkSession, base: str) -> DataFrame:
    """Inspection table: statistic, value, series, window duration and start."""
    return rollup.report(rollup.to_long(_wide(spark, base)))


def derived_series_id(spark: SparkSession, base: str) -> DataFrame:
    """The ten derived series ids published for each raw numeric series."""
    return rollup.derived_series_ids(_kept(spark, base)).select("cid", "stat", "unit", "out_cid")


def midpoint_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Per non-empty (unit, window start): the stamp of derived rows (window middle)."""
    windows = rollup.with_windows(_kept(spark, base)).select("unit", "window_start_ms").distinct()
    mid = midpoint_ms(F.col("window_start_ms"), F.col("unit"))
    return windows.select("unit", "window_start_ms", mid.alias("on_ms"), mid.alias("systemOn_ms"))


def window_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Minute and hour window starts of every distinct event time (UTC, floor)."""
    configure(spark)
    on = read_observations(spark, base).select("on").where(F.col("on").isNotNull()).distinct()
    return on.select(
        "on",
        window_start_ms(F.col("on"), UNIT_MS["minutes"]).alias("minute_start"),
        window_start_ms(F.col("on"), UNIT_MS["hours"]).alias("hour_start"),
    )


def drop_derived(spark: SparkSession, base: str) -> DataFrame:
    """Observations without the job's own output (feedback-loop guard)."""
    configure(spark)
    return filters.drop_derived(read_observations(spark, base), SERVICE_NAME).select(*OBSERVATION_FIELDS)


def numeric_only(spark: SparkSession, base: str) -> DataFrame:
    """Numeric observations with their reading as a double (null when unreadable)."""
    configure(spark)
    return filters.numeric_only(read_observations(spark, base)).select("aid", "cid", "on", "value", "v")


def parse_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct numeric reading text, the double it reads as, and its row count."""
    configure(spark)
    obs = read_observations(spark, base).where((F.col("dataType") == F.lit(NUMERIC_TYPE)) & F.col("value").isNotNull())
    counts = obs.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("value", parse_reading(F.col("value")).alias("v"), "n")


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every observation as a topic message keyed by its series id."""
    configure(spark)
    return encode(read_observations(spark, base))


def rollup_offset_zone(spark: SparkSession, base: str, hour_offset_ms: int = 1_800_000) -> DataFrame:
    """Derived series with hours aligned to a half-hour zone offset (+05:30)."""
    long = rollup.derived_rows(rollup.to_long(_wide(spark, base, hour_offset_ms)))
    return long.select("out_cid", "cid", "unit", "stat", "on_ms", "v")


def rollup_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Silent stretches of each raw numeric series: empty minute windows between
    two minutes with readings (sensor offline, gateway down, clock jumps)."""
    return rollup.minute_gaps(_kept(spark, base))


def time_weighted_average(spark: SparkSession, base: str) -> DataFrame:
    """Average of each numeric series per minute and hour by how long each reading
    held: plain averages mislead for sensors that report irregularly."""
    found = rollup.with_window_timestamp(timeline.time_weighted(_kept(spark, base)))
    return found.select("cid", "unit", "window_start", "v", "covered_ms")


def state_history(spark: SparkSession, base: str) -> DataFrame:
    """Boolean and text series, which have no rollups, as stretches of unchanged
    state, for uptime and fault reports."""
    configure(spark)
    rows = filters.drop_derived(read_observations(spark, base), SERVICE_NAME)
    states = rows.where(F.col("dataType").isin("Boolean", "String") & F.col("on").isNotNull() & F.col("value").isNotNull())
    return timeline.stretches(states).select("cid", "dataType", "from_ms", "until_ms", "value", "readings")


# Expected-result SQL (DuckDB, over the tables registered as views by name) stating
# what the queries above return; tests compare the queries with it.

NUMERIC_TEXT_SQL = r"'^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"

KEPT_ROWS_SQL = f"""
kept AS (
  SELECT cid, "on" AS on_ms, aid, loc, attributes, dataType,
         TRY_CAST(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS v
  FROM observations
  WHERE cid IS NOT NULL AND strpos(cid, 'aggregator') = 0 AND dataType = 'Number'
    AND "on" IS NOT NULL AND regexp_matches(value, {NUMERIC_TEXT_SQL})
),
units(unit, d) AS (VALUES ('minutes', 60000), ('hours', 3600000)),
windowed AS (
  SELECT k.*, u.unit, u.d, k.on_ms - ((k.on_ms % u.d) + u.d) % u.d AS window_start_ms
  FROM kept k, units u
)"""

WIDE_STATS_SQL = f"""
WITH {KEPT_ROWS_SQL},
wide AS (
  SELECT cid, unit, window_start_ms,
         sum(v) / count(v) AS avg, sum(v) AS sum,
         coalesce(min(CASE WHEN isnan(v) THEN NULL ELSE v END), 'NaN'::DOUBLE) AS min,
         coalesce(max(CASE WHEN isnan(v) THEN NULL ELSE v END), 'NaN'::DOUBLE) AS max,
         count(v) AS count
  FROM windowed GROUP BY 1, 2, 3
)"""

ROLLUP_WIDE_SQL = f"""{WIDE_STATS_SQL}
SELECT cid, unit, make_timestamp(window_start_ms * 1000) AS window_start, avg, sum, min, max, count FROM wide"""


def one_stat_sql(stat: str) -> str:
    return f"""{WIDE_STATS_SQL}
SELECT cid, unit, make_timestamp(window_start_ms * 1000) AS window_start, {stat} AS v FROM wide"""


ROLLUP_COUNT_SQL = one_stat_sql("count")
ROLLUP_SUM_SQL = one_stat_sql("sum")
ROLLUP_AVG_SQL = one_stat_sql("avg")
ROLLUP_MIN_SQL = one_stat_sql("min")
ROLLUP_MAX_SQL = one_stat_sql("max")

LONG_STATS_SQL = f"""{WIDE_STATS_SQL},
long AS (
  SELECT cid, unit, window_start_ms, 'AVG' AS stat, avg AS v FROM wide
  UNION ALL SELECT cid, unit, window_start_ms, 'SUM', sum FROM wide
  UNION ALL SELECT cid, unit, window_start_ms, 'MIN', min FROM wide
  UNION ALL SELECT cid, unit, window_start_ms, 'MAX', max FROM wide
  UNION ALL SELECT cid, unit, window_start_ms, 'COUNT', count::DOUBLE FROM wide
)"""

ROLLUP_LONG_SQL = f"""{LONG_STATS_SQL}
SELECT cid, unit, make_timestamp(window_start_ms * 1000) AS window_start, stat, v FROM long"""

ROLLUP_REPORT_SQL = f"""{LONG_STATS_SQL}
SELECT stat, v, cid, CASE unit WHEN 'minutes' THEN 60000 ELSE 3600000 END::BIGINT AS duration_ms,
       make_timestamp(window_start_ms * 1000) AS window_start FROM long"""

DERIVED_SERIES_ROWS_SQL = f"""{LONG_STATS_SQL}
SELECT cid || '.aggregator.' || stat || '.' || unit AS out_cid, cid, unit, stat,
       window_start_ms + CASE unit WHEN 'minutes' THEN 30000 ELSE 1800000 END AS on_ms, v FROM long"""

DERIVED_SERIES_ID_SQL = f"""
WITH {KEPT_ROWS_SQL},
stats(stat) AS (VALUES ('AVG'), ('SUM'), ('MIN'), ('MAX'), ('COUNT')),
cids AS (SELECT DISTINCT cid FROM kept)
SELECT c.cid, s.stat, u.unit, c.cid || '.aggregator.' || s.stat || '.' || u.unit AS out_cid
FROM cids c, stats s, units u"""

MIDPOINT_STAMP_SQL = f"""
WITH {KEPT_ROWS_SQL}
SELECT DISTINCT unit, window_start_ms, window_start_ms + d // 2 AS on_ms, window_start_ms + d // 2 AS systemOn_ms
FROM windowed"""

WINDOW_BOUNDS_SQL = """
SELECT DISTINCT "on", "on" - (("on" % 60000) + 60000) % 60000 AS minute_start,
       "on" - (("on" % 3600000) + 3600000) % 3600000 AS hour_start
FROM observations WHERE "on" IS NOT NULL"""

DROP_DERIVED_SQL = """
SELECT aid, cid, "on", systemOn, value, loc, attributes, dataType FROM observations
WHERE cid IS NOT NULL AND strpos(cid, 'aggregator') = 0"""

NUMERIC_ONLY_SQL = f"""
SELECT aid, cid, "on", value,
       CASE WHEN regexp_matches(value, {NUMERIC_TEXT_SQL})
            THEN TRY_CAST(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v
FROM observations WHERE dataType = 'Number'"""

PARSE_READINGS_SQL = f"""
SELECT value,
       CASE WHEN regexp_matches(value, {NUMERIC_TEXT_SQL})
            THEN TRY_CAST(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v,
       count(*) AS n
FROM observations WHERE dataType = 'Number' AND value IS NOT NULL GROUP BY value"""

OFFSET_ZONE_ROWS_SQL = DERIVED_SERIES_ROWS_SQL.replace(
    "k.on_ms - ((k.on_ms % u.d) + u.d) % u.d AS window_start_ms",
    "CASE WHEN u.unit = 'hours' THEN (k.on_ms - 1800000) - (((k.on_ms - 1800000) % u.d) + u.d) % u.d + 1800000"
    " ELSE k.on_ms - ((k.on_ms % u.d) + u.d) % u.d END AS window_start_ms",
)

ROLLUP_GAPS_SQL = f"""
WITH {KEPT_ROWS_SQL},
m AS (SELECT DISTINCT cid, window_start_ms FROM windowed WHERE unit = 'minutes'),
n AS (SELECT cid, window_start_ms, lead(window_start_ms) OVER (PARTITION BY cid ORDER BY window_start_ms) AS nxt FROM m)
SELECT cid, window_start_ms + 60000 AS gap_start_ms, nxt AS gap_end_ms,
       (nxt - window_start_ms) // 60000 - 1 AS missing_minutes
FROM n WHERE nxt - window_start_ms > 60000"""

TIME_WEIGHTED_SQL = f"""
WITH {KEPT_ROWS_SQL},
r AS (SELECT cid, on_ms, max(v) AS v FROM kept WHERE isfinite(v) GROUP BY ALL),
held AS (SELECT *, lead(on_ms) OVER (PARTITION BY cid ORDER BY on_ms) AS until_ms FROM r),
w AS (SELECT DISTINCT cid, unit, d, on_ms - ((on_ms % d) + d) % d AS start_ms FROM r, units),
parts AS (
  SELECT w.*, h.v, least(coalesce(h.until_ms, start_ms + d), start_ms + d) - greatest(h.on_ms, start_ms) AS ms
  FROM w JOIN held h ON h.cid = w.cid AND h.on_ms < start_ms + d AND (h.until_ms IS NULL OR h.until_ms > start_ms))
SELECT cid, unit, make_timestamp(start_ms * 1000) AS window_start, sum(v * ms) / sum(ms) AS v, sum(ms)::BIGINT AS covered_ms
FROM parts GROUP BY cid, unit, start_ms"""

STATE_HISTORY_SQL = """
WITH r AS (
  SELECT cid, dataType, "on", value FROM observations
  WHERE cid IS NOT NULL AND strpos(cid, 'aggregator') = 0 AND dataType IN ('Boolean', 'String') AND "on" IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cid, dataType, "on" ORDER BY systemOn DESC NULLS LAST, value DESC) = 1),
c AS (SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY cid, dataType ORDER BY "on") AS begins FROM r),
g AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY cid, dataType ORDER BY "on") AS nr FROM c),
s AS (SELECT cid, dataType, nr, min("on") AS from_ms, any_value(value) AS value, count(*) AS readings FROM g GROUP BY ALL)
SELECT cid, dataType, from_ms, lead(from_ms) OVER (PARTITION BY cid, dataType ORDER BY from_ms) AS until_ms, value, readings FROM s"""
