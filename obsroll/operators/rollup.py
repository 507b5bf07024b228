"""Per-series, per-window statistics.

Both resolutions (minute and hour) are computed by one aggregation: each row
is exploded into its two windows and grouped by (cid, unit, window start).
Spark aggregates partially before the shuffle, so a hot series sends one
partial row per window and map task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsroll.functions.readings import reading_text
from obsroll.functions.series import derived_id
from obsroll.functions.windows import duration_ms, midpoint_ms, ms_to_timestamp, unit_windows
from obsroll.schema import BINARY_TYPE, MASKED_READING, SERVICE_NAME, STATS, UNIT_MS

GROUP_KEY = ["cid", "unit", "window_start_ms"]


def with_windows(rows: DataFrame, time_col: str = "on", units: Iterable[str] = ("minutes", "hours"), hour_offset_ms: int = 0) -> DataFrame:
    """One row per input row and unit, with ``unit`` and ``window_start_ms``."""
    units = list(units)
    exploded = rows.withColumn("_w", F.explode(unit_windows(F.col(time_col), hour_offset_ms)))
    exploded = exploded.withColumn("unit", F.col("_w.unit")).withColumn("window_start_ms", F.col("_w.start_ms")).drop("_w")
    if set(units) != set(UNIT_MS):
        exploded = exploded.where(F.col("unit").isin(units))
    return exploded


def _max_ignoring_nan(v: Column) -> Column:
    return F.coalesce(F.max(F.nanvl(v, F.lit(None).cast("double"))), F.lit(float("nan")))


def _min_ignoring_nan(v: Column) -> Column:
    return F.coalesce(F.min(F.nanvl(v, F.lit(None).cast("double"))), F.lit(float("nan")))


def stat_columns(v: Column) -> list[Column]:
    """The five statistics; MIN and MAX skip NaN (NaN when all are NaN)."""
    total = F.sum(v)
    n = F.count(v)
    return [
        (total / n).alias("avg"),
        total.alias("sum"),
        _min_ignoring_nan(v).alias("min"),
        _max_ignoring_nan(v).alias("max"),
        n.alias("count"),
    ]


def rollup_wide(
    rows: DataFrame,
    time_col: str = "on",
    units: Iterable[str] = ("minutes", "hours"),
    hour_offset_ms: int = 0,
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """All five statistics per (cid, unit, window_start_ms) over rows with ``v``.

    Groups by series id alone: equal cids under different accounts merge.
    Empty windows produce no row.
    """
    windowed = with_windows(rows, time_col, units, hour_offset_ms)
    return windowed.groupBy(*GROUP_KEY).agg(*stat_columns(F.col("v")), *(extra_aggs or []))


def with_window_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", ms_to_timestamp(F.col("window_start_ms")))


def select_stats(stats: str | Iterable[str]) -> list[str]:
    """Statistic choice: ``ALL``, ``NONE``, one name or a list of names."""
    if isinstance(stats, str):
        if stats == "ALL":
            return list(STATS)
        if stats == "NONE":
            return []
        stats = [stats]
    chosen = list(stats)
    unknown = set(chosen) - set(STATS)
    if unknown:
        raise ValueError(f"unknown statistics: {sorted(unknown)}")
    return [s for s in STATS if s in chosen]


def to_long(wide: DataFrame, stats: str | Iterable[str] = "ALL", keep: list[str] | None = None) -> DataFrame:
    """Fan the wide statistics out to one row per chosen statistic.

    ``v`` is the statistic as a double and ``value`` its published text
    (COUNT as integer text, formatted before widening to double).
    """
    chosen = select_stats(stats)
    keep = keep if keep is not None else [c for c in wide.columns if c not in ("avg", "sum", "min", "max", "count")]
    if not chosen:
        return wide.select(
            *keep, F.lit(None).cast("string").alias("stat"), F.lit(None).cast("double").alias("v"), F.lit(None).cast("string").alias("value")
        ).where(F.lit(False))
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("stat"),
                F.col(s.lower()).cast("double").alias("v"),
                reading_text(F.col(s.lower()), F.lit(s)).alias("value"),
            )
            for s in chosen
        ]
    )
    return wide.select(*keep, F.inline(entries))


def derived_rows(long: DataFrame, service: str = SERVICE_NAME) -> DataFrame:
    """Derived series rows: ``out_cid`` = cid.service.STAT.unit, ``on_ms`` = window middle."""
    return long.withColumn("out_cid", derived_id(F.col("cid"), service, F.col("stat"), F.col("unit"))).withColumn(
        "on_ms", midpoint_ms(F.col("window_start_ms"), F.col("unit"))
    )


def report(long: DataFrame) -> DataFrame:
    """Inspection table of results: statistic, value, series, window duration and start."""
    return long.select(
        "stat",
        "v",
        "cid",
        duration_ms(F.col("unit")).cast("long").alias("duration_ms"),
        ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
    )


def metadata_struct() -> Column:
    """The descriptive fields copied onto results: account, location, tags, type."""
    return F.struct("aid", "loc", "attributes", "dataType")


def metadata_order(time_col: str = "on") -> Column:
    """Which row's fields a window carries: the earliest; ties are broken by
    the account, the type and a 64-bit hash of location and tags, so that
    reruns publish the same metadata without serialising every row."""
    fields_hash = F.xxhash64(
        F.coalesce(F.col("loc"), F.array().cast("array<double>")),
        F.coalesce(F.map_keys("attributes"), F.array().cast("array<string>")),
        F.coalesce(F.map_values("attributes"), F.array().cast("array<string>")),
    )
    return F.struct(
        F.col(time_col).alias("on"),
        F.coalesce(F.col("aid"), F.lit("")).alias("aid"),
        F.coalesce(F.col("dataType"), F.lit("")).alias("type"),
        fields_hash.alias("hash"),
    )


def metadata_aggs(time_col: str = "on") -> list[Column]:
    """Descriptive fields of each window, all from its earliest row."""
    return [
        F.min(time_col).alias("first_on"),
        F.min_by(metadata_struct(), metadata_order(time_col)).alias("meta"),
    ]


def rollup_metadata(rows: DataFrame, time_col: str = "on") -> DataFrame:
    """Per (cid, unit, window): earliest time, row count and the metadata
    (account, location, tags, type) of the earliest row."""
    windowed = with_windows(rows, time_col)
    agg = windowed.groupBy(*GROUP_KEY).agg(*metadata_aggs(time_col), F.count(F.lit(1)).alias("n"))
    return agg.select(*GROUP_KEY, "first_on", "n", "meta.aid", "meta.loc", "meta.attributes", "meta.dataType")


def window_contents(rows: DataFrame, time_col: str = "on", units: Iterable[str] = ("minutes", "hours")) -> DataFrame:
    """Per (cid, unit, window): its size and the readings with their times,
    sorted by time then text, with binary readings masked."""
    masked = F.when(F.col("dataType") == F.lit(BINARY_TYPE), F.lit(MASKED_READING)).otherwise(F.col("value"))
    windowed = with_windows(rows.withColumn("_reading", F.struct(F.col(time_col).alias("on"), masked.alias("value"))), time_col, units)
    return windowed.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list("_reading")).alias("readings"),
    )


def derived_series_ids(rows: DataFrame, service: str = SERVICE_NAME) -> DataFrame:
    """For each series with summarised rows, the ten ids it is published under."""
    combos = F.array(*[F.struct(F.lit(s).alias("stat"), F.lit(u).alias("unit")) for s in STATS for u in UNIT_MS])
    cids = rows.select("cid").distinct()
    out = cids.select("cid", F.inline(combos))
    return out.withColumn("out_cid", derived_id(F.col("cid"), service, F.col("stat"), F.col("unit")))


def minute_gaps(rows: DataFrame, time_col: str = "on") -> DataFrame:
    """Per series: stretches of empty minute windows between its first and last
    reading, as (gap_start_ms, gap_end_ms, missing_minutes).

    Rows are first reduced to the distinct non-empty minutes of each series
    (partial aggregation), so the window function sees at most one row per
    series and minute, however many readings a hot series sends.
    """
    d = UNIT_MS["minutes"]
    minutes = with_windows(rows, time_col, units=("minutes",)).select("cid", "window_start_ms").distinct()
    nxt = F.lead("window_start_ms").over(Window.partitionBy("cid").orderBy("window_start_ms"))
    spans = minutes.withColumn("_next", nxt).where(F.col("_next") - F.col("window_start_ms") > F.lit(d))
    return spans.select(
        "cid",
        (F.col("window_start_ms") + F.lit(d)).alias("gap_start_ms"),
        F.col("_next").alias("gap_end_ms"),
        ((F.col("_next") - F.col("window_start_ms")) / F.lit(d) - 1).cast("long").alias("missing_minutes"),
    )
