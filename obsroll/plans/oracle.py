"""Expected-result SQL (DuckDB) by query name, for comparing the queries with."""

from obsroll.plans import archive, observations, offsets

ORACLE_SQL = {
    "rollup_wide": observations.ROLLUP_WIDE_SQL,
    "rollup_count": observations.ROLLUP_COUNT_SQL,
    "rollup_sum": observations.ROLLUP_SUM_SQL,
    "rollup_avg": observations.ROLLUP_AVG_SQL,
    "rollup_min": observations.ROLLUP_MIN_SQL,
    "rollup_max": observations.ROLLUP_MAX_SQL,
    "rollup_long": observations.ROLLUP_LONG_SQL,
    "rollup_report": observations.ROLLUP_REPORT_SQL,
    "derived_series_id": observations.DERIVED_SERIES_ID_SQL,
    "midpoint_stamp": observations.MIDPOINT_STAMP_SQL,
    "window_bounds": observations.WINDOW_BOUNDS_SQL,
    "drop_derived": observations.DROP_DERIVED_SQL,
    "numeric_only": observations.NUMERIC_ONLY_SQL,
    "parse_readings": observations.PARSE_READINGS_SQL,
    "downsample_archive": observations.DERIVED_SERIES_ROWS_SQL,
    "rollup_offset_zone": observations.OFFSET_ZONE_ROWS_SQL,
    "rollup_archive_dedupe": archive.CURRENT_ARCHIVE_SQL,
    "rollup_archive_upsert": archive.archive_upsert_sql(observations.DERIVED_SERIES_ROWS_SQL),
    "series_history": archive.SERIES_HISTORY_SQL,
    "resume_positions": offsets.RESUME_POSITIONS_SQL,
    "consumer_lag": offsets.CONSUMER_LAG_SQL,
    "rollup_gaps": observations.ROLLUP_GAPS_SQL,
    "time_weighted_average": observations.TIME_WEIGHTED_SQL,
    "state_history": observations.STATE_HISTORY_SQL,
}
