"""Every query with expected-result SQL gives the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from obsroll.compare import compare_frames
from obsroll.plans import archive, observations, offsets
from obsroll.plans.oracle import ORACLE_SQL

QUERIES = {
    "rollup_wide": observations.rollup_wide,
    "rollup_count": observations.rollup_count,
    "rollup_sum": observations.rollup_sum,
    "rollup_avg": observations.rollup_avg,
    "rollup_min": observations.rollup_min,
    "rollup_max": observations.rollup_max,
    "rollup_long": observations.rollup_long,
    "rollup_report": observations.rollup_report,
    "derived_series_id": observations.derived_series_id,
    "midpoint_stamp": observations.midpoint_stamp,
    "window_bounds": observations.window_bounds,
    "drop_derived": observations.drop_derived,
    "numeric_only": observations.numeric_only,
    "parse_readings": observations.parse_readings,
    "downsample_archive": archive.downsample_archive,
    "rollup_offset_zone": observations.rollup_offset_zone,
    "rollup_archive_dedupe": archive.rollup_archive_dedupe,
    "rollup_archive_upsert": archive.rollup_archive_upsert,
    "series_history": archive.series_history,
    "resume_positions": offsets.resume_positions,
    "consumer_lag": offsets.consumer_lag,
    "rollup_gaps": observations.rollup_gaps,
    "time_weighted_average": observations.time_weighted_average,
    "state_history": observations.state_history,
}


@pytest.fixture(scope="module")
def tables(data_dir):
    base = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return base, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, tables, name):
    base, con = tables
    got = QUERIES[name](spark, base).toArrow()
    want = con.sql(ORACLE_SQL[name]).to_arrow_table()
    assert compare_frames(got, want) == []
    assert got.num_rows > 0
