import random

from pyspark.sql import functions as F

from obsroll.operators.stream_rollup import emitted_windows, late_rows, replay_windows
from obsroll.operators.watermark import arrival_scan

UNITS = {"minutes": 60000, "hours": 3600000}


def brute_force_stream(records, delay_ms=0):
    """Record-at-a-time model: records are (order, time, [(cid, v), ...]) in arrival order."""
    wm = None
    state, late = {}, []
    for order, t, rows in records:
        for cid, v in rows:
            for unit, d in UNITS.items():
                start = t - t % d
                if wm is not None and start + d <= wm - delay_ms:
                    late.append((order, cid, unit, start))
                else:
                    state.setdefault((cid, unit, start), []).append(v)
        if rows:
            wm = t if wm is None else max(wm, t)
    closed = {k: v for k, v in state.items() if wm is not None and k[2] + UNITS[k[1]] <= wm - delay_ms}
    return closed, sorted(late)


def _random_records(seed, n=400):
    rnd = random.Random(seed)
    recs, t = [], 10_000_000
    for i in range(n):
        t += rnd.randint(0, 20000)
        lateness = rnd.choice([0, 0, 0, rnd.randint(0, 120000), rnd.randint(0, 7200000)])
        rows = [(rnd.choice("abc"), float(rnd.randint(-5, 5))) for _ in range(rnd.choice([0, 1, 1, 2]))]
        recs.append((i, t - lateness, rows))
    return recs


def _frame(spark, recs):
    rows = [(order, t, cid, v) for order, t, obs in recs for cid, v in obs]
    return spark.createDataFrame(rows, "ord long, event_time_ms long, cid string, v double")


def test_arrival_scan_equals_running_max(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, rnd.randint(0, 10_000)])) for i in range(500)]
    df = spark.createDataFrame(rows, "ord long, t long")
    got = {r.ord: (r.wm_through_ms, r.arrival_rank) for r in arrival_scan(df, ["ord"], "t", slices=7, with_rank=True).collect()}
    best = None
    for i, t in rows:
        if t is not None:
            best = t if best is None else max(best, t)
        assert got[i] == (best, i + 1)


def test_replay_matches_record_at_a_time(spark):
    for seed, delay in [(1, 0), (2, 0), (3, 600000)]:
        recs = _random_records(seed)
        closed, late = brute_force_stream(recs, delay)
        windows = replay_windows(_frame(spark, recs), ["ord"], "event_time_ms", delay)
        got = {(r.cid, r.unit, r.window_start_ms): (r["count"], r["sum"]) for r in emitted_windows(windows).collect()}
        want = {k: (len(v), sum(v)) for k, v in closed.items()}
        assert got == want
        got_late = sorted((r.ord, r.cid, r.unit, r.window_start_ms) for r in late_rows(windows).collect())
        assert got_late == late


def test_row_late_for_minute_still_counts_in_hour(spark):
    t0 = 1704067200000
    recs = [(0, t0 + 10000, [("a", 1.0)]), (1, t0 + 50000, [("a", 1.0)]), (2, t0 + 20000, [("a", 1.0)]),
            (3, t0 + 60000, [("a", 1.0)]), (4, t0 + 30000, [("a", 1.0)]), (5, t0 + 3600000, [("a", 1.0)])]
    windows = replay_windows(_frame(spark, recs), ["ord"], "event_time_ms", 0)
    got = {(r.unit, r.window_start_ms - t0): r["count"] for r in emitted_windows(windows).collect()}
    assert got == {("minutes", 0): 3, ("minutes", 60000): 1, ("hours", 0): 5}
    assert [(r.ord, r.unit) for r in late_rows(windows).collect()] == [(4, "minutes")]


def test_slowest_partition_governs_record_by_record(spark):
    for seed, delay in [(4, 0), (5, 90_500)]:
        rnd = random.Random(seed)
        recs = [(order, t, rnd.choice([0, 0, 1, 2]), bool(rows)) for order, t, rows in _random_records(seed, 300)]
        marks, late, counts = {0: None, 1: None, 2: None}, [], {}
        for order, t, part, counted in recs:
            known = [m for m in marks.values() if m is not None]
            wm = min(known) - delay if len(known) == 3 else None
            for unit, d in UNITS.items() if counted else ():
                start = t - t % d
                if wm is not None and start + d <= wm:
                    late.append((order, unit))
                else:
                    counts[(unit, start)] = counts.get((unit, start), 0) + 1
            marks[part] = t if marks[part] is None else max(marks[part], t)
        final = min(marks.values()) - delay
        rows = [(o, t, p, "a", 1.0, True, c) for o, t, p, c in recs]
        frame = spark.createDataFrame(rows, "ord long, event_time_ms long, part int, cid string, v double, moves boolean, accepted boolean")
        windows = replay_windows(frame, ["ord"], delay_ms=delay, partition_col="part")
        assert sorted((r.ord, r.unit) for r in late_rows(windows).collect()) == sorted(late) and late
        got = {(r.unit, r.window_start_ms): r["count"] for r in emitted_windows(windows).collect()}
        assert got == {k: n for k, n in counts.items() if k[1] + UNITS[k[0]] <= final}
