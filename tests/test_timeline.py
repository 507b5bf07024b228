"""Readings and states followed through time, also where a series spans many slices."""

import random

from obsroll.operators.timeline import stretches, time_weighted


def test_time_weighted_average_of_a_hot_series(spark):
    draw = random.Random(4)
    rows = {("hot", draw.randrange(-400_000, 400_000)): float(draw.randrange(9)) for _ in range(300)} | {("b", 30_000): 5.0}
    frame = spark.createDataFrame([(c, t, v) for (c, t), v in rows.items()] * 2 + [("b", 30_000, 4.0), ("b", 1, float("nan"))], "cid string, on bigint, v double")
    got = {(r.cid, r.window_start_ms): (r.v, r.covered_ms) for r in time_weighted(frame, slices=7).collect() if r.unit == "minutes"}
    times = sorted(t for c, t in rows if c == "hot")
    want = {}
    for start in {t // 60_000 * 60_000 for t in times}:
        held = [(rows["hot", t], min(n, start + 60_000) - max(t, start)) for t, n in zip(times, [*times[1:], 1 << 40])]
        held = [(v, ms) for v, ms in held if ms > 0]
        covered = sum(ms for _, ms in held)
        want["hot", start] = (sum(v * ms for v, ms in held) / covered, covered)
    assert got.pop(("b", 0)) == (5.0, 30_000)
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - want[k][0]) < 1e-9 and got[k][1] == want[k][1] for k in want)


def test_stretches_of_a_hot_series(spark):
    draw = random.Random(5)
    rows = [("a", "String", t, None, "on" if t < 150 else draw.choice(["on", "off"])) for t in range(300)]
    rows += [("a", "Boolean", 5, 1, "true"), ("a", "Boolean", 5, 2, "false"), ("a", "Boolean", 5, None, "x")]
    frame = spark.createDataFrame(rows * 2, "cid string, dataType string, on bigint, systemOn bigint, value string")
    want = []
    for _, _, t, _, value in rows[:300]:
        if want and want[-1][2] == value:
            want[-1][3] += 1
        else:
            if want:
                want[-1][1] = t
            want.append([t, None, value, 1])
    found = stretches(frame, slices=9).collect()
    assert sorted([r.from_ms, r.until_ms, r.value, r.readings] for r in found if r.dataType == "String") == want
    assert [(r.from_ms, r.until_ms, r.value, r.readings) for r in found if r.dataType == "Boolean"] == [(5, None, "false", 1)]
    assert stretches(frame.limit(0)).count() == 0
