"""The topic queries agree with the record-at-a-time record-at-a-time model on the
real (dirty) export tables."""

import math
import os

import pytest

from obsroll.plans import stream, topic
import topic_model as ref


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def _same(got: dict, want: dict):
    assert set(got) == set(want)
    bad = [k for k in want if not _close(got[k], want[k])]
    assert not bad, bad[:5]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.exists(f"{path}/metric_messages.parquet"):
        pytest.skip("no topic export at this scale")
    return path


@pytest.fixture(scope="module")
def model(base):
    return ref.observations(ref.load_records(f"{base}/metric_messages.parquet"))


def test_decode_and_rejects(spark, base, model):
    got = {(r.kafka_partition, r.kafka_offset, r.obs_index): (r.cid, r.on, r.value, r.dataType)
           for r in topic.decode_messages(spark, base).collect()}
    want = {}
    for key, t, obs in model:
        for i, o, _ in obs or []:
            want[(key[0], key[1], i)] = (o.get("cid"), ref._int(o.get("on")), ref._text(o.get("value")), o.get("dataType"))
    assert got == want
    got_rej = sorted((r.kafka_partition, r.kafka_offset, r.obs_index if r.obs_index is not None else -1, r.reason)
                     for r in topic.reject_invalid(spark, base).collect())
    want_rej = sorted([(k[0], k[1], -1, "bad_json") for k, t, obs in model if obs is None] +
                      [(k[0], k[1], i, why) for k, t, obs in model for i, o, why in obs or [] if why])
    assert got_rej == want_rej


def test_event_time(spark, base, model):
    got = {(r.kafka_partition, r.kafka_offset): (r.event_time_ms, r.n_obs) for r in topic.message_event_time(spark, base).collect()}
    want = {k: (t, len(obs)) for k, t, obs in model if obs is not None and t is not None}
    assert got == want


def test_batch_job(spark, base, model):
    got = {(r.out_cid, r.on_ms): r.v for r in topic.downsample_batch(spark, base).collect()}
    _same(got, ref.batch(model))


def test_stream_replay_and_late_rows_and_watermark(spark, base, model):
    want, late, marks = ref.stream(model, stream.REPLAY_NOW_MS)
    _same({(r.out_cid, r.on_ms): r.v for r in stream.downsample_stream(spark, base).collect()}, want)
    got_late = sorted((r.kafka_partition, r.kafka_offset, r.obs_index, r.unit) for r in stream.stream_late_data(spark, base).collect())
    assert got_late == late
    got_wm = {(r.kafka_partition, r.kafka_offset): (r.arrival_rank, r.watermark_ms) for r in stream.stream_watermark(spark, base).collect()}
    assert got_wm == {k: (i + 1, wm) for i, (k, wm) in enumerate(marks)}


def test_stream_with_delay(spark, base, model):
    want, _, _ = ref.stream(model, stream.REPLAY_NOW_MS, delay_ms=600_000)
    _same({(r.out_cid, r.on_ms): r.v for r in stream.downsample_stream_delayed(spark, base).collect()}, want)


def test_replay_equals_model(spark, base, model):
    want, late, _ = ref.stream(model, stream.REPLAY_NOW_MS)
    _same({(r.out_cid, r.on_ms): r.v for r in stream.replay_results(spark, base).collect()}, want)
    got_late = sorted((r.kafka_partition, r.kafka_offset, r.obs_index, r.unit) for r in stream.replay_late_rows(spark, base).collect())
    assert got_late == late


def test_stream_rejects(spark, base, model):
    got = sorted((r.kafka_partition, r.kafka_offset, -1 if r.obs_index is None else r.obs_index, r.reason)
                 for r in stream.stream_rejects(spark, base).collect())
    want = [(k[0], k[1], -1, "bad_json") for k, t, obs in model if obs is None]
    want += [(k[0], k[1], i, why) for k, t, obs in model for i, o, why in obs or [] if why]
    want += [(k[0], k[1], i, "future") for k, t, obs in model for i, o, why in obs or []
             if ref.accepted(o, why) and t > stream.REPLAY_NOW_MS]
    assert got == sorted(want)
    assert sorted(map(tuple, stream.replay_rejects(spark, base).collect()), key=repr) == sorted(
        map(tuple, stream.stream_rejects(spark, base).collect()), key=repr)


def test_observation_time_and_future_replay(spark, base, model):
    _same({(r.out_cid, r.on_ms): r.v for r in topic.rollup_observation_time(spark, base).collect()}, ref.batch_own_time(model))
    _same({(r.out_cid, r.on_ms): r.v for r in stream.future_replay(spark, base).collect()},
          ref.future_batch(model, stream.REPLAY_NOW_MS))


def test_landed_table(spark, base, model):
    import datetime as dt

    got = {(r.kafka_partition, r.kafka_offset, r.obs_index): (r.on, r.event_date, r.reason)
           for r in topic.land_observations(spark, base).collect()}
    want = {}
    for key, t, obs in model:
        for i, o, why in obs or []:
            on = ref._int(o.get("on"))
            day = dt.datetime.fromtimestamp(on / 1000, tz=dt.timezone.utc).date() if on is not None and abs(on) <= ref.MAX_MS else None
            want[(key[0], key[1], i)] = (on, day, why)
    assert got == want


def test_partition_watermark(spark, base, model):
    records = ref.load_records(f"{base}/metric_messages.parquet")
    want = ref.stream_per_partition(records, model, stream.REPLAY_NOW_MS)
    _same({(r.out_cid, r.on_ms): r.v for r in stream.partition_watermark_parity(spark, base).collect()}, want)


def test_quarantine_summary(spark, base, model):
    from collections import Counter

    rows = [("bad_json", k) for k, t, obs in model if obs is None]
    rows += [(why, k) for k, t, obs in model for i, o, why in obs or [] if why]
    want = {r: (n, len({k for w, k in rows if w == r})) for r, n in Counter(w for w, _ in rows).items()}
    got = {r.reason: (r.n, r.records) for r in topic.quarantine_summary(spark, base).collect()}
    assert got == want


def test_flatten_and_future_guard(spark, base, model):
    got = {(r.kafka_partition, r.kafka_offset): (r.n_obs, r.is_array) for r in topic.flatten_messages(spark, base).collect()}
    records = ref.load_records(f"{base}/metric_messages.parquet")
    want = {}
    for r in records:
        parsed = ref.parse(r["payload"])
        want[(r["kafka_partition"], r["kafka_offset"])] = (None, None) if parsed is None else (len(parsed[0]), parsed[1])
    assert got == want
    fut = sorted((r.kafka_partition, r.kafka_offset, r.obs_index, r.event_time_ms) for r in stream.future_guard(spark, base).collect())
    want_fut = sorted((k[0], k[1], i, t) for k, t, obs in model for i, o, why in obs or []
                      if ref.accepted(o, why) and t > stream.REPLAY_NOW_MS)
    assert fut == want_fut


def test_single_unit_streams(spark, base, model):
    want, _, _ = ref.stream(model, stream.REPLAY_NOW_MS)
    for fn, unit in ((stream.stream_minutes, "minutes"), (stream.stream_hours, "hours")):
        got = {(r.out_cid, r.on_ms): r.v for r in fn(spark, base).collect()}
        _same(got, {k: v for k, v in want.items() if k[0].endswith("." + unit)})


def test_partition_watermark_replay_equals_live(spark, base):
    _same({(r.out_cid, r.on_ms): r.v for r in stream.replay_partition_watermark(spark, base).collect()},
          {(r.out_cid, r.on_ms): r.v for r in stream.partition_watermark_parity(spark, base).collect()})
