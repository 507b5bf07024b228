"""A record-at-a-time Python model of the job over a topic export, that the
Spark queries are tested against. It reads the export with
pyarrow and follows the rules in plain loops, one record after another."""

import json
import math
import re

import pyarrow.parquet as pq

NUMBER = re.compile(r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
MAX_MS = 9_223_372_036_854_775
UNITS = {"minutes": 60_000, "hours": 3_600_000}
STATS = ["AVG", "SUM", "MIN", "MAX", "COUNT"]


class NumberText(str):
    """A JSON number with a fraction or an exponent, as it was written."""


def _no_json(name):
    raise ValueError(name)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and INTEGER.match(v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def reading(value):
    if value is None or not NUMBER.match(value):
        return None
    return float(value.strip())


def reason(o):
    if o.get("on") is None:
        return "missing_on"
    n = _int(o.get("on"))
    if n is None or abs(n) > MAX_MS:
        return "bad_on"
    if o.get("cid") is None:
        return "missing_cid"
    if o.get("dataType") == "Number" and reading(_text(o.get("value"))) is None:
        return "bad_number"
    return None


def parse(payload):
    """(observations, is_array) or None for bad JSON."""
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
        doc = json.loads(text, parse_float=NumberText, parse_constant=_no_json)
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(doc, dict):
        return [doc], False
    if isinstance(doc, list) and all(isinstance(o, dict) for o in doc):
        return doc, True
    return None


def load_records(path):
    """Distinct records in arrival order: (partition, offset, ts, payload)."""
    t = pq.read_table(path, columns=["kafka_partition", "kafka_offset", "kafka_ts", "payload"]).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    return sorted(seen.values(), key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]))


def observations(records):
    """Per record: (key, event_time or None, [(index, obs, reason)]) or (key, None, None) for bad JSON."""
    out = []
    for r in records:
        key = (r["kafka_partition"], r["kafka_offset"])
        parsed = parse(r["payload"])
        if parsed is None:
            out.append((key, None, None))
            continue
        obs, _ = parsed
        times = [n for n in (_int(o.get("on")) for o in obs) if n is not None and abs(n) <= MAX_MS]
        out.append((key, min(times) if times else None, [(i, o, reason(o)) for i, o in enumerate(obs)]))
    return out


def accepted(o, why, service="aggregator"):
    return why is None and service not in o["cid"] and o.get("dataType") == "Number"


def _stats(vs):
    clean = [v for v in vs if not math.isnan(v)]
    s = sum(vs)
    return {"AVG": s / len(vs), "SUM": s, "MIN": min(clean) if clean else math.nan,
            "MAX": max(clean) if clean else math.nan, "COUNT": float(len(vs))}


def derived(groups):
    rows = {}
    for (cid, unit, start), vs in groups.items():
        for stat, v in _stats(vs).items():
            rows[(f"{cid}.aggregator.{stat}.{unit}", start + UNITS[unit] // 2)] = v
    return rows


def batch(decoded):
    groups = {}
    for key, t, obs in decoded:
        for i, o, why in obs or []:
            if accepted(o, why):
                for unit, d in UNITS.items():
                    groups.setdefault((o["cid"], unit, t - t % d), []).append(reading(_text(o.get("value"))))
    return derived(groups)


def stream(decoded, now_ms, delay_ms=0):
    """Record-at-a-time: (published rows, late rows, watermark after each record)."""
    wm, groups, late, marks = None, {}, [], []
    for key, t, obs in decoded:
        moved = False
        for i, o, why in obs or []:
            if not accepted(o, why) or t > now_ms:
                continue
            moved = True
            for unit, d in UNITS.items():
                start = t - t % d
                if wm is not None and start + d <= wm - delay_ms:
                    late.append((key[0], key[1], i, unit))
                else:
                    groups.setdefault((o["cid"], unit, start), []).append(reading(_text(o.get("value"))))
        if moved:
            wm = t if wm is None else max(wm, t)
        marks.append((key, wm))
    closed = {k: v for k, v in groups.items() if wm is not None and k[2] + UNITS[k[1]] <= wm - delay_ms}
    return derived(closed), sorted(late), marks


def batch_own_time(decoded):
    groups = {}
    for key, t, obs in decoded:
        for i, o, why in obs or []:
            if accepted(o, why):
                on = _int(o.get("on"))
                for unit, d in UNITS.items():
                    groups.setdefault((o["cid"], unit, on - on % d), []).append(reading(_text(o.get("value"))))
    return derived(groups)


def future_batch(decoded, now_ms):
    groups = {}
    for key, t, obs in decoded:
        for i, o, why in obs or []:
            if accepted(o, why) and t > now_ms:
                for unit, d in UNITS.items():
                    groups.setdefault((o["cid"], unit, t - t % d), []).append(reading(_text(o.get("value"))))
    return derived(groups)


def stream_per_partition(records, decoded, now_ms):
    """One watermark per partition (largest time of its records dated no later
    than the clock), the smallest governing; a partition without any holds all."""
    parts = sorted({r["kafka_partition"] for r in records})
    marks = {p: None for p in parts}
    groups = {}
    for key, t, obs in decoded:
        known = [m for m in marks.values() if m is not None]
        wm = min(known) if len(known) == len(marks) else None
        for i, o, why in obs or []:
            if not accepted(o, why) or t > now_ms:
                continue
            for unit, d in UNITS.items():
                start = t - t % d
                if wm is None or start + d > wm:
                    groups.setdefault((o["cid"], unit, start), []).append(reading(_text(o.get("value"))))
        if obs is not None and t is not None and t <= now_ms:
            p = key[0]
            marks[p] = t if marks[p] is None else max(marks[p], t)
    known = [m for m in marks.values() if m is not None]
    final = min(known) if len(known) == len(marks) else None
    closed = {k: v for k, v in groups.items() if final is not None and k[2] + UNITS[k[1]] <= final}
    return derived(closed)
