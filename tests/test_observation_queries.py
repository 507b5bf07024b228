"""Queries over landed observations without expected-result SQL, checked
against plain-Python versions on the real tables."""

import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from obsroll.plans import archive, observations

NUMBER = re.compile(r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$")
UNITS = {"minutes": 60_000, "hours": 3_600_000}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(base):
    return pq.read_table(f"{base}/observations.parquet").to_pylist()


def kept(rows):
    for r in rows:
        if r["cid"] is None or "aggregator" in r["cid"] or r["dataType"] != "Number" or r["on"] is None:
            continue
        if r["value"] is None or not NUMBER.match(r["value"]):
            continue
        yield r, float(r["value"].strip())


def windows(rows, with_all_types=False):
    out = {}
    source = ((r, None) for r in rows if r["cid"] is not None and "aggregator" not in r["cid"] and r["on"] is not None) \
        if with_all_types else kept(rows)
    for r, v in source:
        for unit, d in UNITS.items():
            out.setdefault((r["cid"], unit, r["on"] - r["on"] % d), []).append((r, v))
    return out


def java_double(x: float) -> str:
    """Java's Double.toString: shortest digits, plain between 1e-3 and 1e7,
    otherwise d.dddE<n>."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    _, digits, exp = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digits))
    point = len(digits) + exp  # position of the decimal point in the digit string
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        whole, frac = digits[:point].ljust(point, "0"), digits[point:]
        return f"{sign}{whole}.{frac or '0'}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def test_java_double_text():
    assert [java_double(v) for v in (2.0, -0.5, 1e7, 1.0e-4, 123456.789, 0.001, 12345678.9, -3.25e-5)] == [
        "2.0", "-0.5", "1.0E7", "1.0E-4", "123456.789", "0.001", "1.23456789E7", "-3.25E-5"]


def test_metadata_comes_from_an_earliest_row(spark, base, rows):
    want = windows(rows)
    got = observations.rollup_metadata(spark, base).collect()
    assert len(got) == len(want)
    for g in got:
        key = (g.cid, g.unit, int(g.window_start.timestamp() * 1000))
        members = want[key]
        first = min(r["on"] for r, _ in members)
        assert (g.first_on, g.n) == (first, len(members))
        candidates = [(r["aid"], r["loc"], r["attributes"], r["dataType"]) for r, _ in members if r["on"] == first]
        attrs = dict(g.attributes) if g.attributes is not None else None
        assert any((c[0], c[1], dict(c[2]) if c[2] is not None else None, c[3]) == (g.aid, g.loc, attrs, g.dataType)
                   for c in candidates)


def test_window_contents(spark, base, rows):
    want = {}
    for key, members in windows(rows, with_all_types=True).items():
        readings = sorted(((r["on"], "*removed*" if r["dataType"] == "ByteArray" else r["value"]) for r, _ in members),
                          key=lambda t: (t[0], t[1] is not None, t[1] or ""))
        want[key] = (len(members), readings)
    got = {(g.cid, g.unit, int(g.window_start.timestamp() * 1000)): (g.size, [(x.on, x.value) for x in g.readings])
           for g in observations.window_contents(spark, base).collect()}
    assert got == want


def test_format_results(spark, base, rows):
    want = {}
    for key, members in windows(rows).items():
        vs = [v for _, v in members]
        clean = [v for v in vs if not math.isnan(v)]
        want[key + ("COUNT",)] = str(len(vs))
        want[key + ("MIN",)] = java_double(min(clean)) if clean else "NaN"
        want[key + ("MAX",)] = java_double(max(clean)) if clean else "NaN"
    got = {(g.cid, g.unit, int(g.window_start.timestamp() * 1000), g.stat): g.value
           for g in observations.format_results(spark, base).collect()}
    assert got == want


def test_encode_messages_round_trip_as_json(spark, base, rows):
    got = observations.encode_messages(spark, base).collect()
    assert len(got) == len(rows)

    def norm(p):
        return json.dumps(json.loads(p), sort_keys=True)

    want = sorted(json.dumps({k: (dict(v) if k == "attributes" else v) for k, v in r.items() if v is not None}, sort_keys=True)
                  for r in rows)
    assert sorted(norm(g.payload) for g in got) == want
    assert sorted((g.msg_key is None, g.msg_key or "") for g in got) == sorted((r["cid"] is None, r["cid"] or "") for r in rows)


def test_publish_rollups_payloads(spark, base, rows):
    got = [json.loads(g.payload) for g in archive.publish_rollups(spark, base).collect()]
    by_key = {(p["cid"], p["on"]): p for p in got}
    assert len(by_key) == len(got)
    for (cid, unit, start), members in windows(rows).items():
        first = min(r["on"] for r, _ in members)
        p = by_key[(f"{cid}.aggregator.COUNT.{unit}", start + UNITS[unit] // 2)]
        assert p["value"] == str(len(members)) and p["systemOn"] == p["on"] and p["dataType"] == "Number"
        assert p.get("aid") in {r["aid"] for r, _ in members if r["on"] == first}
