import math

import pytest
from pyspark.sql import functions as F

from obsroll.operators import filters, rollup
from obsroll.operators.publish import derived_observations
from obsroll.plans.archive import derived_long
from helpers import T0, obs, obs_frame


def _wide(spark, rows):
    return {
        (r.cid, r.unit, r.window_start_ms): r
        for r in rollup.rollup_wide(filters.rollup_input(obs_frame(spark, rows))).collect()
    }


def test_five_statistics_both_units(spark):
    long = derived_long(obs_frame(spark, [obs(sec=10, value="1"), obs(sec=20, value="2"), obs(sec=30, value="3")]))
    got = {(r.out_cid, r.on_ms): (r.v, r.value) for r in long.collect()}
    assert len(got) == 10
    assert got[("a.aggregator.AVG.minutes", T0 + 30000)] == (2.0, "2.0")
    assert got[("a.aggregator.SUM.hours", T0 + 1800000)] == (6.0, "6.0")
    assert got[("a.aggregator.MIN.minutes", T0 + 30000)] == (1.0, "1.0")
    assert got[("a.aggregator.MAX.hours", T0 + 1800000)] == (3.0, "3.0")
    assert got[("a.aggregator.COUNT.minutes", T0 + 30000)] == (3.0, "3")


def test_max_and_min_of_negative_readings(spark):
    w = _wide(spark, [obs(sec=10, value="-5"), obs(sec=20, value="-1")])[("a", "minutes", T0)]
    assert (w.min, w.max) == (-5.0, -1.0)


def test_nan_is_skipped_by_min_max_and_spreads_to_sum(spark):
    w = _wide(spark, [obs(sec=10, value="1"), obs(sec=20, value="NaN"), obs(sec=30, value="-3")])[("a", "minutes", T0)]
    assert (w.min, w.max, w["count"]) == (-3.0, 1.0, 3)
    assert math.isnan(w.sum) and math.isnan(w.avg)
    only_nan = _wide(spark, [obs(sec=10, value="NaN")])[("a", "minutes", T0)]
    assert math.isnan(only_nan.min) and math.isnan(only_nan.max)


def test_infinities_follow_ieee(spark):
    w = _wide(spark, [obs(sec=10, value="Infinity"), obs(sec=20, value="-Infinity")])[("a", "minutes", T0)]
    assert math.isnan(w.sum) and w.max == math.inf and w.min == -math.inf


def test_numeric_gate_is_row_by_row(spark):
    rows = [obs(sec=10, value="1"), obs(sec=20, value="x", data_type="String"),
            obs(cid="b", sec=10, value="true", data_type="Boolean"), obs(cid="c", sec=10, value="1", data_type="number"),
            obs(cid="d", sec=10, value="1,5"), obs(cid="e", sec=10, value="2", data_type=None)]
    w = _wide(spark, rows)
    assert set(k[0] for k in w) == {"a"}
    assert w[("a", "minutes", T0)]["count"] == 1


def test_own_output_is_dropped(spark):
    rows = [obs(sec=10, value="1"), obs(cid="a.aggregator.AVG.minutes", sec=10, value="9"),
            obs(cid="my-aggregator-1", sec=10, value="9"), obs(cid="Aggregator", sec=10, value="4"), obs(cid=None, sec=10)]
    kept = filters.drop_derived(obs_frame(spark, rows)).select("cid").collect()
    assert sorted(r.cid for r in kept) == ["Aggregator", "a"]
    with pytest.raises(ValueError):
        filters.drop_derived(obs_frame(spark, rows), "")


def test_repeated_rows_all_count_and_cids_merge_across_accounts(spark):
    rows = [obs(sec=10, value="1", aid="x"), obs(sec=10, value="1", aid="x"), obs(sec=11, value="1", aid="y")]
    assert _wide(spark, rows)[("a", "minutes", T0)]["count"] == 3


def test_metadata_from_earliest_row(spark):
    rows = [obs(sec=20, value="1", aid="y", loc=[1.0, 2.0], attributes={"k": "y"}),
            obs(sec=10, value="2", aid="x", loc=[3.0, 4.0, 5.0], attributes={"k": "x"})]
    meta = rollup.rollup_metadata(filters.rollup_input(obs_frame(spark, rows))).where("unit = 'minutes'").first()
    assert (meta.aid, meta.loc, meta.attributes, meta.first_on, meta.n) == ("x", [3.0, 4.0, 5.0], {"k": "x"}, T0 + 10000, 2)


def test_statistic_choice(spark):
    wide = rollup.rollup_wide(filters.rollup_input(obs_frame(spark, [obs(sec=10, value="1"), obs(sec=20, value="3")])))
    assert rollup.to_long(wide, "NONE").count() == 0
    avg = rollup.to_long(wide, "AVG").collect()
    assert {r.stat for r in avg} == {"AVG"} and {r.v for r in avg} == {2.0}
    assert rollup.to_long(wide, "ALL").count() == 10


def test_derived_observation_is_stamped_at_window_middle(spark):
    cid = "5d6b7ef0-6c8a-4b0e-9f0e-2b2f4a0c9a11"
    on = 1595892070568  # 2020-07-27 23:21:10.568Z
    long = derived_long(obs_frame(spark, [obs(cid=cid, on=on, value="1.2")]))
    row = derived_observations(long.where("stat = 'AVG' AND unit = 'hours'")).first()
    assert row.cid == f"{cid}.aggregator.AVG.hours"
    assert (row.on, row.systemOn) == (1595892600000, 1595892600000)
    assert (row.value, row.dataType) == ("1.2", "Number")


def test_window_contents_masks_binary_and_sorts(spark):
    rows = [obs(sec=30, value="b", data_type="ByteArray"), obs(sec=10, value="z"), obs(sec=10, value=None),
            obs(sec=10, value="a", data_type="String")]
    got = rollup.window_contents(filters.drop_derived(obs_frame(spark, rows)), units=("minutes",)).first()
    assert got.size == 4
    assert [(r.on - T0, r.value) for r in got.readings] == [(10000, None), (10000, "a"), (10000, "z"), (30000, "*removed*")]


def test_minute_counts_add_up_to_hour_counts(spark, data_dir):
    from obsroll.plans.observations import rollup_count

    df = rollup_count(spark, f"{data_dir}/sf0.001")
    by_unit = df.groupBy("unit").agg(F.sum("v").alias("n")).collect()
    totals = {r.unit: r.n for r in by_unit}
    assert totals["minutes"] == totals["hours"] > 0
