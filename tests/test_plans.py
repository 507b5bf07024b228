"""Plan shapes that matter at scale."""

import contextlib
import io

from obsroll.plans import observations, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_is_parsed_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for df in (topic.decode_messages(spark, base), topic.message_event_time(spark, base),
               topic.rejects(topic.parsed_records(spark, base))):
        assert _plan(df).count("from_json(") == 1


def test_rollup_is_one_partial_aggregation_over_a_pruned_scan(spark, data_dir):
    df = observations.rollup_wide(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert plan.count("HashAggregate") == 2
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    assert "ReadSchema: struct<cid:string,on:bigint,value:string,dataType:string>" in formatted
    assert "EqualTo(dataType,Number)" in formatted
