import json

from pyspark.sql import functions as F

from obsroll.plans.topic import LANDED_SCHEMA, land
from obsroll.sources import messages as msg
from obsroll.sources.messages import rejects
from helpers import T0, obs, obs_frame, records_frame

AID = "1c6a1b5e-3f0e-4a8e-9a55-7d0c1f2e3b4a"
CID = "8b0f6c2d-9e4a-4c1b-8d3e-2f5a6b7c8d9e"


def test_decode_one_object_with_keys_out_of_order(spark):
    body = ('{"dataType":"Boolean","attributes":{"key5":"value6","key1":"value1"},"loc":[100.12,300.12],'
            f'"value":"1","systemOn":1000000700000,"on":1000000700000,"cid":"{CID}","aid":"{AID}"}}')
    row = msg.decode(records_frame(spark, [body])).first()
    assert (row.aid, row.cid, row.on, row.systemOn, row.value) == (AID, CID, 1000000700000, 1000000700000, "1")
    assert row.loc == [100.12, 300.12] and row.attributes == {"key5": "value6", "key1": "value1"}
    assert row.dataType == "Boolean" and row.obs_index == 0 and row.reason is None


def test_encode_then_decode_gives_back_the_row(spark):
    rows = [(AID, CID, 1000000700000, 1000000800000, "test", [100.1, 200.2], {"key1": "value1", "key2": "value2"}, "String"),
            (None, "a<é", 12, None, " x ", [], {}, "Number")]
    frame = obs_frame(spark, rows)
    encoded = msg.encode(frame)
    first = encoded.collect()
    assert first[0].msg_key == CID
    assert "systemOn" not in json.loads(first[1].payload) and json.loads(first[1].payload)["loc"] == []
    back = msg.decode(records_frame(spark, [r.payload for r in first]))
    cols = ["aid", "cid", "on", "systemOn", "value", "loc", "attributes", "dataType"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, frame.collect()), key=repr)


def test_array_message_takes_earliest_time(spark):
    body = json.dumps([{"cid": "a", "on": T0 + 50000, "value": "1", "dataType": "Number"},
                       {"cid": "a", "on": T0 + 70000, "value": "3", "dataType": "Number"}])
    parsed = msg.parse_records(records_frame(spark, [body]))
    rec = parsed.first()
    assert rec.is_array and rec.n_obs == 2 and rec.event_time_ms == T0 + 50000
    flat = msg.flatten(parsed).collect()
    assert [r.obs_index for r in flat] == [0, 1] and {r.event_time_ms for r in flat} == {T0 + 50000}


def test_rejects_reasons_and_valid_siblings(spark):
    payloads = ["{bad", "", "null", "42", "[]", None, b"\x00\xff{\"on\":1}".decode("latin-1"),
                json.dumps([{"cid": "a", "value": "1", "dataType": "Number"},
                            {"cid": "a", "on": T0, "value": "abc", "dataType": "Number"},
                            {"on": T0, "value": "1", "dataType": "Number"},
                            {"cid": "a", "on": 9223372036854775807, "value": "1", "dataType": "Number"},
                            {"cid": "a", "on": "yesterday", "value": "1", "dataType": "Number"},
                            {"cid": "a", "on": T0, "value": "2", "dataType": "Number"},
                            {"cid": "a", "on": T0, "value": "abc", "dataType": "String"}])]
    recs = records_frame(spark, payloads)
    # the non-UTF-8 payload is made up for the test: replace its text with raw bytes
    recs = recs.withColumn("payload", F.when(F.col("kafka_offset") == 6, F.unhex(F.lit("00FF7B7D"))).otherwise(F.col("payload")))
    got = sorted((r.kafka_offset, r.obs_index, r.reason) for r in rejects(msg.parse_records(recs)).collect())
    assert got == [(0, None, "bad_json"), (1, None, "bad_json"), (2, None, "bad_json"), (3, None, "bad_json"),
                   (5, None, "bad_json"), (6, None, "bad_json"), (7, 0, "missing_on"), (7, 1, "bad_number"),
                   (7, 2, "missing_cid"), (7, 3, "bad_on"), (7, 4, "bad_on")]
    valid = msg.flatten(msg.parse_records(recs)).where("reason IS NULL").collect()
    assert sorted((r.obs_index, r.value) for r in valid) == [(5, "2"), (6, "abc")]


def test_lenient_fields(spark):
    body = '{"cid":"a<\\u00e9","on":"12","loc":["1.5",2],"extra":1,"value":12.50}'
    row = msg.decode(records_frame(spark, [body])).first()
    assert (row.cid, row.on, row.loc) == ("a<é", 12, [1.5, 2.0])
    assert row.value == "12.50"


def test_only_whole_json_is_decoded(spark):
    good = '{"cid":"a","on":1,"value":"x"}'
    bad = [good + good, good + ",", good + ',"x":1', good + "," + good, good + "]", good + "}", good + "],[" + good, f"[{good}],[{good}]",
           f"[{good}]]", f"[{good}],1", good + " x", "{'cid':'a'}", '{"cid":"a","value":NaN}', '{"cid":"a","value":012}', f"[[{good}]]", "[1]"]
    fine = [f" {good}\n", f"\t[{good} , {good}] ", "[]", "{}"]
    parsed = msg.parse_records(records_frame(spark, bad + fine)).orderBy("kafka_offset").collect()
    assert [r.n_obs for r in parsed] == [None] * len(bad) + [1, 2, 0, 1]


def test_numbers_keep_their_text(spark):
    sent = ["12.50", "1E3", "-0", "-0.0", "1e-07", "123456789012345678901234567890", "true", '"7.0"']
    bodies = [f'{{"cid":"say \\"value\\":1.50,","value" : {v} ,"on":1}}' for v in sent]
    rows = msg.decode(records_frame(spark, bodies)).orderBy("kafka_offset").collect()
    assert [r.value for r in rows] == [v.strip('"') for v in sent]
    assert {r.cid for r in rows} == {'say "value":1.50,'}


def test_a_field_of_the_wrong_kind_spares_the_others(spark):
    body = '[{"cid":"a","on":1,"loc":"here","value":"x"},{"cid":"b","on":2,"attributes":3,"value":"y"}]'
    rows = msg.decode(records_frame(spark, [body, body[1:-1].split("},")[0] + "}"])).orderBy("kafka_offset", "obs_index").collect()
    assert [(r.cid, r.on, r.value, r.loc, r.attributes) for r in rows] == [("a", 1, "x", None, None), ("b", 2, "y", None, None), ("a", 1, "x", None, None)]


def test_exported_copies_count_once(spark):
    body = json.dumps({"cid": "a", "on": T0, "value": "1", "dataType": "Number"})
    recs = records_frame(spark, [body]).unionByName(records_frame(spark, [body]))
    assert msg.decode(recs).count() == 1


def test_observation_frame_round_trip_of_events_style_rows(spark):
    frame = obs_frame(spark, [obs(sec=1, value="1.0")])
    assert msg.encode(frame).count() == 1


def test_landing_twice_adds_no_row(spark, workdir):

    body = json.dumps([{"cid": "a", "on": T0, "value": "1", "dataType": "Number"},
                       {"cid": "b", "on": T0 + 86_400_000, "value": "x", "dataType": "Number"}])
    flat = msg.decode(records_frame(spark, [body, "{bad"]))
    land(flat, f"{workdir}/landed")
    land(flat, f"{workdir}/landed")
    got = spark.read.schema(LANDED_SCHEMA).parquet(f"{workdir}/landed").collect()
    assert sorted((r.cid, str(r.event_date), r.reason) for r in got) == [("a", "2024-01-01", None), ("b", "2024-01-02", "bad_number")]


def test_landing_another_batch_of_the_same_day_keeps_the_first(spark, workdir):
    body = json.dumps({"cid": "a", "on": T0, "value": "1", "dataType": "Number"})
    for offset in (0, 1, 0):
        land(msg.decode(records_frame(spark, [body], start_offset=offset)), f"{workdir}/landed")
    got = spark.read.schema(LANDED_SCHEMA).parquet(f"{workdir}/landed").collect()
    assert sorted(r.kafka_offset for r in got) == [0, 1]


def test_every_time_is_decoded_or_rejected_without_an_error(spark):
    times = [-(2**63), 2**63 - 1, 10**16, T0]
    bodies = [json.dumps({"cid": "a", "on": t, "value": "1", "dataType": "Number"}) for t in times]
    parsed = msg.parse_records(records_frame(spark, bodies))
    assert [r.on for r in msg.flatten(parsed).orderBy("kafka_offset").collect()] == times
    assert [r.event_time_ms for r in parsed.orderBy("kafka_offset").collect()] == [None, None, None, T0]
    assert [r.reason for r in msg.rejects(parsed).collect()] == ["bad_on"] * 3
