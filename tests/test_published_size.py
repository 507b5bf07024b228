"""What the jobs write takes little disk: compressed messages, and no copies of their own output."""

import json
from pathlib import Path

from helpers import T0, obs, obs_frame, payload, records_frame
from obsroll.operators.publish import read_published
from obsroll.plans import archive, topic


def reading(minute, cid="a", value="1.5"):
    return {"cid": cid, "on": T0 + minute * 60_000, "value": value, "dataType": "Number", "attributes": {"room": "1"}}


def assert_small(spark, folder, messages):
    """The folder holds so many messages, in a quarter of their text's size at most."""
    texts = [r.payload for r in read_published(spark, folder).collect()]
    assert len(texts) == messages and all("value" in json.loads(t) for t in texts)
    assert 4 * sum(f.stat().st_size for f in Path(folder).rglob("part-*")) < sum(map(len, texts))


def test_batch_job_keeps_no_copy_of_its_own_output(spark, workdir):
    broken = b"{made up for the test"
    mixed = payload([reading(3), reading(3, value="no number")])
    own = [payload(reading(m, "a.aggregator.AVG.minutes")) for m in range(50)]
    records = records_frame(spark, [payload(reading(1)), *own, broken, b"[]", mixed])
    counts = topic.downsample_messages(spark, records.unionByName(records), workdir).where("stat = 'COUNT'")
    assert sorted((r.unit, r.v) for r in counts.collect()) == [("hours", 2.0), ("minutes", 1.0), ("minutes", 1.0)]
    kept = spark.read.parquet(f"{workdir}/records").orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.payload_text) for r in kept] == [(0, None), (51, broken.decode()), (53, mixed.decode())]
    rejected = spark.read.parquet(f"{workdir}/quarantine").orderBy("kafka_offset").collect()
    assert [(r.obs_index, r.reason, r.payload) for r in rejected] == [(None, "bad_json", broken.decode()), (1, "bad_number", mixed.decode())]


def test_batch_job_messages(spark, workdir):
    topic.downsample_messages(spark, records_frame(spark, [payload(reading(m)) for m in range(120)]), workdir)
    assert_small(spark, f"{workdir}/topic", 5 * 122)


def test_archive_job_messages(spark, workdir):
    archive.downsample_observations(spark, obs_frame(spark, [obs(sec=60 * m) for m in range(120)]), workdir)
    assert_small(spark, f"{workdir}/messages", 5 * 122)


def test_rollup_messages(spark, workdir):
    obs_frame(spark, [obs(sec=60 * m) for m in range(120)]).write.parquet(f"{workdir}/observations.parquet")
    written = {f.removeprefix("file://") for f in archive.publish_rollups(spark, workdir).inputFiles()}
    assert_small(spark, str(Path(written.pop()).parent), 5 * 122)


NOW = T0 + 86_400_000
