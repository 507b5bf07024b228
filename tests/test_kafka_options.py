import pytest

from obsroll.sources.kafka import kafka_reader_options, kafka_writer_options, starting_offsets


def test_reader_reads_committed_records_from_latest():
    opts = kafka_reader_options("broker:9092", "metrics")
    assert opts["subscribe"] == "metrics"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.isolation.level"] == "read_committed"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_lost_records_are_an_error():
    assert kafka_reader_options("broker:9092", "metrics")["failOnDataLoss"] == "true"


def test_starting_offsets(spark):
    positions = spark.createDataFrame([(1, 7), (0, 12)], "kafka_partition int, start_offset bigint")
    assert starting_offsets(positions, "metrics") == '{"metrics": {"0": 12, "1": 7}}'


def test_writer_needs_servers_and_topic():
    assert kafka_writer_options("broker:9092", "metrics") == {"kafka.bootstrap.servers": "broker:9092", "topic": "metrics"}
    with pytest.raises(ValueError):
        kafka_writer_options("broker:9092", "")
    with pytest.raises(ValueError):
        kafka_reader_options("", "metrics")
