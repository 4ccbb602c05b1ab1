"""Tests for resolving log end offsets and consumer group start offsets without reading messages."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from rackpulse.sources.message_log import FolderLog, KafkaLog, get_end_offsets
from rackpulse.streaming.subscriptions import initial_positions_from_log
from tests.awkward_tables import NIGHT, write_rows
from tests.comparing import assert_rows

SUBSCRIBED = ("a", None, None)


@pytest.fixture
def folder_log(tmp_path):
    later = NIGHT + timedelta(minutes=1)
    positions = [
        ("a", 0, 4, NIGHT),
        ("a", 0, 9, later),
        ("a", 1, 2, later),
        ("b", 0, 7, NIGHT),
    ]
    write_rows(
        tmp_path / "0.parquet",
        "topic_messages",
        [(*pos, None, "{}") for pos in positions],
    )
    return FolderLog(str(tmp_path))


def test_folder_log_returns_last_offsets_without_reading_payloads(
    spark, folder_log, capsys
):
    offsets_df = folder_log.last_offsets(spark)
    assert_rows(offsets_df, [("a", 0, 9), ("a", 1, 2), ("b", 0, 7)])
    offsets_df.explain("formatted")
    read_schema = (
        "ReadSchema: struct<topic:string,partition_id:bigint,msg_offset:bigint>"
    )
    assert read_schema in capsys.readouterr().out


@pytest.mark.parametrize(
    ("start", "moment", "expected"),
    [
        ("earliest", None, []),
        ("latest", None, [("a", 0, 10), ("a", 1, 3)]),
        ("latest", NIGHT, [("a", 0, 5), ("a", 1, 2)]),
    ],
)
def test_consumer_group_starting_offsets(spark, folder_log, start, moment, expected):
    positions_df = initial_positions_from_log(
        spark, folder_log, "group", ["a"], start, moment
    )
    assert_rows(
        positions_df.select("topic", "partition_id", "next_offset"),
        [SUBSCRIBED, *expected],
    )


def test_starting_from_earliest_does_not_contact_broker(spark):
    # The broker address is a placeholder.
    positions_df = initial_positions_from_log(
        spark, KafkaLog("broker.example:9092"), "g", ["a"], "earliest"
    )
    assert_rows(
        positions_df.select("topic", "partition_id", "next_offset"), [SUBSCRIBED]
    )


def test_end_offsets_come_from_progress_of_empty_stream(spark):
    class LatestOffsetReader(DataSourceStreamReader):
        """Stub reader that starts at its latest offsets and reports them in Kafka connector format."""

        def latestOffset(self):
            return {"a": {"0": 2**40, "1": 0}, "b": {"12": 5}}

        def initialOffset(self):
            return self.latestOffset()

        def partitions(self, start, end):
            return [InputPartition(0)]

        def read(self, partition):
            return iter(())

    class IdleTopics(DataSource):
        def schema(self):
            return "topic string"

        def streamReader(self, schema):
            return LatestOffsetReader()

    spark.dataSource.register(IdleTopics)
    offsets_df = get_end_offsets(spark.readStream.load(format=IdleTopics.name()))
    assert_rows(offsets_df, [("a", 0, 2**40 - 1), ("a", 1, -1), ("b", 12, 4)])
