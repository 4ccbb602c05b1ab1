"""Tests for incremental table loads, the shared folder and Kafka connector options."""

from __future__ import annotations

import logging
import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from rackpulse.functions.times import HOUR
from rackpulse.model import DEFAULT_DAY, TOPICS
from rackpulse.plans.alerting.incremental import HourlyAlertTable, upsert_alert_table
from rackpulse.plans.alerting.rules import rule_table_alerts
from rackpulse.plans.history.archive import Archive, archive_landed_readings
from rackpulse.plans.ingest.landed_lines import load_lines
from rackpulse.session import (
    build_session,
    derive_session,
    configure_shuffle_partitions,
)
from rackpulse.sources.message_log import (
    END_TOPIC,
    FolderLog,
    KafkaLog,
    from_kafka_records,
    to_kafka_records,
)
from rackpulse.sources.outputs import write_result
from rackpulse.sources.tables import MESSAGE_SCHEMA, SCHEMAS, read_table
from rackpulse.sources.versioned import VersionedTable
from rackpulse.sources.workspace import CHECKPOINT_SETTING, get_shared_folder
from rackpulse.sql_definitions import sql_definition
from rackpulse.streaming.replay import Replay
from rackpulse.streaming.runner import stateful_session
from tests.awkward_tables import NIGHT, read_rows, write_rows, write_tables
from tests.comparing import assert_matches_sql, assert_rows, make_df


def test_overlapping_archive_loads_do_not_duplicate_rows(spark, awkward_dir, tmp_path):
    archive = Archive(spark, str(tmp_path))
    landed = {topic: read_table(spark, awkward_dir, topic.table) for topic in TOPICS}
    archive.load(
        {topic: df.filter("ts < '23:10'") for topic, df in landed.items()}, DEFAULT_DAY
    )
    archive.load(landed, DEFAULT_DAY)
    assert_matches_sql(
        archive.summary(), sql_definition(archive_landed_readings), awkward_dir
    )
    assert archive.unusable().count() == archive.unusable().distinct().count() > 0
    assert list(tmp_path.glob("records/metric=cpu_pct/hour=*"))


def test_hourly_runs_can_resume_mid_hour(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    partial_df = messages_df.filter("broker_time < TIMESTAMP_NTZ '2025-03-13 00:15:00'")
    for input_df in (partial_df, messages_df):
        table = HourlyAlertTable(spark, str(tmp_path))
        table.catch_up(input_df)
    assert_matches_sql(table.read(), sql_definition(upsert_alert_table), awkward_dir)


def test_upsert_rewrites_only_affected_partitions_and_prunes_only_own_versions(
    spark, tmp_path
):
    schema = "at_us bigint, amount bigint"

    def upsert_row(table: VersionedTable, hour: int, version: int) -> None:
        def merge(df):
            return df.groupBy("at_us").agg(F.sum("amount").alias("amount"))

        table.upsert(make_df(spark, schema, [(hour * HOUR, 1)]), version, merge)

    previous_table, table = (
        VersionedTable(str(tmp_path), schema, "at_us", keep=1) for _ in range(2)
    )
    upsert_row(previous_table, hour=0, version=0)
    for hour, version in [(0, 1), (1, 2), (1, 3), (1, 4), (1, 4)]:
        upsert_row(table, hour, version)
    (tmp_path / "version=5" / "hour=1").mkdir(parents=True)
    assert_rows(table.read(spark), [(0, 2), (HOUR, 3)])
    assert table.versions(spark) == [0, 1, 3, 4]


def test_write_result_never_overwrites_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_result(spark.range(1), str(path), replace=True)
    assert notes_path.read_text() == "keep"


def test_write_result_does_not_overwrite_by_default(spark, tmp_path):
    assert write_result(spark.range(2), str(tmp_path)).rows == 2
    with pytest.raises(FileExistsError):
        write_result(spark.range(1), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_strict_mode_quarantines_and_reports_malformed_lines(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = ["ts,server_id,cpu_pct", "10:00:00,a,1", "10:00:05,a,high"]
    rows = [
        ("cpu.csv", line_no, "topic-cpu", line) for line_no, line in enumerate(lines, 1)
    ]
    with pytest.raises(ValueError, match="Line 3 of cpu.csv"):
        load_lines(
            make_df(spark, SCHEMAS["landed_lines"], rows), str(tmp_path), strict=True
        )
    assert_rows(spark.read.parquet(str(tmp_path)), rows[2:])


def test_skipped_rules_are_reported_with_their_reasons(
    spark, awkward_dir, tmp_path, caplog
):
    rules = read_rows(awkward_dir, "alert_rules")
    rules += [(rule_id, "no_such_metric", *rules[0][2:]) for rule_id in range(100, 150)]
    output = f"{tmp_path}/skipped"
    with caplog.at_level(logging.WARNING):
        rule_table_alerts(
            spark, write_tables(tmp_path, alert_rules=rules), output=output
        )
    reasons = [
        "unknown_metric",
        "unknown_aggregate",
        "bad_window",
        "bad_window",
        "bad_limit",
    ]
    expected = [*enumerate(reasons, 4), *enumerate(["unknown_metric"] * 50, 100)]
    assert_rows(spark.read.parquet(output), expected)
    assert f"55 invalid alert rules, listed in {output}" in caplog.text


def test_derived_session_inherits_config_without_modifying_parent(spark):
    # Calling build_session on a running session adds config entries that no session can modify.
    build_session(settings={"spark.task.maxFailures": "7"})
    parent = derive_session(spark, {"spark.sql.shuffle.partitions": "3"})
    child = derive_session(parent, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert parent.conf.get("spark.sql.session.timeZone") == "America/St_Johns"


def test_folder_log_reads_highest_offset_from_parquet_footers(spark, tmp_path):
    log = FolderLog(f"{tmp_path}/log")
    assert_rows(log.highest_offset(spark), [(None,)])
    log.append(make_df(spark, MESSAGE_SCHEMA, []))
    assert_rows(log.highest_offset(spark), [(None,)])

    appended_row, external_row = (
        ("topic-cpu", 0, offset, NIGHT, None, None) for offset in (7, 2**40)
    )
    log.append(make_df(spark, MESSAGE_SCHEMA, [appended_row]))
    write_rows(tmp_path / "log/foreign.parquet", "topic_messages", [external_row])
    max_offset_df = log.highest_offset(spark)
    assert_rows(max_offset_df, [(2**40,)])
    assert (
        "PushedAggregation: [MAX(msg_offset)]"
        in max_offset_df._jdf.queryExecution().toString()
    )


def test_small_replay_still_uses_rocksdb_state_store(spark):
    replay = Replay(
        make_df(spark, MESSAGE_SCHEMA, [("topic-cpu", 0, 0, NIGHT, None, None)])
    )
    provider = stateful_session(replay.spark).conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert provider.endswith("RocksDBStateStoreProvider")


class FakeSparkConf(dict):
    set = dict.__setitem__


def make_fake_cluster_session(settings: dict[str, str]):
    """Return a fake Spark session for a 4,000-core cluster."""
    context = SimpleNamespace(
        master="yarn",
        defaultParallelism=4_000,
        getCheckpointDir=lambda: None,
        setCheckpointDir=str,
    )
    return SimpleNamespace(conf=FakeSparkConf(settings), sparkContext=context)


def test_shuffle_partitions_scale_with_cluster_unless_set_explicitly():
    default_session = make_fake_cluster_session({})
    configured_session = make_fake_cluster_session(
        {"spark.sql.shuffle.partitions": "50"}
    )
    configure_shuffle_partitions(default_session)
    configure_shuffle_partitions(configured_session)
    assert default_session.conf == {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 64_000,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    assert configured_session.conf == {"spark.sql.shuffle.partitions": "50"}


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


def test_kafka_streams_limit_batch_size_and_subscribe_to_exact_topics():
    # The broker address is a placeholder.
    log = KafkaLog("broker.example:9092", 500, "latest", {"acks": "1"})
    options = log.stream_options(["a.b", "c"], tasks=16)
    pattern = re.compile(options.pop("subscribePattern"))
    assert list(filter(pattern.fullmatch, ["a.b", "a-b", "c", "C", "cc"])) == [
        "a.b",
        "c",
    ]
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "1",
        "minPartitions": "16",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    all_topics_pattern = re.compile(log.read_options(None, tasks=1)["subscribePattern"])
    assert all_topics_pattern.fullmatch("any") and not all_topics_pattern.fullmatch(
        END_TOPIC
    )


def test_messages_round_trip_through_kafka_connector_schema(spark):
    message = (
        "topic-cpu",
        3,
        2**40,
        datetime(1970, 1, 2),
        "größe",
        '{"server_id": "größe"}',
    )
    messages_df = make_df(spark, MESSAGE_SCHEMA, [message])
    kafka_df = to_kafka_records(messages_df).select(
        "topic",
        col("key").cast("binary"),
        col("value").cast("binary"),
        lit(3).alias("partition"),
        lit(2**40).alias("offset"),
        timestamp_seconds(lit(86_400)).alias("timestamp"),
    )
    assert from_kafka_records(kafka_df).dtypes == messages_df.dtypes
    assert_rows(from_kafka_records(kafka_df), [message])
