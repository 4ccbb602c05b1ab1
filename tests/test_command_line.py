"""End-to-end CLI tests, from CSV input to CSV output. Malformed inputs are synthetic."""

from __future__ import annotations

import logging
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rackpulse.cli import main
from rackpulse.model import CPU, DISK, SAMPLE_FIELDS
from rackpulse.plans.broker.offsets import partition_offset_audit
from rackpulse.plans.quality.delivery import pairing_summary
from rackpulse.session import derive_session
from rackpulse.sources.csv_files import read_landed, read_lines
from rackpulse.streaming.alerts import read_alerts
from rackpulse.streaming.landing import read_landing
from rackpulse.streaming.subscriptions import read_delivered
from tests.awkward_tables import NIGHT, write_rows
from tests.comparing import assert_rows

EXPORT_CSV_LINES = [
    ",".join(SAMPLE_FIELDS),
    '20:53:03,"rack ""b"",1",90,10,5000,1,10',
    '20:53:13,"rack ""b"",1",80.25,10.5,1,1,2000',
    "20:53:13,broken,n/a,1,1,1,1",
]


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def write_lines(path: Path, lines: list[str]) -> Path:
    path.write_text("".join(f"{line}\r\n" for line in lines), encoding="utf-8")
    return path


def read_single_csv(directory: Path) -> list[str]:
    (part_file,) = directory.rglob("*.csv")
    return part_file.read_text(encoding="utf-8").splitlines()


@pytest.fixture
def export(spark, tmp_path) -> Path:
    return write_lines(tmp_path / "export.csv", EXPORT_CSV_LINES)


def test_publish_land_alerts_and_validate_end_to_end(spark, export, tmp_path, caplog):
    log = tmp_path / "log"
    landed = tmp_path / "landed"
    alerts_dir = tmp_path / "alerts"
    assert run("publish", "--log", log, export, tmp_path / "rejected") == 0
    rejected = spark.read.parquet(f"{tmp_path}/rejected").drop(
        "file_name", "publication"
    )
    assert_rows(rejected, [(4, "bad_number", EXPORT_CSV_LINES[3])])

    assert run("land", "--log", log, landed) == 0
    assert read_single_csv(landed / "topic-net") == [
        "ts,server_id,net_in,net_out",
        '20:53:03,"rack ""b"",1",5000.0,1.0',
        '20:53:13,"rack ""b"",1",1.0,1.0',
    ]

    inputs = landed / "topic-cpu", landed / "topic-mem"
    assert run("alerts", "cpu_mem", *inputs, alerts_dir, "--ranks", 1, 0) == 0
    with caplog.at_level(logging.INFO, "rackpulse"):
        assert run("alerts", "cpu_mem", *inputs, alerts_dir, "--single-file") == 0
    assert f"Wrote 2 rows to {alerts_dir}" in caplog.text
    assert read_single_csv(alerts_dir) == [
        "server_id,window_start,window_end,avg_cpu,avg_mem,alert",
        '"rack ""b"",1",20:53:03,20:53:33,85.13,10.25,CPU spike suspected',
        '"rack ""b"",1",20:53:13,20:53:43,80.25,10.5,',
    ]

    assert run("validate", "cpu_mem", alerts_dir, "--save", tmp_path / "check") == 0
    expected = [("cpu_mem", 'rack "b",1', 2, False, 2, 1)]
    assert_rows(spark.read.parquet(f"{tmp_path}/check"), expected)


def test_externally_landed_files_are_read_by_column_position(spark, tmp_path):
    net = write_lines(
        tmp_path / "net.csv", ["a,b,c,d", "10:00:00,s,7", "", "10:00:01,s,oops,1,1"]
    )
    disk = write_lines(
        tmp_path / "disk.csv", ["x,y,z", "10:00:00.0,s,1", "10:00:01,s,2,extra"]
    )
    options = ("--limits", 5, 5, "--window", 60, 60, "--ranks", 1, 0, "--single-file")
    assert run("alerts", "net_disk", net, disk, tmp_path / "alerts", *options) == 0
    assert read_single_csv(tmp_path / "alerts")[1:] == [
        "s,10:00:00,10:01:00,7.0,2.0,Possible DDoS"
    ]


def test_missing_input_fails_job_and_reports_path(export, tmp_path, capsys):
    assert (
        run("alerts", "cpu_mem", export, tmp_path / "absent", tmp_path / "alerts") == 1
    )
    assert f"topic-mem at {tmp_path}/absent" in capsys.readouterr().err
    assert not (tmp_path / "alerts").exists()


def test_strict_producer_publishes_nothing_from_invalid_export(
    export, tmp_path, capsys
):
    assert (
        run(
            "publish",
            "--strict",
            "--log",
            tmp_path / "log",
            export,
            tmp_path / "rejected",
        )
        == 1
    )
    assert "line 4" in capsys.readouterr().err
    assert not (tmp_path / "log").exists()


def test_invalid_message_fails_in_strict_mode_and_is_quarantined_otherwise(
    spark, tmp_path
):
    log = tmp_path / "log"
    landed = tmp_path / "landed"
    payloads = [
        '{"ts": "", "server_id": " a ", "cpu_pct": 1}',
        '{"ts": "", "server_id": "a"}',
    ]
    messages = [
        ("topic-cpu", 0, offset, NIGHT, None, payload)
        for offset, payload in enumerate(payloads)
    ]
    write_rows(log / "first.parquet", "topic_messages", messages)
    with pytest.raises(
        StreamingQueryException, match="topic-cpu, partition 0, offset 1"
    ):
        run("land", "--strict", "--log", log, landed)
    assert not list(landed.rglob("*.csv"))

    assert run("land", "--log", log, landed) == 0
    assert read_single_csv(landed / "topic-cpu")[1:] == [", a ,1.0"]
    assert_rows(
        spark.read.parquet(f"{landed}/rejected").select("payload"), [payloads[1:]]
    )


def test_chain_is_idempotent_and_feeds_reports(spark, export, tmp_path):
    assert run("chain", export, tmp_path / "chain") == 0
    assert run("chain", export, tmp_path / "chain", "--save", tmp_path / "summary") == 0
    assert read_landing(spark, f"{tmp_path}/chain/landed").count() == 8
    expected = [
        ("cpu_mem", 'rack "b",1', 2, 0, 1, 0),
        ("net_disk", 'rack "b",1', 2, 1, 0, 1),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/summary"), expected)

    tables_dir = f"{tmp_path}/tables"
    assert run("load-landed", tmp_path / "chain/landed", tables_dir) == 0
    assert run("load-log", "--log", tmp_path / "chain/log", tables_dir) == 0
    assert_rows(
        pairing_summary(spark, tables_dir).select("pairs", "grid_offset_seconds"),
        [(2, 3)] * 2,
    )
    assert_rows(
        partition_offset_audit(spark, tables_dir).select("messages", "holes"),
        [(2, 0)] * 4,
    )


def test_landing_group_reports_lag_and_resumes_from_committed_offsets(
    spark, export, tmp_path
):
    log_args = ("--log", tmp_path / "log")
    commits_dir = tmp_path / "landed/commits"
    assert run("publish", *log_args, export, tmp_path / "rejected") == 0
    assert (
        run(
            "land",
            *log_args,
            tmp_path / "landed",
            "--group",
            "g",
            "--topics",
            "topic-net",
        )
        == 0
    )
    assert run("publish", *log_args, export, tmp_path / "rejected") == 0
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 2

    assert run("lag", *log_args, commits_dir, "--save", tmp_path / "lag") == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/lag"), [("g", "topic-net", 0, 2, 4, 2)])
    assert run("resume", *log_args, commits_dir, tmp_path / "resumed") == 0
    assert_rows(
        read_delivered(spark, f"{tmp_path}/resumed").select("msg_offset"), [(2,), (3,)]
    )


def test_streaming_windows_stay_open_until_log_is_closed(spark, tmp_path):
    log, output = tmp_path / "log", f"{tmp_path}/live"
    payload = '{"ts": "23:50:00", "server_id": "a", "cpu_pct": 90, "mem_pct": 90}'
    messages = [
        (topic, 0, 0, NIGHT, "a", payload) for topic in ("topic-cpu", "topic-mem")
    ]
    write_rows(log / "first.parquet", "topic_messages", messages)
    assert (
        run("stream", "--log", log, "cpu-mem-alerts", output, "--tolerance", 5, 5) == 0
    )
    assert_rows(read_alerts(spark, output), [])

    assert run("close-log", "--log", log) == 0
    assert (
        run("stream", "--log", log, "cpu-mem-alerts", output, "--tolerance", 5, 5) == 0
    )
    assert_rows(
        read_alerts(spark, output).select("alert"), [("High CPU + Memory stress",)] * 3
    )


def test_subscribe_from_latest_delivers_only_new_messages_exactly_once(spark, tmp_path):
    log = tmp_path / "log"
    output = tmp_path / "output"
    for offset in range(3):
        message = ("topic-cpu", 0, offset, NIGHT, None, None)
        write_rows(log / f"{offset}.parquet", "topic_messages", [message] * 2)
        assert run("subscribe", "--log", log, "--start", "latest", "group", output) == 0
    assert_rows(read_delivered(spark, str(output)).select("msg_offset"), [(1,), (2,)])


def test_report_accepts_day_option_only_when_supported(spark, awkward_dir, capsys):
    assert (
        run("report", "dedup_readings", awkward_dir, "--day", "2030-01-02", "--rows", 1)
        == 0
    )
    assert "2030-01-02 " in capsys.readouterr().out
    assert run("report", "heavy_senders", awkward_dir, "--day", "2030-01-02") == 1
    assert "takes no day" in capsys.readouterr().err


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(500)]
    write_lines(tmp_path / "long.csv", lines)
    session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "400"})
    assert_rows(
        read_lines(session, str(tmp_path)).drop("file_name"), enumerate(lines, 1)
    )


def test_rejects_second_reader_of_landed_topic(spark, export, tmp_path, capsys):
    log_args = ("--log", tmp_path / "log")
    landed = tmp_path / "landed"
    assert run("publish", *log_args, export, tmp_path / "rejected") == 0
    assert run("land", *log_args, landed) == 0
    assert run("land", *log_args, landed, "--independent", "--topics", "topic-net") == 1
    assert "another reader" in capsys.readouterr().err
    assert read_landing(spark, str(landed)).count() == 8
    assert not (landed / "rejected").exists()

    assert run("close-log", *log_args) == 0
    assert run("publish", *log_args, export, tmp_path / "rejected") == 1
    assert "is closed" in capsys.readouterr().err


def test_chain_quarantines_invalid_rows_and_rejects_different_dataset(
    spark, tmp_path, capsys
):
    samples = [
        ("20:00:00", "two\nlines", 1.0, 1.0, 1.0, 1.0, value) for value in (1.0, None)
    ]
    for name, rows in (("first", samples), ("second", samples[:1])):
        write_rows(tmp_path / name, "server_metrics", rows)
    assert run("chain", "--parquet", tmp_path / "first", tmp_path / "chain") == 0
    unpublished = spark.read.parquet(f"{tmp_path}/chain/unpublished").drop(
        "publication"
    )
    assert_rows(unpublished, samples[1:])
    topic_dir = tmp_path / "chain/landed/topic-cpu"
    (batch_dir,) = topic_dir.rglob("batch=0")
    for directory in (topic_dir, batch_dir):
        assert_rows(read_landed(spark, str(directory), CPU), [samples[0][:3]])

    assert run("chain", "--parquet", tmp_path / "second", tmp_path / "chain") == 1
    assert "another data set" in capsys.readouterr().err


def test_consumer_groups_start_from_latest_offset_and_land_each_message_once(
    spark, tmp_path
):
    log = tmp_path / "log"
    output = tmp_path / "groups"
    for file_index, offsets in enumerate(([0], [1, 1], [1, 2])):
        payloads = [
            f'{{"ts": "", "server_id": "a", "disk_io": {offset}}}' for offset in offsets
        ]
        messages = [
            ("topic-disk", 0, offset, NIGHT, None, payload)
            for offset, payload in zip(offsets, payloads)
        ]
        write_rows(log / f"{file_index}.parquet", "topic_messages", messages)
        assert run("consume", "--log", log, output) == 0
    for group in ("consumer1-group", "consumer2-disk-group"):
        landed = read_landing(spark, f"{output}/{group}", [DISK])
        assert_rows(landed.select("disk_io"), [(1.0,), (2.0,)])


def test_batches_respect_byte_limit_and_are_partitioned_by_day_and_hour(
    spark, tmp_path
):
    log = tmp_path / "log"
    landed = tmp_path / "landed/topic-cpu"
    for offset in range(3):
        payload = f'{{"ts": "10:00:00", "server_id": "a", "cpu_pct": {offset}}}'
        message = (
            "topic-cpu",
            0,
            offset,
            NIGHT + timedelta(hours=offset),
            None,
            payload,
        )
        write_rows(log / f"{offset}.parquet", "topic_messages", [message])
    max_file_bytes = max(part_file.stat().st_size for part_file in log.iterdir())
    assert (
        run("land", "--log", log, "--batch-bytes", max_file_bytes, landed.parent) == 0
    )
    partitions = sorted(
        str(batch.parent.relative_to(landed)) for batch in landed.rglob("batch=*")
    )
    assert partitions == [
        "day=2025-03-12/hour=23",
        "day=2025-03-13/hour=00",
        "day=2025-03-13/hour=01",
    ]
    day_df = read_landed(spark, f"{landed}/day=2025-03-13", CPU)
    assert_rows(day_df.select("cpu_pct"), [(1.0,), (2.0,)])


def test_independent_readers_commit_under_separate_consumer_groups(
    spark, export, tmp_path
):
    log_args = ("--log", tmp_path / "log")
    topics = ("topic-net", "topic-disk")
    assert run("publish", *log_args, export, tmp_path / "rejected") == 0
    options = ("--independent", "--group", "g", "--topics", *topics)
    assert run("land", *log_args, tmp_path / "landed", *options) == 0
    commits = spark.read.parquet(f"{tmp_path}/landed/commits")
    expected = [(f"g-{topic}", topic, 2) for topic in topics]
    assert_rows(commits.select("group_id", "topic", "committed_offset"), expected)
