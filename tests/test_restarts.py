"""Recovery tests: stop each stream partway, replay its last batch, then process remaining input."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timedelta
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from rackpulse.catalog import REPORTS
from rackpulse.model import DISK, NET, NET_DISK
from rackpulse.session import derive_session
from rackpulse.sources.message_log import FolderLog
from rackpulse.sources.tables import MESSAGE_SCHEMA, read_table
from rackpulse.sql_definitions import sql_definition
from rackpulse.streaming import (
    alerts,
    dedup,
    landing,
    late_data,
    live_tables,
    progress,
    sessions,
    subscriptions,
    unpaired,
)
from rackpulse.streaming.event_time import Tolerance
from rackpulse.streaming.runner import Pace, await_all
from tests import test_open_results
from tests.awkward_tables import NIGHT, read_rows
from tests.comparing import assert_matches_sql, assert_rows, make_df
from tests.running_ahead import run_checks_in_background

JOBS = {
    "stream_alert_transitions": (alerts.start_transitions, alerts.read_transitions),
    "stream_late_data": (late_data.start_late_data, late_data.read_windows),
    "stream_cpu_mem_alerts": (alerts.start_alerts, alerts.read_alerts),
    "stream_net_disk_alerts": (
        partial(alerts.start_alerts, spec=NET_DISK),
        partial(alerts.read_alerts, spec=NET_DISK),
    ),
    "stream_reporting_sessions": (sessions.start_sessions, sessions.read_sessions),
    "stream_unpaired_messages": (unpaired.start_unpaired, unpaired.read_unpaired),
    "stream_dedup_readings": (dedup.start_dedup, dedup.read_distinct_samples),
    "land_all_topics": (landing.start_landing, landing.read_landing),
    "land_net_disk_topics": (
        landing.start_independent_landings,
        partial(landing.read_landing, topics=(NET, DISK)),
    ),
    "stream_latest_server_state": (
        live_tables.start_latest_state,
        live_tables.read_latest_state,
    ),
    "stream_busiest_servers": (
        live_tables.start_busiest_servers,
        live_tables.read_busiest_servers,
    ),
    "stream_progress": (progress.start_progress, progress.read_progress),
    "resume_from_commits": (subscriptions.start_delivery, subscriptions.read_delivered),
}


@pytest.fixture(scope="module")
def session(spark):
    return derive_session(spark, {"spark.sql.shuffle.partitions": "2"})


def append(spark, log: FolderLog, messages: list[tuple]) -> None:
    log.append(make_df(spark, MESSAGE_SCHEMA, messages).coalesce(1))


def delete_last_commit(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commit_dirs = list(output.glob("_checkpoint/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def check_restart(request, session, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def check(name: str) -> None:
        start_job, read_output = JOBS[name]
        sort_key = itemgetter(3)
        if name == "resume_from_commits":
            table_names = "offset_commits", "topic_messages"
            tables = (read_table(session, awkward_dir, table) for table in table_names)
            times = datetime(2025, 3, 13, 0, 20), datetime(2025, 3, 13, 0, 30)
            start_job = partial(
                start_job, start=subscriptions.committed_positions(*tables, *times)
            )
            sort_key = itemgetter(0, 1, 2)
        messages = sorted(read_rows(awkward_dir, "topic_messages"), key=sort_key)
        # Stop the stream between a message and its duplicate.
        duplicate_indices = [
            i for i in range(1, len(messages)) if messages[i - 1] == messages[i]
        ]
        split_index = duplicate_indices[len(duplicate_indices) // 2]
        stop_index = duplicate_indices[2 * len(duplicate_indices) // 3]
        log = FolderLog(str(root / name / "log"), batch_files=1)
        output = root / name / "output"

        def run_job() -> None:
            queries = start_job(session, log, str(output))
            await_all(*(queries if isinstance(queries, list) else [queries]))

        append(session, log, messages[:split_index])
        append(session, log, messages[split_index:stop_index])
        run_job()
        assert not read_output(session, str(output)).isEmpty()
        delete_last_commit(output)
        append(session, log, messages[stop_index:])
        log.close(session)
        run_job()

        result = read_output(session, str(output))
        if statement := sql_definition(REPORTS[name]):
            assert_matches_sql(result, statement, awkward_dir)
        else:
            getattr(test_open_results, name)(result, awkward_dir)

    yield from run_checks_in_background(request, check)


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(check_restart, name):
    check_restart(name=name)


def make_disk_message(offset: int, event_second: int, broker_second: int) -> tuple:
    ts = (NIGHT + timedelta(seconds=event_second)).strftime("%H:%M:%S")
    payload = json.dumps({"ts": ts, "server_id": "a", "disk_io": offset})
    return (
        DISK.name,
        0,
        offset,
        NIGHT + timedelta(seconds=broker_second),
        "a",
        payload,
    )


def test_late_messages_are_routed_to_side_table(session, tmp_path):
    log = FolderLog(f"{tmp_path}/log")
    output = f"{tmp_path}/output"
    times = [(100, 100), (10, 100), (40, 101), (39, 102)]
    append(
        session,
        log,
        [make_disk_message(offset, *seconds) for offset, seconds in enumerate(times)],
    )
    log.close(session)
    await_all(late_data.start_late_data(session, log, output))
    expected = [(DISK.name, 0, 3, "a", NIGHT + timedelta(seconds=39), 3.0)]
    assert_rows(late_data.read_late_messages(session, output), expected)


def test_follow_mode_emits_samples_as_they_arrive(session, tmp_path):
    log = FolderLog(f"{tmp_path}/log")
    output = f"{tmp_path}/output"
    query = dedup.start_dedup(
        session, log, output, Pace(follow=True, interval_seconds=0.2)
    )
    try:
        for offset in (1, 2):
            append(
                session,
                log,
                [make_disk_message(0, 0, 0), make_disk_message(offset, offset, offset)],
            )
            query.processAllAvailable()
            assert dedup.read_distinct_samples(session, output).count() == offset + 1
    finally:
        query.stop()


def test_warns_when_watermark_drops_late_rows(session, tmp_path, caplog):
    log = FolderLog(f"{tmp_path}/log", batch_files=1)
    for offset, second in enumerate([500, 510, 0]):
        append(session, log, [make_disk_message(offset, second, second)])
    with caplog.at_level(logging.WARNING):
        await_all(
            dedup.start_dedup(
                session, log, f"{tmp_path}/output", tolerance=Tolerance(1, 1)
            )
        )
    assert "Dropped 1 rows" in caplog.text
