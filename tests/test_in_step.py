"""Test streaming jobs under large event-time skew between partitions."""

from __future__ import annotations

from operator import itemgetter

import pytest

from rackpulse.catalog import REPORTS
from rackpulse.model import CPU_MEM, DISK, NET_DISK, TOPICS
from rackpulse.session import derive_session
from rackpulse.sources.message_log import FolderLog, end_record
from rackpulse.sql_definitions import sql_definition
from rackpulse.streaming.dedup import read_distinct_samples, start_dedup
from rackpulse.streaming.in_step import read_missed_messages, start_in_step
from rackpulse.streaming.runner import await_all
from tests import test_open_results
from tests.awkward_tables import read_rows
from tests.comparing import assert_matches_sql, assert_rows
from tests.running_ahead import run_checks_in_background
from tests.test_restarts import JOBS, append, make_disk_message, delete_last_commit

TOPICS_BY_JOB = {
    "stream_alert_transitions": CPU_MEM.topics,
    "stream_late_data": [DISK],
    "stream_cpu_mem_alerts": CPU_MEM.topics,
    "stream_net_disk_alerts": NET_DISK.topics,
    "stream_reporting_sessions": TOPICS,
    "stream_unpaired_messages": CPU_MEM.topics,
    "stream_dedup_readings": TOPICS,
}


@pytest.fixture(scope="module")
def session(spark):
    return derive_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def check_out_of_step(request, session, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("out_of_step")
    messages = sorted(read_rows(awkward_dir, "topic_messages"), key=itemgetter(3))
    lagging_partitions = set(sorted({message[:2] for message in messages})[::2])
    delayed_messages = [
        message for message in messages if message[:2] in lagging_partitions
    ]

    def check(name: str) -> None:
        start_job, read_output = JOBS[name]

        def start_with_single_file_batches(spark, ordered_log, *args, **options):
            return start_job(
                spark, FolderLog(ordered_log.path, batch_files=1), *args, **options
            )

        # Half of the partitions and the end-of-log record are read before any lagging partition.
        log = FolderLog(f"{root}/{name}/log", batch_files=1)
        output = f"{root}/{name}/output"
        append(
            session,
            log,
            [message for message in messages if message[:2] not in lagging_partitions],
        )
        log.append(end_record(session))
        append(session, log, delayed_messages[: len(delayed_messages) // 2])
        append(session, log, delayed_messages[len(delayed_messages) // 2 :])
        await_all(
            *start_in_step(
                start_with_single_file_batches,
                TOPICS_BY_JOB[name],
                session,
                log,
                output,
            )
        )

        assert_rows(read_missed_messages(session, output), [])
        if sql := sql_definition(REPORTS[name]):
            assert_matches_sql(read_output(session, output), sql, awkward_dir)
        else:
            getattr(test_open_results, name)(read_output(session, output), awkward_dir)

    yield from run_checks_in_background(request, check)


@pytest.mark.parametrize("name", TOPICS_BY_JOB)
def test_out_of_order_input_matches_sorted_input_result(check_out_of_step, name):
    check_out_of_step(name=name)


def test_late_message_stays_quarantined_across_crash(session, tmp_path):
    log = FolderLog(f"{tmp_path}/log")
    output = f"{tmp_path}/output"
    messages = [
        make_disk_message(0, 500, 500),
        make_disk_message(1, 440, 440),
        make_disk_message(2, 439, 439),
    ]
    for batch in (messages[:1], messages[1:]):
        append(session, log, batch)
        await_all(*start_in_step(start_dedup, [DISK], session, log, output))
        delete_last_commit(tmp_path / "output/relay")
    assert_rows(
        read_distinct_samples(session, output).select("msg_offset"), [(0,), (1,)]
    )
    assert_rows(read_missed_messages(session, output), messages[2:])
