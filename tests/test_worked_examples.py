"""Test reports against hand-calculated results on small datasets."""

from __future__ import annotations

from datetime import timedelta

from rackpulse.functions.times import SECOND, epoch_us
from rackpulse.model import NET_DISK
from rackpulse.plans.alerting.tuning import count_false_alarms
from rackpulse.plans.broker.consumers import find_offset_rewinds
from rackpulse.plans.broker.traffic import sweep_drifts
from rackpulse.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from tests.awkward_tables import EVENING, NIGHT
from tests.comparing import assert_rows, make_df
from tests.test_restarts import make_disk_message


def test_false_alarms_handle_unaligned_windows_and_include_labels_without_alerts(spark):
    flood_label = NET_DISK.first.label
    thrash_label = NET_DISK.second.label
    both_label = NET_DISK.both_label
    alerts = [
        ("a", 3, flood_label),
        ("a", 13, flood_label),
        ("a", 23, flood_label),
        ("b", 3, thrash_label),
        ("b", 13, ""),
    ]
    rows = [
        (server, epoch_us(EVENING) + start_sec * SECOND, alert)
        for server, start_sec, alert in alerts
    ]
    windows_df = make_df(spark, "server_id string, start_us bigint, alert string", rows)
    # The midpoints of the flood windows lie at 18, 28 and 38 seconds.
    incident = (
        1,
        "a",
        *(EVENING + timedelta(seconds=boundary_sec) for boundary_sec in (18, 37)),
        "network",
    )
    incidents_df = make_df(
        spark, SCHEMAS["incident_labels"], [incident, (2, *incident[1:])]
    )
    expected = [
        (flood_label, 3, 1, 1 / 3, 1),
        (thrash_label, 1, 1, 1.0, 1),
        (both_label, 0, 0, None, 0),
    ]
    assert_rows(
        count_false_alarms(windows_df, incidents_df, NET_DISK, EVENING.date()).drop(
            "job"
        ),
        expected,
    )


def test_drift_sweep_counts_late_duplicate_once_and_keeps_message_at_tolerance_boundary(
    spark,
):
    late_message = make_disk_message(0, 0, 61)
    boundary_message = make_disk_message(1, 1, 61)
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [late_message, late_message, boundary_message, make_disk_message(2, 190, 62)],
    )
    expected = [("topic-disk", 60, 3, 1, 1, 1), ("topic-disk", 128, 3, 0, 0, 0)]
    assert_rows(sweep_drifts(messages_df, [60, 128]), expected)


def test_offset_rewinds_use_max_offset_per_commit_timestamp(spark):
    commits = [(0, 10), (5, 4), (5, 20), (70, 15), (70, 15), (75, 15), (80, 16)]
    rows = [
        ("g", "topic-cpu", 0, offset, NIGHT + timedelta(seconds=commit_sec))
        for commit_sec, offset in commits
    ]
    expected = [("g", "topic-cpu", 0, NIGHT + timedelta(seconds=70), 20, 15, 5)]
    assert_rows(
        find_offset_rewinds(make_df(spark, SCHEMAS["offset_commits"], rows)), expected
    )
