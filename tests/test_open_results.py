"""Reports whose result no SQL states, against brute force and the bounds that they promise."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from rackpulse.catalog import REPORTS
from tests.comparing import assert_rows, collect_rows, sql_rows
from tests.running_ahead import run_checks_in_background


def index_by_key(rows: list[tuple], width: int) -> dict[tuple, tuple]:
    by_key = {row[:width]: row[width:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def beside(result, exact_rows: list[tuple], width: int) -> list[tuple]:
    """Each result row's values followed by those of the exact row with the same key."""
    actual = index_by_key(collect_rows(result), width)
    exact = index_by_key(exact_rows, width)
    assert actual.keys() == exact.keys()
    return [(*actual[key], *exact[key]) for key in exact]


def approx_active_servers(result, data_dir):
    exact = """
        SELECT grain, time_bucket(to_seconds(grain), t), count(*), count(DISTINCT server_id)
        FROM samples, (VALUES (60), (600), (3600)) grains(grain) GROUP BY 1, 2"""
    for readings, estimate, rows, servers in beside(
        result, sql_rows(data_dir, exact), 2
    ):
        assert readings == rows
        assert estimate >= 1 and abs(estimate - servers) <= max(2, 0.05 * servers)


def approx_metric_percentiles(result, data_dir):
    exact = """
        SELECT metric, time_bucket(INTERVAL 10 MINUTE, t), list(v ORDER BY v)
        FROM sample_values GROUP BY 1, 2"""
    for n, *estimates, values in beside(result, sql_rows(data_dir, exact), 2):
        assert n == len(values)
        assert values[0] <= estimates[0] <= estimates[1] <= estimates[2] <= values[-1]
        for share, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert bisect_left(values, estimate) <= (share + 0.002) * n + 1
            assert bisect_right(values, estimate) >= (share - 0.002) * n - 1


def heavy_senders(result, data_dir):
    exact = """
        SELECT topic, msg_key, count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM topic_messages WHERE msg_key <> '' GROUP BY 1, 2"""
    counts = index_by_key(sql_rows(data_dir, exact), 2)
    found = index_by_key(collect_rows(result), 2)
    assert {
        key for key, (rows, n) in counts.items() if rows >= 0.002 * n
    } <= found.keys()
    for key, (estimate, topic_rows) in found.items():
        rows, n = counts[key]
        assert (
            topic_rows == n and rows >= 0.001 * n and abs(estimate - rows) <= 0.001 * n
        )


def dedup_readings(result, data_dir):
    exact = """
        SELECT server_id, t, list([net_in, net_out]), count(DISTINCT (net_in, net_out))
        FROM net GROUP BY 1, 2"""
    for *kept, copies, conflicting, given, variants in beside(
        result, sql_rows(data_dir, exact), 2
    ):
        assert repr(kept) in map(repr, given)
        assert (copies, conflicting) == (len(given), variants > 1)


def stream_dedup_readings(result, data_dir):
    exact = """
        SELECT topic, server_id, t, list(partition_id), list(msg_offset), list(payload)
        FROM timely_readings GROUP BY 1, 2, 3"""
    for row in beside(result, sql_rows(data_dir, exact), 3):
        assert row[:3] in zip(*row[3:])


def stream_progress(result, data_dir):
    exact = """
        SELECT topic, partition_id, count(*), max(msg_offset) + 1, max(broker_time)
        FROM decoded WHERE own IS NOT NULL GROUP BY 1, 2"""
    partitions = beside(result, sql_rows(data_dir, exact), 2)
    for rows, next_offset, newest, batches, largest, *expected in partitions:
        assert [rows, next_offset, newest] == expected
        assert 1 <= batches <= rows and rows / batches <= largest <= rows
    assert any(row[3] > 1 for row in partitions)


def run_consumer_groups(result, data_dir):
    exact = """
        SELECT group_id, topic, count(*) FILTER (skipped),
               count(*) FILTER (NOT skipped AND NOT lands), count(*) FILTER (NOT skipped AND lands),
               avg(v) FILTER (NOT skipped AND lands)
        FROM (
            SELECT group_id, topic,
                   coalesce(msg_offset <= max(msg_offset) FILTER (broker_time <= since)
                            OVER (PARTITION BY group_id, topic, partition_id), false) AS skipped,
                   coalesce((sole IS NOT NULL OR list_has_all(present, own))
                            AND json_type(body, '$.ts') IN ('VARCHAR', 'NULL')
                            AND json_type(body, '$.server_id') IN ('VARCHAR', 'NULL'), false) lands,
                   if(own[1] IN present, coalesce(cpu_pct, mem_pct, net_in, disk_io), 0) AS v
            FROM (SELECT DISTINCT ON (topic, partition_id, msg_offset) * FROM decoded) JOIN (
                VALUES ('consumer1-group', NULL, TIMESTAMP '2025-03-12 23:00:00'),
                       ('consumer2-net-group', 'topic-net', TIMESTAMP '2025-03-12 23:05:00'),
                       ('consumer2-disk-group', 'topic-disk', TIMESTAMP '2025-03-12 23:05:00')
            ) members(group_id, sole, since) ON own IS NOT NULL AND coalesce(sole, topic) = topic
        ) GROUP BY 1, 2"""
    exact_rows = sql_rows(data_dir, exact)
    assert_rows(result.drop("largest_batch"), exact_rows)
    for group, largest in collect_rows(result.select("group_id", "largest_batch")):
        unskipped = sum(row[3] + row[4] for row in exact_rows if row[0] == group)
        assert 0 < largest <= max(1000, unskipped / 3)


def split_into_segments(points: list[float]) -> list[list[float]]:
    def cost(part: list[float]) -> float:
        return np.var(part) * len(part)

    cuts = range(3, len(points) - 2)
    gains = {at: cost(points) - cost(points[:at]) - cost(points[at:]) for at in cuts}
    best = max(gains.values(), default=0)
    if best <= 300:
        return [points]
    cut = min(at for at, gain in gains.items() if gain >= best - 1e-6)
    return split_into_segments(points[:cut]) + split_into_segments(points[cut:])


def load_change_points(result, data_dir):
    series = """
        SELECT server_id, list(m ORDER BY m), list(v ORDER BY m) FROM (
            SELECT server_id, date_trunc('minute', t) AS m, avg(v) AS v
            FROM sample_values WHERE metric = 'cpu_pct' GROUP BY 1, 2
        ) GROUP BY 1"""
    expected = []
    for server, minutes, means in sql_rows(data_dir, series):
        for part in split_into_segments(means):
            own = minutes[: len(part)]
            minutes = minutes[len(part) :]
            expected.append((server, own[0], own[-1], len(part), float(np.mean(part))))
    assert_rows(result, expected)


def multivariate_anomaly_scores(result, data_dir):
    complete = """
        SELECT server_id, list(date_trunc('minute', t)),
               list([cpu_pct, mem_pct, net_in, net_out, disk_io])
        FROM samples WHERE isfinite(cpu_pct + mem_pct + net_in + net_out + disk_io)
        GROUP BY 1 HAVING count(*) >= 30"""
    scores = defaultdict(list)
    for server, minutes, vectors in sql_rows(data_dir, complete):
        centred = np.array(vectors) - np.mean(vectors, axis=0)
        inverse = np.linalg.inv(np.cov(centred.T, bias=True) + 0.01 * np.eye(5))
        for minute, row in zip(minutes, centred):
            scores[server, minute].append(float(row @ inverse @ row))
    expected = [
        (*key, len(s), max(s), sum(x > 20.515 for x in s)) for key, s in scores.items()
    ]
    assert_rows(result, expected)


def learn_alert_thresholds(result, data_dir):
    labelled = """
        SELECT metric, list(v), list(positive) FROM (
            SELECT metric, v, EXISTS (
                FROM incident_labels i
                WHERE i.server_id = w.server_id AND contains(kind, word)
                  AND window_start + INTERVAL 15 SECOND BETWEEN began_at AND ended_at
            ) AS positive
            FROM watched_windows w JOIN (
                VALUES ('cpu_pct', 'cpu'), ('mem_pct', 'memory'),
                       ('net_in', 'network'), ('disk_io', 'disk')
            ) words(metric, word) USING (metric)
        ) GROUP BY 1 HAVING bool_or(positive)"""
    for examples, positives, limit, f1, *given in beside(
        result, sql_rows(data_dir, labelled), 1
    ):
        values, labels = map(np.array, given)
        flagged = values > np.array([limit, -np.inf, *np.unique(values)])[:, None]
        scores = (
            2 * (flagged & labels).sum(axis=1) / (flagged.sum(axis=1) + labels.sum())
        )
        assert (examples, positives) == (len(values), labels.sum())
        assert f1 == pytest.approx(scores[0], abs=0.001)
        assert f1 >= scores.max() - 0.001


def server_load_clusters(result, data_dir):
    medians = """
        SELECT server_id, count(*), [
            quantile_disc(cpu_pct, 0.5) / 83.45, quantile_disc(mem_pct, 0.5) / 78.92,
            quantile_disc(net_in, 0.5) / 4149.79, quantile_disc(disk_io, 0.5) / 1925.47]
        FROM samples WHERE isfinite(cpu_pct + mem_pct + net_in + disk_io)
        GROUP BY 1 HAVING count(*) >= 10"""
    columns = zip(*beside(result, sql_rows(data_dir, medians), 1))
    readings, clusters, distances, counts, profiles = map(np.array, columns)
    assert (readings == counts).all() and set(clusters) == set(range(5))
    centres = np.array(
        [profiles[clusters == number].mean(axis=0) for number in range(5)]
    )
    to_centres = np.linalg.norm(profiles[:, None] - centres, axis=2)
    assert distances == pytest.approx(to_centres[np.arange(len(clusters)), clusters])
    assert np.mean(distances <= to_centres.min(axis=1) + 1e-9) >= 0.98
    assert (distances**2).sum() <= 0.2 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


CHECKS = (
    approx_active_servers,
    approx_metric_percentiles,
    heavy_senders,
    dedup_readings,
    stream_dedup_readings,
    stream_progress,
    run_consumer_groups,
    load_change_points,
    multivariate_anomaly_scores,
    learn_alert_thresholds,
    server_load_clusters,
)


@pytest.fixture(scope="module")
def check_bounds(request, spark, sample_dir, awkward_dir):
    folders = {"sample": sample_dir, "awkward": awkward_dir}

    def run(check, tables: str) -> None:
        check(REPORTS[check.__name__](spark, folders[tables]), folders[tables])

    yield from run_checks_in_background(request, run)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("check", CHECKS)
def test_report_agrees_with_brute_force(check_bounds, check, tables):
    check_bounds(check=check, tables=tables)
