"""Tests that force large-data code paths on small inputs and check the main query plans."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, input_file_name, lit, sequence, shiftright

from rackpulse.catalog import REPORTS
from rackpulse.model import NET_DISK
from rackpulse.operators import joins, skew
from rackpulse.operators.components import connected_components
from rackpulse.operators.messages import decode_alert_sides
from rackpulse.operators.neighbours import nearest_neighbours
from rackpulse.operators.quantiles import histogram_percentiles
from rackpulse.plans.alerting.floods import build_shared_onset_edges
from rackpulse.plans.alerting.jobs import build_alert_table
from rackpulse.plans.learning.baselines import clipped_baselines
from rackpulse.session import derive_session
from rackpulse.sources.tables import MESSAGE_SCHEMA, read_alert_inputs, read_table
from rackpulse.sql_definitions import sql_definition
from rackpulse.streaming.dedup import read_distinct_samples, start_dedup
from rackpulse.streaming.replay import Replay
from tests.awkward_tables import NIGHT, read_rows, write_rows
from tests.comparing import assert_matches_sql, assert_rows, make_df, collect_rows
from tests.running_ahead import run_checks_in_background

SIZE_DEPENDENT = (
    "co_flooding_groups",
    "commit_latency",
    "incident_detection_delay",
    "parse_landed_csv",
    "percentile_thresholds",
    "rule_table_alerts",
    "server_clock_skew",
    "sigma_clipped_baselines",
    "similar_servers",
    "validate_dataset_files",
)


@pytest.fixture(scope="class")
def check_as_large(request, spark, awkward_dir):
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def check(name: str) -> None:
        report = REPORTS[name]
        assert_matches_sql(
            report(session, awkward_dir), sql_definition(report), awkward_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(skew, "MAX_GROUP_ROWS", 100)
        yield from run_checks_in_background(request, check)


class TestLargeDataCodePaths:
    @pytest.mark.parametrize("name", SIZE_DEPENDENT)
    def test_report_matches_sql_definition(self, check_as_large, name):
        check_as_large(name=name)


@pytest.mark.parametrize("max_group_rows", [1, 1000])
def test_both_clipping_strategies_agree_on_overflow(spark, monkeypatch, max_group_rows):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", max_group_rows)
    rows = [("flat", 1e308)] * 12 + [("wide", 1e308), ("wide", 1.0)] * 6
    result = clipped_baselines(
        make_df(spark, "server_id string, net_in double", rows), ["net_in"]
    )
    expected = [
        ("flat", "net_in", 0, 12, 0, 1e308, 0.0),
        ("wide", "net_in", 0, 12, 0, None, None),
    ]
    assert_rows(result, expected)


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]


def test_alert_job_scans_each_table_once_without_joins_or_python_udfs(
    spark, sample_dir, capsys
):
    alerts_df = build_alert_table(
        *read_alert_inputs(spark, sample_dir, NET_DISK), NET_DISK
    )
    plan = get_final_plan(alerts_df, capsys)
    assert "ReusedExchange" in plan
    assert "PushedFilters: [IsNotNull(server_id)" in plan
    assert not any(token in plan for token in ("Join", "Python", "net_out"))


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, sample_dir, capsys):
    decode_alert_sides(
        read_table(spark, sample_dir, "topic_messages"), NET_DISK
    ).explain()
    plan = capsys.readouterr().out
    assert sum("parseJson" in line for line in plan.splitlines()) == 1
    assert "PushedFilters: [In(topic" in plan


def test_size_estimate_accounts_for_wide_rows(spark):
    wide_df = spark.range(3).select("id", sequence(lit(10**15), lit(10**15 + 99_999)))
    assert (
        joins.checkpoint_with_size(wide_df.toDF("id", "starts")).size > 3 * 8 * 100_000
    )


def test_batches_respect_size_limit_with_skewed_file_sizes(spark, tmp_path):
    messages = [("topic-cpu", 0, offset, NIGHT, None, None) for offset in range(1000)]
    table_dir = tmp_path / "topic_messages.parquet"
    for part, rows in enumerate((messages[:1], messages[1:990], messages[990:])):
        write_rows(table_dir / f"{part}.parquet", "topic_messages", rows)
    progress = REPORTS["stream_progress"](
        spark, str(tmp_path), batch_messages=300
    ).first()
    assert progress.rows_read == 1000 and progress.largest_batch <= 300
    assert len(list(table_dir.iterdir())) == 3


def test_multi_file_table_gives_same_result(spark, awkward_dir, tmp_path):
    messages = read_rows(awkward_dir, "topic_messages")
    table_dir = tmp_path / "topic_messages.parquet"
    for part in range(6):
        write_rows(table_dir / f"{part}.parquet", "topic_messages", messages[part::6])
    report = REPORTS["stream_latest_server_state"]
    assert_matches_sql(
        report(spark, str(tmp_path)), sql_definition(report), awkward_dir
    )
    assert len(list(table_dir.iterdir())) == 6


def test_replay_splits_duplicates_across_files_and_cleans_up(spark):
    duplicates_df = make_df(
        spark, MESSAGE_SCHEMA, [("topic-cpu", 0, 0, NIGHT, None, None)] * 3000
    )
    replay = Replay(duplicates_df.coalesce(1))
    per_file_df = replay.log.snapshot(spark).groupBy(input_file_name()).count()
    row_counts = [count for _, count in collect_rows(per_file_df)]
    assert sum(row_counts) == 3000 and max(row_counts) < 1500
    replay.finish()
    assert replay.log.snapshot(spark).isEmpty()


def test_dedup_aggregates_before_shuffle_without_python_udfs(spark, capsys):
    message = ("topic-cpu", 0, 0, NIGHT, None, '{"ts": "23:50:00", "server_id": "a"}')
    replay = Replay(make_df(spark, MESSAGE_SCHEMA, [message] * 300))
    replay.finish(query := start_dedup(replay.spark, replay.log, replay.output))
    assert read_distinct_samples(spark, replay.output).count() == 1
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Python" not in plan and "Arrow" not in plan


def test_histogram_percentiles_match_exact_percentiles(spark):
    rng = random.Random(1)
    samplers = {
        "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "narrow": lambda: 50 + rng.random() * 1e-6,
        "tied": lambda: rng.choice([-1.0, 0.0, 0.0, 0.0, 2.0]),
    }
    rows = [
        (key, sample(), rng.randint(1, 3))
        for key, sample in samplers.items()
        for _ in range(300)
    ]
    rows.append(("single", 4.0, 1))
    percentiles = {f"p{percentile}": percentile for percentile in (0, 1, 50, 99, 100)}
    groups = defaultdict(list)
    for key, value, frequency in sorted(rows):
        groups[key] += [value] * frequency
    expected = {
        (
            key,
            len(v),
            *(v[max(math.ceil(p * len(v) / 100), 1) - 1] for p in percentiles.values()),
        )
        for key, v in groups.items()
    }
    values_df = make_df(spark, "key string, value double, copies bigint", rows)
    assert (
        set(collect_rows(histogram_percentiles(values_df, ["key"], percentiles)))
        == expected
    )


def test_single_bin_group_is_ranked_in_small_blocks(spark, monkeypatch):
    max_block_sizes = []

    def fold_preceding_spy(rows, keys, order, block, *args, **kwargs):
        max_block_sizes.append(
            rows.groupBy(*keys, block).count().agg(F.max("count")).first()[0]
        )
        return skew.fold_preceding(rows, keys, order, block, *args, **kwargs)

    monkeypatch.setattr(
        "rackpulse.operators.quantiles.fold_preceding", fold_preceding_spy
    )
    columns = {"key": lit("hot"), "value": 50 + col("id") / 2**30, "copies": lit(1)}
    values_df = spark.range(40_000).withColumns(columns)
    result = histogram_percentiles(values_df, ["key"], {"median": 50, "top": 100})
    assert collect_rows(result) == [
        ("hot", 40_000, 50 + 19_999 / 2**30, 50 + 39_999 / 2**30)
    ]
    assert max_block_sizes == [200]


def test_running_totals_carry_across_blocks_and_exclude_ties(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("ab"), rng.randrange(-40, 40), rng.randrange(9)) for _ in range(120)
    ]
    expected = []
    for key, ts, amount in rows:
        preceding = [value for k, t, value in rows if k == key and t < ts]
        expected.append((key, ts, amount, sum(preceding) if preceding else None))
    result = skew.fold_preceding(
        make_df(spark, "key string, at bigint, amount bigint", rows),
        keys=["key"],
        order="at",
        block=shiftright("at", 3),
        folds={"so_far": (F.sum, "amount")},
    )
    assert_rows(result, expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    # The chain needs about twenty iterations, which must not slow down query planning.
    chain = [f"link-{i}" for i in range(3000)]
    star = [f"ray-{i}" for i in range(30)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        ("alone", "alone"),
    ]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(star), set(chain)]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = set()
    for endpoints in map(frozenset, edges):
        overlapping = {component for component in components if component & endpoints}
        components = components - overlapping | {endpoints.union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4])
def test_shared_onset_edges_give_same_components_as_all_pairs(spark, min_shared):
    rng = random.Random(min_shared)
    onsets = {}
    for i in range(400):
        server_onsets = rng.choices(
            range(20), weights=range(1, 21), k=rng.randint(1, min_shared + 3)
        )
        onsets[f"s{i}"] = {100 * (i % 20) + onset for onset in server_onsets}
    pairs = [
        (a, b)
        for a, b in combinations(onsets, 2)
        if len(onsets[a] & onsets[b]) >= min_shared
    ]
    rows = [
        (server, onset)
        for server, server_onsets in onsets.items()
        for onset in server_onsets
    ]
    edges_df = build_shared_onset_edges(
        make_df(spark, "server_id string, start_us bigint", rows), min_shared
    )
    assert find_connected_components(
        collect_rows(edges_df)
    ) == find_connected_components(pairs)


def test_nearest_neighbours_are_exact_across_cells(spark):
    rng = random.Random(1)
    vectors = [(rng.randrange(30) / 4, rng.randrange(300) / 4) for _ in range(200)]
    vectors += [(1.0, 1.0)] * 100 + [(1e6, -1e6)]
    points = {f"p{i}": vector for i, vector in enumerate(vectors)}
    expected = []
    for name, vector in points.items():
        neighbours = sorted(
            (math.dist(vector, v), peer) for peer, v in points.items() if peer != name
        )
        expected += [
            (name, rank, peer, d) for rank, (d, peer) in enumerate(neighbours[:3], 1)
        ]
    points_df = make_df(
        spark, "id string, x double, y double", [(n, *v) for n, v in points.items()]
    )
    vectors_df = points_df.select("id", array("x", "y").alias("vector"))
    assert_rows(
        nearest_neighbours(vectors_df, dimensions=2, k=3, cell_size=16), expected
    )
