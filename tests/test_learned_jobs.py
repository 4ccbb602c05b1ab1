"""Tests for trained models on held-out minutes and root cause ranking on synthetic alert storms."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from rackpulse.cli import main
from rackpulse.plans.alerting.root_causes import alert_root_causes
from rackpulse.plans.learning import forecast, incidents
from rackpulse.plans.learning.peers import server_load_clusters
from tests.awkward_tables import EVENING, read_rows, write_tables
from tests.comparing import assert_rows, collect_rows

CUTOFF = datetime(2025, 3, 11, 23, 10)
MINUTE_KEY = ["server_id", "minute_start"]


@pytest.fixture(scope="module")
def classified(spark, sample_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("classifier"))
    return incidents.incident_classifier(spark, sample_dir, output=output), output


@pytest.fixture(scope="module")
def forecasted(spark, sample_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("forecast"))
    return forecast.forecast_cpu_load(spark, sample_dir, output=output), output


@pytest.fixture(scope="module")
def other_future_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables with altered readings from 23:30 and no incidents after the cutoff."""
    samples = [
        (ts, server, *([99.0] * 5 if (ts or "") >= "23:30" else values))
        for ts, server, *values in read_rows(sample_dir, "server_metrics")
    ]
    labels = [
        row
        for row in read_rows(sample_dir, "incident_labels")
        if row[2] and row[2] < CUTOFF
    ]
    data_dir = tmp_path_factory.mktemp("future")
    return write_tables(data_dir, server_metrics=samples, incident_labels=labels)


def test_classifier_separates_held_out_minutes_and_reports_roc_auc(spark, classified):
    result, output = classified
    labels, scores = map(
        np.array, zip(*collect_rows(result.select("in_incident", "score")))
    )
    roc_auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert roc_auc >= 0.8 and ((scores >= 0) & (scores <= 1)).all()
    reported = spark.read.parquet(f"{output}/quality").first()
    assert reported.roc_auc == pytest.approx(roc_auc, abs=0.005)


def test_forecast_beats_naive_baseline_and_reports_rmse(spark, forecasted):
    result, output = forecasted
    previous, actual, predicted = map(
        np.array, zip(*collect_rows(result.drop(*MINUTE_KEY)))
    )
    rmse, naive_rmse = (
        np.sqrt(np.mean((x - actual) ** 2)) for x in (predicted, previous)
    )
    assert rmse <= 0.98 * naive_rmse
    assert spark.read.parquet(f"{output}/quality").first().rmse == pytest.approx(rmse)


def test_scores_do_not_leak_future_readings_or_held_out_labels(
    spark, classified, other_future_dir
):
    def get_scores_before_change(result):
        earlier_df = result.filter("minute_start < TIMESTAMP_NTZ '2025-03-11 23:30:00'")
        return earlier_df.select(*MINUTE_KEY, "score")

    changed_df = incidents.incident_classifier(spark, other_future_dir)
    assert_rows(
        get_scores_before_change(changed_df),
        collect_rows(get_scores_before_change(classified[0])),
    )


def test_forecasts_do_not_leak_target_or_future_minutes(
    spark, forecasted, other_future_dir
):
    changed_df = forecast.forecast_cpu_load(spark, other_future_dir)
    original_df = forecasted[0].filter(
        "minute_start <= TIMESTAMP_NTZ '2025-03-11 23:30:00'"
    )
    assert_rows(
        changed_df.join(original_df, MINUTE_KEY, "left_semi").select(
            *MINUTE_KEY, "predicted_cpu"
        ),
        collect_rows(original_df.select(*MINUTE_KEY, "predicted_cpu")),
    )


@pytest.mark.parametrize(
    ("kind", "run"), [("incidents", "classified"), ("forecast", "forecasted")]
)
def test_saved_model_reproduces_predictions(
    request, spark, sample_dir, tmp_path, kind, run
):
    result, output = request.getfixturevalue(run)
    assert main(["apply-model", kind, output, sample_dir, "--save", str(tmp_path)]) == 0
    rescored_df = spark.read.parquet(str(tmp_path))
    assert_rows(
        rescored_df.join(result, MINUTE_KEY, "left_semi"),
        collect_rows(result.select(rescored_df.columns)),
    )


def test_extreme_outliers_do_not_produce_empty_clusters(spark, tmp_path):
    loads = [1.0, 1.1, 1e2, 1e4, 1e6, 1e8]
    samples = [("23:00:00", f"at-{load}", *[load] * 5) for load in loads] * 10
    clusters_df = server_load_clusters(
        spark, write_tables(tmp_path, server_metrics=samples)
    )
    assert_rows(
        clusters_df.groupBy("cluster_no").count().drop("cluster_no"),
        [(2,), *[(1,)] * 4],
    )


def test_server_that_starts_alert_storm_is_ranked_first(spark, tmp_path):
    """Simulate a database disk overload followed by CPU overloads on four web servers in turn."""
    samples = []
    for second in range(0, 1800, 5):
        ts = (EVENING + timedelta(seconds=second)).strftime("%H:%M:%S")
        samples.append(
            (ts, "db", 20.0, 20.0, 1.0, 1.0, 2500.0 if 900 <= second < 1000 else 1.0)
        )
        samples.append(
            (ts, "batch", 99.0 if second % 400 == 0 else 20.0, 20.0, 1.0, 1.0, 1.0)
        )
        for i in range(1, 5):
            cpu = 95.0 if 900 + 5 * i <= second < 1000 else 20.0
            samples.append((ts, f"web-{i}", cpu, None, 1.0, 1.0, float("inf")))
    causes_df = alert_root_causes(spark, write_tables(tmp_path, server_metrics=samples))
    downstream_rows = [(5, i + 1, f"web-{i}", "cpu_pct") for i in range(1, 5)]
    ranking_df = causes_df.select("servers", "place", "server_id", "metric")
    assert_rows(ranking_df, [(5, 1, "db", "disk_io"), *downstream_rows])


def test_ignores_noise_and_detects_injected_alert_storm(spark, tmp_path):
    def make_breach(server: int, second: int) -> tuple:
        ts = (EVENING + timedelta(seconds=int(second))).strftime("%H:%M:%S")
        return (ts, f"s{server}", 99.0, 1.0, 1.0, 1.0, 1.0)

    seconds_by_server = np.random.default_rng(0).integers(0, 3000, (300, 3))
    noise = [
        make_breach(server, second)
        for server, seconds in enumerate(seconds_by_server)
        for second in seconds
    ]
    noise_dir = write_tables(tmp_path / "quiet", server_metrics=noise)
    assert_rows(alert_root_causes(spark, noise_dir), [])

    storm = [make_breach(300 + server, 1500 + server // 4) for server in range(40)]
    storm_dir = write_tables(tmp_path / "stormy", server_metrics=noise + storm)
    detected_df = (
        alert_root_causes(spark, storm_dir)
        .select("storm_start", "storm_chance")
        .distinct()
    )
    ((start, probability),) = collect_rows(detected_df)
    assert abs((start - EVENING).total_seconds() - 1500) <= 30 and probability < 1e-6
