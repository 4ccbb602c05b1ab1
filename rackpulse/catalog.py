"""Registry of the reports that run on a directory of Parquet tables, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rackpulse.plans.alerting import (
    episodes,
    floods,
    incremental,
    jobs,
    overviews,
    root_causes,
    rules,
    tuning,
    validation,
)
from rackpulse.plans.broker import consumers, offsets, traffic
from rackpulse.plans.history import archive, distributions, rollups, window_stats
from rackpulse.plans.ingest import chain, exports, landed_lines, message_checks
from rackpulse.plans.learning import (
    anomalies,
    baselines,
    forecast,
    incidents,
    limits,
    peers,
    trends,
)
from rackpulse.plans.quality import delivery, repairs, sensors, values
from rackpulse.streaming import (
    alerts,
    consumer_groups,
    dedup,
    landing,
    late_data,
    live_tables,
    progress,
    sessions,
    subscriptions,
    unpaired,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        chain.dataset_to_alerts,
        exports.validate_dataset_files,
        exports.publish_metric_topics,
        landed_lines.parse_landed_csv,
        message_checks.quarantine_messages,
        message_checks.date_message_times,
        episodes.alert_episodes,
        episodes.hysteresis_alerts,
        episodes.notification_cooldown,
        floods.co_flooding_groups,
        incremental.upsert_alert_table,
        jobs.cpu_mem_alerts,
        jobs.net_disk_alerts,
        overviews.combined_server_health,
        overviews.fleet_alert_timeline,
        overviews.top_alerting_servers,
        root_causes.alert_root_causes,
        rules.rule_table_alerts,
        tuning.threshold_sweep,
        tuning.incident_detection_delay,
        tuning.false_alarm_rates,
        tuning.repeat_impact_on_alerts,
        validation.validate_alert_outputs,
        delivery.reconcile_source_landed,
        delivery.unpaired_readings,
        delivery.pairing_summary,
        repairs.dedup_readings,
        repairs.rebuild_wide_metrics,
        repairs.resample_readings,
        sensors.reporting_gaps,
        sensors.stuck_metrics,
        values.profile_landed_tables,
        values.round_readings,
        archive.archive_landed_readings,
        distributions.percentile_thresholds,
        distributions.approx_metric_percentiles,
        distributions.metric_correlations,
        rollups.metric_rollups,
        rollups.approx_active_servers,
        window_stats.sliding_window_stats,
        window_stats.server_aligned_windows,
        window_stats.trim_warmup_windows,
        consumers.consumer_group_lag,
        consumers.consumer_lag_history,
        consumers.commit_latency,
        consumers.consumer_rewinds,
        offsets.partition_offset_audit,
        traffic.topic_throughput,
        traffic.heavy_senders,
        traffic.server_clock_skew,
        traffic.drift_tolerance_sweep,
        anomalies.rolling_zscore_anomalies,
        anomalies.multivariate_anomaly_scores,
        baselines.sigma_clipped_baselines,
        forecast.forecast_cpu_load,
        incidents.incident_classifier,
        limits.learn_alert_thresholds,
        peers.similar_servers,
        peers.server_load_clusters,
        trends.smoothed_cpu_load,
        trends.load_change_points,
        trends.memory_saturation_forecast,
        alerts.stream_cpu_mem_alerts,
        alerts.stream_net_disk_alerts,
        alerts.stream_alert_transitions,
        dedup.stream_dedup_readings,
        landing.land_all_topics,
        landing.land_net_disk_topics,
        consumer_groups.run_consumer_groups,
        late_data.stream_late_data,
        live_tables.stream_latest_server_state,
        live_tables.stream_busiest_servers,
        progress.stream_progress,
        sessions.stream_reporting_sessions,
        subscriptions.resume_from_commits,
        subscriptions.subscribe_from_latest,
        unpaired.stream_unpaired_messages,
    )
}
