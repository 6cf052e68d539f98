"""Named queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from floodgauge.functions.reshape import explode_rows
from floodgauge.jobs import detection, replay
from floodgauge.plans.folder import DataFolder
from floodgauge.plans.moments import RESTART_AT, SLICE_MINUTES, SLICE_START
from floodgauge.session import work_folder
from floodgauge.sources.table import read_table
from floodgauge.streaming import dashboard, layered, metrics, rates, tracking
from floodgauge.streaming.detector import Detector
from floodgauge.streaming.runner import RunOptions

_PROGRESS_BATCHES = 3


def stream_detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming detector's alerts, one per message and rule."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-detect-alerts")
    detector = Detector(spark, data.messages_path, output_dir, data.schedule())
    detector.run()
    return detector.alerts()


def stream_publish_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts from all four detection layers and read them back with their evidence."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-publish-all-layers")
    detection.publish_all_layers(spark, data.messages_path, output_dir)
    published_df = Detector(spark, data.messages_path, output_dir).published_alerts()
    return published_df.withColumnRenamed("window", "daily_window")


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard's summary metrics and the rows of its four panels."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-dashboard-refresh")
    dashboard.keep_dashboard(spark, data.messages_path, data.alerts_path, output_dir)
    return dashboard.read_panels(spark, output_dir)


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming detector's unexpired per-source state after the last message."""
    output_dir = work_folder(spark, "stream-state-expiry")
    detector = Detector(spark, DataFolder(spark, data_dir).messages_path, output_dir)
    detector.run()
    return detector.live_state()


def stream_restart_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's counters before and after a restart during an attack."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-restart-counters")
    reports = replay.restart_drill(spark, data.messages_path, output_dir, RESTART_AT)
    runs = explode_rows(
        {"run_no": run_no, **asdict(report)} for run_no, report in enumerate(reports, 1)
    )
    counter_cols = ["run_no", "records", "alerts", "total_records", "total_alerts"]
    return (
        spark.range(1)
        .select(runs)
        .selectExpr(*[f"bigint({name}) {name}" for name in counter_cols])
    )


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's throughput, latency, backlog and error rate per micro-batch."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-progress-metrics")
    batch_size = math.ceil(data.deliveries().count() / _PROGRESS_BATCHES)
    detector = Detector(spark, data.messages_path, output_dir)
    detector.run(RunOptions(max_messages_per_batch=batch_size))
    return detector.progress()


def slice_replay_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a time slice of the CSV files through the detector and return the alerts by type."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "slice-replay-detect")
    return replay.replay_lines(
        data.csv_lines(), data.schedule(), output_dir, SLICE_START, SLICE_MINUTES
    )


def stream_layered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch job's alerts incrementally as log files arrive."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-layered-alerts")
    layered.detect_in_arriving_files(
        spark, data.log_path, data.schedule_path, output_dir
    )
    return read_table(spark, f"{output_dir}/alerts")


def stream_metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute traffic metrics aggregated from the stream."""
    output_dir = work_folder(spark, "stream-metrics-store")
    metrics.keep_minute_metrics(
        spark, DataFolder(spark, data_dir).messages_path, output_dir
    )
    return read_table(spark, f"{output_dir}/metrics")


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute corrections caused by late-arriving messages."""
    output_dir = work_folder(spark, "stream-late-records")
    metrics.track_late_messages(
        spark, DataFolder(spark, data_dir).messages_path, output_dir
    )
    return read_table(spark, f"{output_dir}/corrections")


def stream_baseline_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protocol and country distribution over the rolling five-minute window."""
    output_dir = work_folder(spark, "stream-baseline-mix")
    metrics.keep_baseline_mix(
        spark, DataFolder(spark, data_dir).messages_path, output_dir
    )
    return metrics.read_baseline_mix(spark, output_dir)


def live_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the historical log and the stream into one table of hourly metrics per server."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "live-history-merge")
    metrics.keep_server_hours(spark, data.log_path, data.messages_path, output_dir)
    return read_table(spark, f"{output_dir}/server_hours")


def stream_sliding_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's request and port counts over a one-minute sliding window."""
    output_dir = work_folder(spark, "stream-sliding-request-rate")
    rates.keep_sliding_rates(
        spark, DataFolder(spark, data_dir).messages_path, output_dir
    )
    return read_table(spark, f"{output_dir}/rates").drop("port_list")


def stream_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's current request rate against the adaptive baseline."""
    output_dir = work_folder(spark, "stream-baseline-scores")
    rates.keep_baseline(spark, DataFolder(spark, data_dir).messages_path, output_dir)
    return rates.read_baseline_scores(spark, output_dir)


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's traffic using a one-minute inactivity gap."""
    output_dir = work_folder(spark, "stream-source-sessions")
    tracking.track_sessions(
        spark, DataFolder(spark, data_dir).messages_path, output_dir
    )
    return read_table(spark, f"{output_dir}/sessions").drop("target_list")


def stream_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously unseen sources, flagging those that start with a traffic burst."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-new-sources")
    tracking.track_new_sources(
        spark, data.messages_path, data.profiles_path, output_dir
    )
    return read_table(spark, f"{output_dir}/new_sources")


def stream_source_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's streaming traffic enriched with its alerts from the past hour."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "stream-source-reputation")
    tracking.track_reputation(spark, data.messages_path, data.alerts_path, output_dir)
    return tracking.read_reputation(spark, output_dir)


def source_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert log and alert statistics into the source profiles and return the updated table."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "source-profile-upsert")
    tracking.update_profiles(
        spark, data.profiles_path, data.log_path, data.alerts_path, output_dir
    )
    return read_table(spark, f"{output_dir}/profiles")
