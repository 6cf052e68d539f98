"""Queries for the dashboard's metrics, charts and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs.reporting import refresh_dashboard
from floodgauge.operators import dashboard
from floodgauge.plans.folder import DataFolder
from floodgauge.plans.moments import AS_OF
from floodgauge.session import work_folder


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return its summary row: coverage, totals and baseline."""
    inputs = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "dashboard-snapshot")
    return refresh_dashboard(
        spark, inputs.messages_path, inputs.alerts_path, output_dir, AS_OF
    )


def traffic_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute, filling missing minutes with zero."""
    return dashboard.volume_per_minute(DataFolder(spark, data_dir).messages())


def source_alert_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by source and type for the heat map, filling missing combinations with zero."""
    return dashboard.source_alert_matrix(DataFolder(spark, data_dir).alerts())


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts in chronological order, with one series per type."""
    return dashboard.alert_timeline(DataFolder(spark, data_dir).alerts())


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts as of the dashboard's reference time."""
    return dashboard.recent_alerts(DataFolder(spark, data_dir).alerts(), AS_OF)


def latest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently received records as of the dashboard's reference time."""
    return dashboard.latest_traffic(DataFolder(spark, data_dir).deliveries(), AS_OF)


def dashboard_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of records, alerts and distinct sources at ten-second intervals."""
    inputs = DataFolder(spark, data_dir)
    return dashboard.compute_playback_totals(inputs.messages(), inputs.alerts())


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and event-to-alert latency per hour and type."""
    return dashboard.alert_latency(DataFolder(spark, data_dir).alerts())
