"""Reporting jobs: the attack pattern analysis and the dashboard tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floodgauge.operators import attacks, dashboard
from floodgauge.operators.timeline import get_time_range
from floodgauge.schemas import ALERT_MESSAGES, TRAFFIC_MESSAGES
from floodgauge.session import cached
from floodgauge.sources.alerts import parse_valid_alerts
from floodgauge.sources.inputs import read_input, read_log
from floodgauge.sources.messages import deduplicate_messages
from floodgauge.sources.table import publish


def report_attack_patterns(
    spark: SparkSession, log_path: str, output_dir: str
) -> DataFrame:
    """Clean the log and write ``attack_patterns``, the summary statistics for each attack type."""
    report_df = attacks.attack_patterns(read_log(spark, log_path))
    return publish(report_df, f"{output_dir}/attack_patterns")


def refresh_dashboard(
    spark: SparkSession,
    messages_path: str,
    alerts_path: str,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the dashboard's four panels and its ``snapshot`` row, all as of the same event time.

    ``as_of`` defaults to the latest event time in the traffic. Both streams are read and decoded
    only once, so the tables stay consistent even while messages keep arriving.
    """
    messages_df = deduplicate_messages(
        read_input(spark, messages_path, TRAFFIC_MESSAGES)
    ).select("ts", "source_ip")
    alerts_df = parse_valid_alerts(
        read_input(spark, alerts_path, ALERT_MESSAGES)
    ).select(
        "message_id",
        "detected_at",
        "ts",
        "alert_type",
        "severity",
        "source_ip",
        "confidence",
    )
    with cached(messages_df), cached(alerts_df):
        as_of = as_of or get_time_range(messages_df)[1]
        panels = {
            "alert_timeline": dashboard.alert_timeline(alerts_df, as_of),
            "source_alert_matrix": dashboard.source_alert_matrix(alerts_df, as_of),
            "volume_per_minute": dashboard.volume_per_minute(messages_df, as_of),
            "recent_alerts": dashboard.recent_alerts(alerts_df, as_of),
        }
        for name, panel_df in panels.items():
            publish(panel_df, f"{output_dir}/{name}")
        return publish(
            dashboard.build_snapshot(messages_df, alerts_df, as_of),
            f"{output_dir}/snapshot",
        )
