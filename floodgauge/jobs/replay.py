"""Jobs that test the detector on recorded traffic: slice exports, replays and restart tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from floodgauge.functions.rules import HIGH_REQUEST_RATE
from floodgauge.functions.times import timestamp_literal
from floodgauge.jobs.producer import publish_csv
from floodgauge.operators import traffic
from floodgauge.schemas import TRAFFIC_MESSAGES
from floodgauge.sources import csv_files
from floodgauge.sources.inputs import read_input, read_log, read_schedule
from floodgauge.sources.table import Table
from floodgauge.streaming.detector import Detector, DetectorReport
from floodgauge.thresholds import CODED_THRESHOLDS, Thresholds


def export_slice(
    spark: SparkSession,
    log_path: str,
    csv_dir: str,
    start: datetime,
    minutes: float = 15,
) -> DataFrame:
    """Export a time range of the log as CSV files for the producer and return their summary."""
    log_df = read_log(
        spark, log_path, needed=(start, start + timedelta(minutes=minutes))
    )
    csv_files.write_log(traffic.filter_time_range(log_df, start, minutes), csv_dir)
    return traffic.summarize_traffic_classes(
        csv_files.to_traffic_log(csv_files.read_lines(spark, csv_dir))
    )


def replay_slice(
    spark: SparkSession,
    csv_path: str,
    schedule_path: str,
    output_dir: str,
    start: datetime,
    minutes: float = 15,
    thresholds: Thresholds = CODED_THRESHOLDS,
) -> DataFrame:
    """Publish a time range of the CSV files, run the detector on it and summarise the alerts.

    Each stage reads the previous stage's output: ``slice``, ``stream`` and ``detector/alerts``.
    """
    lines_df = csv_files.read_lines(spark, csv_path)
    schedule_df = read_schedule(spark, schedule_path)
    return replay_lines(lines_df, schedule_df, output_dir, start, minutes, thresholds)


def replay_lines(
    lines_df: DataFrame,
    schedule_df: DataFrame,
    output_dir: str,
    start: datetime,
    minutes: float = 15,
    thresholds: Thresholds = CODED_THRESHOLDS,
) -> DataFrame:
    """Like :func:`replay_slice`, for files already loaded as ``file_name``, ``line_text`` rows."""
    spark = lines_df.sparkSession
    slice_dir = f"{output_dir}/slice"
    stream_dir = f"{output_dir}/stream"
    csv_files.write_log(
        traffic.filter_time_range(csv_files.to_traffic_log(lines_df), start, minutes),
        slice_dir,
    )
    publish_csv(spark, slice_dir, stream_dir, replay=True)
    detector = Detector(
        spark, stream_dir, f"{output_dir}/detector", schedule_df, thresholds
    )
    detector.run()
    return (
        detector.alerts()
        .groupBy("alert_type")
        .agg(
            count("*").alias("alerts"),
            countDistinct("source_ip").alias("sources"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def restart_drill(
    spark: SparkSession,
    messages_path: str,
    output_dir: str,
    stop_at: datetime,
    thresholds: Thresholds = CODED_THRESHOLDS,
) -> list[DetectorReport]:
    """Run a detector on the messages received before ``stop_at``, then a new one on the rest.

    The second detector recovers only the state persisted in ``output_dir``, as after a real outage.
    Only the request rate rule is enabled, so the alert counts show directly whether the counters
    were restored.
    """
    messages_df = read_input(spark, messages_path, TRAFFIC_MESSAGES)
    stream = Table(spark, f"{output_dir}/stream")
    is_before_stop = col("received_at") < timestamp_literal(stop_at)
    reports = []
    for label, condition in (("before", is_before_stop), ("after", ~is_before_stop)):
        stream.append(messages_df.filter(condition), label)
        detector = Detector(
            spark,
            stream.path,
            f"{output_dir}/detector",
            None,
            thresholds,
            [HIGH_REQUEST_RATE],
        )
        reports.append(detector.run())
    return reports
