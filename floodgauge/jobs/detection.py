"""Jobs that run the detection rules in batch on the stored log or on a message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.operators import layered
from floodgauge.operators.schedule import EXERCISE_PLAN, AttackPlan
from floodgauge.sources.inputs import StreamSource, read_log, read_schedule
from floodgauge.sources.table import Table, publish, read_table
from floodgauge.streaming.detector import Detector, DetectorReport
from floodgauge.streaming.live_rules import ALL_RULES
from floodgauge.streaming.runner import CATCH_UP, RunOptions
from floodgauge.thresholds import CODED_THRESHOLDS, DOCUMENTED_THRESHOLDS, Thresholds


def detect_in_log(
    spark: SparkSession,
    log_path: str,
    schedule_path: str,
    output_dir: str,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
) -> DataFrame:
    """Run all layers and overwrite ``alerts`` with one row per source, minute and rule."""
    log_df = read_log(spark, log_path)
    schedule_df = read_schedule(spark, schedule_path)
    detections_df = layered.detect_log_alerts(log_df, schedule_df, thresholds)
    return publish(layered.explode_alerts(detections_df), f"{output_dir}/alerts")


def detect_in_stream(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    schedule_path: str | None = None,
    thresholds: Thresholds = CODED_THRESHOLDS,
    options: RunOptions = CATCH_UP,
) -> DetectorReport:
    """Run the streaming detector on a message stream, resuming from its last checkpoint."""
    schedule_df = read_schedule(spark, schedule_path) if schedule_path else None
    return Detector(spark, stream_path, output_dir, schedule_df, thresholds).run(
        options
    )


def publish_all_layers(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    thresholds: Thresholds = CODED_THRESHOLDS,
    daily_windows: AttackPlan = EXERCISE_PLAN,
    options: RunOptions = CATCH_UP,
) -> DetectorReport:
    """Run the streaming detector with all four layers and daily recurring attack windows.

    Windows are given in minutes of the day. The command-line format is ``15-25:syn_flood,...``.
    """
    detector = Detector(
        spark, stream_path, output_dir, daily_windows, thresholds, ALL_RULES
    )
    return detector.run(options)


def publish_stored_alerts(
    spark: SparkSession,
    alerts_path: str,
    stream_dir: str,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
) -> DataFrame:
    """Append stored batch alerts to an alert stream in the streaming detector's format.

    ``thresholds`` must match those that raised the alerts. Alert ids are stable, so consumers
    treat a republished alert as a redelivery.
    """
    stream = Table(spark, stream_dir)
    serialized_df = layered.serialize_alerts(read_table(spark, alerts_path), thresholds)
    return stream.read_commit(stream.append(serialized_df))
