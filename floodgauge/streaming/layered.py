"""Run the batch job's detection layers incrementally on log files that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from floodgauge.functions.periods import TimeRanges, collect_distinct_minutes
from floodgauge.functions.times import MINUTE, minute_start
from floodgauge.operators import layered
from floodgauge.sources.inputs import StreamSource, read_schedule
from floodgauge.sources.table import Table
from floodgauge.streaming import runner
from floodgauge.streaming.runner import CATCH_UP, MicroBatch, RunOptions, RunReport
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds


def detect_in_arriving_files(
    spark: SparkSession,
    log_path: StreamSource,
    schedule_path: str,
    output_dir: str,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain an ``alerts`` table that matches the batch job's output for all files so far.

    A new row can affect alerts in its own minute, in the next few minutes through the baseline, and
    in a later minute previously recorded as its source's first. Each batch recomputes only these
    minutes, upserts the alerts that changed and deletes those that no longer apply.
    """
    schedule = read_schedule(spark, schedule_path)
    minute_column = "minute_start"
    baseline_seconds = thresholds.baseline_minutes * MINUTE
    activity = Table(
        spark, f"{output_dir}/activity", auto_compact=True, hourly_by=minute_column
    )
    first_minutes = Table(spark, f"{output_dir}/first_minutes", keys=["source_ip"])
    alerts = Table(
        spark, f"{output_dir}/alerts", layered.ALERT_KEY, hourly_by=minute_column
    )

    def process_batch(batch: MicroBatch) -> None:
        activity.append(layered.aggregate_activity(batch.rows, schedule), batch.label)
        first_minutes.upsert(
            _first_minute_updates(batch.rows, first_minutes), batch.label
        )
        (prev_first_minutes,) = (
            first_minutes.read_commit(batch.label)
            .agg(collect_distinct_minutes("displaced"))
            .first()
        )

        affected_ranges = batch.events.widened(after=baseline_seconds) | TimeRanges.of(
            prev_first_minutes
        )
        counts = activity.read(during=affected_ranges.widened(before=baseline_seconds))
        first_seen = first_minutes.read(matching=counts.select("source_ip").distinct())
        detections = layered.detect_minute_alerts(
            counts, thresholds, first_seen
        ).filter(affected_ranges.holds(minute_column))
        stored_alerts = alerts.read(during=affected_ranges) if alerts.exists() else None
        alerts.upsert(
            layered.explode_alerts(detections), batch.label, instead_of=stored_alerts
        )

    records = layered.prepare_detection_input(
        runner.read_log_stream(spark, log_path, options)
    )
    return runner.run(records, process_batch, output_dir, options)


def _first_minute_updates(df: DataFrame, table: Table) -> DataFrame:
    """Return sources with a new or earlier ``first_minute``, with any old value in ``displaced``."""
    first_seen = df.groupBy("source_ip").agg(
        F.min(minute_start()).alias("first_minute")
    )
    if not table.exists():
        return first_seen.withColumn("displaced", lit(None).cast("timestamp"))
    stored = table.read(matching=first_seen.select("source_ip")).select(
        "source_ip", "first_minute"
    )
    return first_seen.join(
        stored.toDF("source_ip", "displaced"), "source_ip", "left"
    ).filter(isnull("displaced") | (col("first_minute") < col("displaced")))
