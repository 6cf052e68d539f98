"""Streaming per-source request rates: sliding-window counts and adaptive baseline scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size

from floodgauge.functions.stats import collect_sorted_union
from floodgauge.functions.times import MINUTE, period_start
from floodgauge.operators.baseline import (
    exceeds_baseline,
    requests_per_minute,
    rolling_baseline,
)
from floodgauge.sources.inputs import StreamSource
from floodgauge.sources.messages import decode_payload
from floodgauge.sources.table import Table, read_table
from floodgauge.streaming import runner
from floodgauge.streaming.runner import (
    CATCH_UP,
    DELIVERY_KEY,
    MicroBatch,
    RunOptions,
    RunReport,
)
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds

SLIDE_SECONDS = 10


def keep_sliding_rates(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``rates``: requests and ports per source in 1-minute windows with a 10-second slide."""
    keys = ["source_ip", "window_start"]
    rates_table = Table(spark, f"{output_dir}/rates", keys, hourly_by="window_start")
    decoded = decode_payload(
        runner.read_attributed_messages(spark, stream_path, options), ["dest_port"]
    )
    messages = decoded.select(*DELIVERY_KEY, "ts", "source_ip", "dest_port")
    window = F.window("slide", f"{MINUTE} seconds", f"{SLIDE_SECONDS} seconds")

    def process_batch(batch: MicroBatch) -> None:
        # Pre-aggregate by slide interval and port before expanding each row into its six windows.
        changes = (
            batch.rows.groupBy(
                "source_ip", period_start(SLIDE_SECONDS).alias("slide"), "dest_port"
            )
            .agg(count("*").alias("requests"))
            .withColumn("window_start", window["start"])
            .groupBy(*rates_table.keys)
            .agg(
                F.sum("requests").alias("requests"),
                collect_set("dest_port").alias("port_list"),
            )
        )
        merged = (
            runner.union_with_stored(
                changes, rates_table, batch.events.widened(before=MINUTE)
            )
            .groupBy(*rates_table.keys)
            .agg(
                F.sum("requests").alias("requests"),
                collect_sorted_union("port_list").alias("port_list"),
            )
            .withColumn("ports", size("port_list").cast("bigint"))
            .withColumn("over_limit", col("requests") > thresholds.requests)
        )
        rates_table.upsert(merged, batch.label)

    return runner.run_deduplicated(messages, process_batch, output_dir, options)


def keep_baseline(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``source_minutes`` (requests per source and minute) and its rolling ``baseline``."""
    minute_col = "minute_start"
    lookback_seconds = thresholds.baseline_minutes * MINUTE
    counts_table = Table(
        spark,
        f"{output_dir}/source_minutes",
        ["source_ip", minute_col],
        hourly_by=minute_col,
    )
    baseline_table = Table(
        spark, f"{output_dir}/baseline", [minute_col], hourly_by=minute_col
    )
    valid_messages = runner.read_attributed_messages(spark, stream_path, options)
    messages = valid_messages.select(*DELIVERY_KEY, "ts", "source_ip")

    def process_batch(batch: MicroBatch) -> None:
        merged = runner.union_with_stored(
            requests_per_minute(batch.rows), counts_table, batch.events
        )
        counts_table.upsert(
            merged.groupBy(*counts_table.keys).agg(F.sum("requests").alias("requests")),
            batch.label,
        )
        affected_ranges = batch.events.widened(after=lookback_seconds)
        lookback_counts = counts_table.read(
            during=affected_ranges.widened(before=lookback_seconds)
        )
        updates = rolling_baseline(lookback_counts, thresholds).filter(
            affected_ranges.holds(minute_col)
        )
        baseline_table.upsert(updates, batch.label)

    return runner.run_deduplicated(messages, process_batch, output_dir, options)


def read_baseline_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Score each source's per-minute request counts against the current baseline.

    The tables are joined at read time because one late message changes every source's baseline.
    """
    counts = read_table(spark, f"{output_dir}/source_minutes")
    baseline = read_table(spark, f"{output_dir}/baseline")
    return counts.join(baseline, "minute_start", "left").select(
        *counts.columns,
        "baseline_avg",
        "baseline_std",
        exceeds_baseline().alias("anomalous"),
    )
