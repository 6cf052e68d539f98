"""Streaming aggregates over all traffic. Late messages update the period of their event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, window

from floodgauge.functions.reshape import explode_rows
from floodgauge.functions.stats import total
from floodgauge.functions.times import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    hour_start,
    minute_start,
    seconds_between,
)
from floodgauge.functions.validity import is_valid_source
from floodgauge.functions.values import unknown_if_blank
from floodgauge.operators import cleaning
from floodgauge.schemas import TRAFFIC_MESSAGES
from floodgauge.sources.inputs import StreamSource, read_log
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


def keep_minute_metrics(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``metrics``: one row per minute with volume, protocols, bytes and distinct sources.

    ``minute_sources`` tracks the sources already counted in each minute, which makes the distinct
    count exact and additive without storing a set per minute.
    """
    metrics_table = Table(
        spark, f"{output_dir}/metrics", ["minute_start"], hourly_by="minute_start"
    )
    sources_table = Table(
        spark,
        f"{output_dir}/minute_sources",
        auto_compact=True,
        hourly_by="minute_start",
    )
    decoded = decode_payload(
        runner.read_timestamped_messages(spark, stream_path, options), ["bytes_sent"]
    )
    messages = decoded.select(
        *DELIVERY_KEY, "ts", "source_ip", "protocol", "is_attack", "bytes_sent"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_metrics = batch.rows.groupBy(minute_start()).agg(
            count("*").alias("records"),
            count_if("is_attack").alias("attack_records"),
            count_if(col("protocol") == "TCP").alias("tcp_records"),
            count_if(col("protocol") == "UDP").alias("udp_records"),
            lit(0).alias("sources"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
        new_sources = (
            batch.rows.select(minute_start(), "source_ip")
            .filter(is_valid_source())
            .distinct()
        )
        if sources_table.exists():
            new_sources = new_sources.join(
                sources_table.read(during=batch.events),
                new_sources.columns,
                "left_anti",
            )
        merged = (
            runner.union_with_stored(batch_metrics, metrics_table, batch.events)
            .unionByName(
                new_sources.withColumn("sources", lit(1)), allowMissingColumns=True
            )
            .groupBy("minute_start")
            .agg(*[total(name).alias(name) for name in batch_metrics.columns[1:]])
        )
        # Commit the metrics first so a replay never skips sources that have not been counted yet.
        metrics_table.upsert(merged, batch.label)
        sources_table.append(new_sources, batch.label)

    return runner.run_deduplicated(messages, process_batch, output_dir, options)


def track_late_messages(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    allowed_delay_seconds: float = FIVE_MINUTES,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``corrections`` (on-time and late counts per minute) and ``late_messages``.

    Lateness is arrival time minus event time, so it does not depend on how the stream is read.
    """
    corrections_table = Table(
        spark, f"{output_dir}/corrections", ["minute_start"], hourly_by="minute_start"
    )
    late_messages_table = Table(spark, f"{output_dir}/late_messages")
    delay = seconds_between("ts", "received_at")
    is_late = delay > allowed_delay_seconds
    messages = (
        cleaning.with_ts(runner.read_message_stream(spark, stream_path, options))
        .filter(col("ts").isNotNull())
        .select(
            *DELIVERY_KEY, "ts", when(is_late, struct(*TRAFFIC_MESSAGES)).alias("late")
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        late_messages = batch.rows.filter(is_late).select(
            "late.*", delay.alias("delay_seconds")
        )
        late_messages_table.append(late_messages, batch.label)
        changes = batch.rows.groupBy(minute_start()).agg(
            count_if(~is_late).alias("on_time_records"),
            count_if(is_late).alias("late_records"),
            count("*").alias("corrected_records"),
            F.max(delay).alias("max_delay_seconds"),
        )
        merged = (
            runner.union_with_stored(changes, corrections_table, batch.events)
            .groupBy("minute_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in changes.columns
                    if name.endswith("_records")
                ],
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        corrections_table.upsert(merged, batch.label)

    return runner.run_deduplicated(messages, process_batch, output_dir, options)


def keep_baseline_mix(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``mix``: counts by protocol and by country in 5-minute windows with a 1-minute slide."""
    keys = ["window_start", "dimension", "category"]
    mix_table = Table(spark, f"{output_dir}/mix", keys, hourly_by="window_start")
    categories = explode_rows(
        {"dimension": name, "category": unknown_if_blank(name)}
        for name in ("protocol", "country")
    )
    decoded = decode_payload(
        runner.read_timestamped_messages(spark, stream_path, options), ["country"]
    )
    messages = decoded.select(*DELIVERY_KEY, "ts", "protocol", "country")

    def process_batch(batch: MicroBatch) -> None:
        changes = (
            batch.rows.select(minute_start(), categories)
            .groupBy("minute_start", "dimension", "category")
            .agg(count("*").alias("records"))
            .withColumn(
                "window_start", window("minute_start", "5 minutes", "1 minute")["start"]
            )
            .select(*keys, "records")
        )
        merged = runner.union_with_stored(
            changes, mix_table, batch.events.widened(before=FIVE_MINUTES)
        )
        mix_table.upsert(
            merged.groupBy(*keys).agg(F.sum("records").alias("records")), batch.label
        )

    return runner.run_deduplicated(messages, process_batch, output_dir, options)


def read_baseline_mix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current traffic mix and add each category's share of its window."""
    window_total = F.sum("records").over(
        Window.partitionBy("window_start", "dimension")
    )
    mix = read_table(spark, f"{output_dir}/mix")
    return mix.withColumn("share_of_window", col("records") / window_total)


def keep_server_hours(
    spark: SparkSession,
    log_path: str,
    stream_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``server_hours``: hourly counts per server for both historical and live traffic.

    The first run backfills the table from the log; every run then upserts the new messages' counts.
    """
    keys = ["hour_start", "dest_ip"]
    hourly_table = Table(
        spark, f"{output_dir}/server_hours", keys, hourly_by="hour_start"
    )
    if not hourly_table.exists():
        hourly_table.replace(
            _aggregate_server_hours(
                cleaning.rows_with_valid_time(read_log(spark, log_path)), live=False
            )
        )
    messages = runner.read_timestamped_messages(spark, stream_path, options).select(
        *DELIVERY_KEY, "ts", "dest_ip", "is_attack"
    )

    def process_batch(batch: MicroBatch) -> None:
        changes = _aggregate_server_hours(batch.rows, live=True)
        merged = (
            runner.union_with_stored(
                changes, hourly_table, batch.events.widened(before=HOUR - MINUTE)
            )
            .groupBy(*hourly_table.keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in changes.columns
                    if name.endswith("records")
                ],
                F.max("last_ts").alias("last_ts"),
            )
        )
        hourly_table.upsert(merged, batch.label)

    return runner.run_deduplicated(messages, process_batch, output_dir, options)


def _aggregate_server_hours(df: DataFrame, live: bool) -> DataFrame:
    return (
        df.filter(col("dest_ip").isNotNull())
        .groupBy(hour_start(), "dest_ip")
        .agg(
            count_if(lit(not live)).alias("history_records"),
            count_if(lit(live)).alias("live_records"),
            count("*").alias("records"),
            count_if("is_attack").alias("attack_records"),
            F.max("ts").alias("last_ts"),
        )
    )
