"""Streaming per-source tables: sessions, new sources, reputation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    unix_seconds,
    when,
)

from floodgauge.functions.stats import collect_sorted_union
from floodgauge.functions.times import HOUR, MINUTE, minute_start, period_start
from floodgauge.functions.validity import has_valid_time_and_source, is_valid_source
from floodgauge.operators import cleaning
from floodgauge.operators.profiles import merge_profiles, build_profiles
from floodgauge.operators.timeline import sessionize, filter_initial_window
from floodgauge.session import cached
from floodgauge.sources.alerts import is_valid_alert
from floodgauge.sources.inputs import StreamSource, read_profiles
from floodgauge.sources.table import Table, read_table
from floodgauge.streaming import runner
from floodgauge.streaming.runner import (
    CATCH_UP,
    DELIVERY_KEY,
    MicroBatch,
    RunOptions,
    RunReport,
)
from floodgauge.thresholds import CODED_THRESHOLDS, Thresholds


def track_sessions(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    gap_seconds: int = MINUTE,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``sessions``: per-source sessions, split after over ``gap_seconds`` of inactivity.

    Spark's ``session_window`` emits a session only once a watermark has closed it. This table also
    includes open sessions, and an arbitrarily late message can still merge two sessions into one.
    """
    sessions_table = Table(
        spark, f"{output_dir}/sessions", keys=["source_ip", "first_ts"]
    )
    attributed_df = runner.read_attributed_messages(spark, stream_path, options)
    messages_df = attributed_df.select(
        *DELIVERY_KEY, "ts", "source_ip", "dest_ip", "is_attack"
    )

    def process_batch(batch: MicroBatch) -> None:
        spans_df = (
            batch.rows.groupBy("source_ip", period_start(gap_seconds).alias("period"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("requests"),
                count_if("is_attack").alias("attack_requests"),
                collect_set("dest_ip").alias("target_list"),
            )
            .drop("period")
        )
        existing_df = None
        if sessions_table.exists():
            is_recent = batch.events.widened(before=gap_seconds).begun_by("last_ts")
            existing_df = sessions_table.read(
                is_recent, matching=spans_df.select("source_ip").distinct()
            )
            spans_df = spans_df.unionByName(existing_df.select(*spans_df.columns))
        sessions_table.upsert(
            _merge_spans(spans_df, gap_seconds), batch.label, instead_of=existing_df
        )

    return runner.run_deduplicated(messages_df, process_batch, output_dir, options)


def _merge_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    return (
        sessionize(spans_df, ["source_ip"], gap_seconds)
        .groupBy("source_ip", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("requests").alias("requests"),
            size(collect_sorted_union("target_list")).cast("bigint").alias("targets"),
            F.sum("attack_requests").alias("attack_requests"),
            collect_sorted_union("target_list").alias("target_list"),
        )
        .drop("session_no")
    )


def track_new_sources(
    spark: SparkSession,
    stream_path: StreamSource,
    profiles_path: str,
    output_dir: str,
    thresholds: Thresholds = CODED_THRESHOLDS,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``new_sources``: sources without a profile, flagged if they started with a burst.

    A late message can only move a source's first minute earlier. ``openings`` therefore stores
    only the messages that fell within the first minute on arrival, so they can be recounted.
    """
    profiles_df = read_profiles(spark, profiles_path)
    new_sources_table = Table(spark, f"{output_dir}/new_sources", keys=["source_ip"])
    openings_table = Table(
        spark, f"{output_dir}/openings", auto_compact=True, hourly_by="ts"
    )
    attributed_df = runner.read_attributed_messages(spark, stream_path, options)
    messages_df = attributed_df.select(*DELIVERY_KEY, "source_ip", "ts")
    first_message_id = when(col("ts") == col("first_ts"), col("message_id"))

    def process_batch(batch: MicroBatch) -> None:
        first_seen_df = (
            batch.rows.groupBy("source_ip")
            .agg(F.min("ts").alias("first_seen"))
            .join(profiles_df, "source_ip", "left_anti")
        )
        window_starts_df = (
            runner.union_with_stored(first_seen_df, new_sources_table)
            .groupBy("source_ip")
            .agg(F.min("first_seen").alias("first_ts"))
            .filter(batch.events.widened(before=MINUTE).holds("first_ts"))
        )
        with cached(window_starts_df):
            first_minute_df = filter_initial_window(batch.rows, window_starts_df).drop(
                "first_ts", "received_at"
            )
            openings_table.append(first_minute_df, batch.label)
            new_sources_df = (
                filter_initial_window(
                    openings_table.read(during=batch.events.widened(MINUTE, MINUTE)),
                    window_starts_df,
                )
                .groupBy("source_ip", col("first_ts").alias("first_seen"))
                .agg(
                    F.min(first_message_id).alias("first_message_id"),
                    count("*").alias("opening_requests"),
                    (count("*") > thresholds.new_source_requests).alias(
                        "new_ip_attack"
                    ),
                )
            )
            new_sources_table.upsert(new_sources_df, batch.label)

    return runner.run_deduplicated(messages_df, process_batch, output_dir, options)


def track_reputation(
    spark: SparkSession,
    stream_path: StreamSource,
    alerts_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Maintain ``source_minutes``: one row per source and minute, with the prior hour's alerts.

    The two streams are unioned and aggregated rather than joined, so it does not matter which is
    ahead, and a flood never causes a many-to-many join between messages and alerts.
    """
    keys = ["source_ip", "minute_start"]
    minutes_table = Table(
        spark, f"{output_dir}/source_minutes", keys, hourly_by="minute_start"
    )
    attributed_df = runner.read_attributed_messages(spark, stream_path, options)
    alerts_df = runner.read_alert_stream(spark, alerts_path, options).filter(
        is_valid_alert() & has_valid_time_and_source()
    )
    events_df = attributed_df.select(*DELIVERY_KEY, "ts", "source_ip").unionByName(
        alerts_df.select("message_id", "ts", "source_ip", "confidence"),
        allowMissingColumns=True,
    )
    is_alert = col("confidence").isNotNull()
    prior_hour_window = (
        Window.partitionBy("source_ip")
        .orderBy(unix_seconds("minute_start"))
        .rangeBetween(-HOUR, -1)
    )

    def process_batch(batch: MicroBatch) -> None:
        updates_df = batch.rows.groupBy("source_ip", minute_start()).agg(
            count_if(~is_alert).alias("requests"),
            count_if(is_alert).alias("alerts"),
            F.max("confidence").alias("confidence"),
            F.max(when(is_alert, col("ts"))).alias("alert_ts"),
        )
        is_affected = batch.events.widened(after=HOUR).holds("minute_start")
        existing_df = None
        if minutes_table.exists():
            source_ips_df = updates_df.select("source_ip").distinct()
            history_df = minutes_table.read(
                matching=source_ips_df, during=batch.events.widened(HOUR, HOUR)
            )
            updates_df = updates_df.unionByName(history_df.select(*updates_df.columns))
            existing_df = history_df.filter(is_affected)
        merged_df = (
            updates_df.groupBy(*keys)
            .agg(
                *[F.sum(name).alias(name) for name in ("requests", "alerts")],
                *[F.max(name).alias(name) for name in ("confidence", "alert_ts")],
            )
            .withColumns(
                {
                    "prior_alerts": coalesce(
                        F.sum("alerts").over(prior_hour_window), lit(0)
                    ),
                    "max_confidence": F.max("confidence").over(prior_hour_window),
                    "last_alert_ts": F.max("alert_ts").over(prior_hour_window),
                }
            )
        )
        minutes_table.upsert(
            merged_df.filter(is_affected), batch.label, instead_of=existing_df
        )

    return runner.run_deduplicated(events_df, process_batch, output_dir, options)


def read_reputation(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each minute in which a source sent traffic, with its alert history as of that time."""
    minutes_df = read_table(spark, f"{output_dir}/source_minutes")
    return minutes_df.filter(col("requests") > 0).drop(
        "alerts", "confidence", "alert_ts"
    )


def update_profiles(
    spark: SparkSession,
    profiles_path: str,
    log_path: StreamSource,
    alerts_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Merge new log files and alerts into ``profiles``, initialized from the stored profiles.

    The checkpoint records which files and alerts have been processed, so the job can safely be
    rerun on the same directories. Only changed profiles are written.
    """
    profiles_table = Table(spark, f"{output_dir}/profiles", keys=["source_ip"])
    if not profiles_table.exists():
        profiles_table.replace(merge_profiles(read_profiles(spark, profiles_path)))
    traffic_df = cleaning.rows_with_valid_time_and_source(
        runner.read_log_stream(spark, log_path, options)
    ).select("source_ip", lit(False).alias("is_alert"), "ts", "dest_port", "protocol")
    alerts_df = runner.read_alert_stream(spark, alerts_path, options).filter(
        is_valid_alert() & is_valid_source()
    )
    events_df = traffic_df.unionByName(
        alerts_df.select("source_ip", lit(True).alias("is_alert")),
        allowMissingColumns=True,
    )

    def process_batch(batch: MicroBatch) -> None:
        merged_df = merge_profiles(
            runner.union_with_stored(build_profiles(batch.rows), profiles_table)
        )
        profiles_table.upsert(merged_df, batch.label)

    return runner.run(events_df, process_batch, output_dir, options)
