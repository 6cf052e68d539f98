"""Dashboard datasets, built from typed ``messages`` and ``alerts`` with one row per message.

All as-of filters use event time and are applied before any ranking or limit.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    countDistinct,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    timestamp_diff,
    try_element_at,
    when,
    zeroifnull,
)

from floodgauge.functions.stats import total
from floodgauge.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    hour_start,
    timestamp_literal,
    minute_start,
    add_seconds,
    seconds_between,
)
from floodgauge.functions.validity import is_valid_source, valid_source_or_null
from floodgauge.operators.baseline import requests_per_minute
from floodgauge.operators.percentiles import exact_percentiles, value_counts
from floodgauge.operators.ranking import with_sequence_numbers, top_n_rows
from floodgauge.operators.timeline import fill_missing_minutes
from floodgauge.session import get_shuffle_partitions
from floodgauge.sources.messages import (
    decode_payload,
    parse_envelope,
    deduplicate_messages,
)
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds


def _as_of_filter(as_of: datetime | None) -> Column:
    return lit(True) if as_of is None else col("ts") <= timestamp_literal(as_of)


def build_snapshot(
    messages: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
) -> DataFrame:
    """Return one row with the time range, overall totals, and totals and baseline at ``as_of``."""
    cutoff = timestamp_literal(as_of)
    within_cutoff = _as_of_filter(as_of)
    alert_counts = alerts.agg(
        count("*").alias("total_alerts"), count_if(within_cutoff).alias("alerts_as_of")
    )
    baseline_start = add_seconds(cutoff, -thresholds.baseline_minutes * MINUTE)
    baseline_messages = messages.filter(
        (col("ts") >= baseline_start) & (col("ts") < cutoff) & is_valid_source()
    )
    has_min_samples = count("*") >= thresholds.baseline_min_samples
    baseline = requests_per_minute(baseline_messages).agg(
        when(has_min_samples, avg("requests")).otherwise(0.0).alias("baseline_avg"),
        when(has_min_samples, stddev_samp("requests"))
        .otherwise(0.0)
        .alias("baseline_std"),
    )
    message_stats = messages.agg(
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
        count("*").alias("total_records"),
        count_if(within_cutoff).alias("records_as_of"),
        countDistinct(when(within_cutoff, valid_source_or_null())).alias(
            "unique_sources"
        ),
    )
    return message_stats.withColumns(
        {
            "alerts": alert_counts.select(struct("*")).scalar(),
            "baseline": baseline.select(struct("*")).scalar(),
        }
    ).select(
        cutoff.alias("as_of"),
        "oldest_ts",
        "newest_ts",
        timestamp_diff("MINUTE", "oldest_ts", "newest_ts").alias("duration_minutes"),
        "total_records",
        "alerts.total_alerts",
        "records_as_of",
        "alerts.alerts_as_of",
        "unique_sources",
        "baseline.*",
    )


def volume_per_minute(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count messages per minute of event time, filling missing minutes with 0."""
    counts = (
        messages.filter(col("ts").isNotNull() & _as_of_filter(as_of))
        .groupBy(minute_start())
        .agg(count("*").alias("records"))
    )
    return fill_missing_minutes(counts)


def source_alert_matrix(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count alerts per observed source and alert type for the heat map, filling gaps with 0."""
    return zero_fill_matrix(
        alerts.filter(col("source_ip").isNotNull() & _as_of_filter(as_of))
        .groupBy("source_ip", "alert_type")
        .agg(count("*").alias("alerts"))
    )


def zero_fill_matrix(counts: DataFrame) -> DataFrame:
    """Add a row with ``alerts`` set to 0 for every missing combination of source and alert type.

    Alert types come from the detectors' rule catalogues, so their cardinality does not grow with
    traffic.
    """
    alert_count = try_element_at("by_type", col("alert_type"))
    return (
        counts.groupBy("source_ip")
        .agg(
            map_from_entries(collect_list(struct("alert_type", "alerts"))).alias(
                "by_type"
            )
        )
        .withColumn("all_types", counts.agg(collect_set("alert_type")).scalar())
        .withColumn("alert_type", explode("all_types"))
        .select(
            "source_ip", "alert_type", coalesce(alert_count, lit(0)).alias("alerts")
        )
    )


def alert_timeline(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Number the alerts of each type by detection time, with the seconds since the previous one."""
    filtered_alerts = alerts.filter(_as_of_filter(as_of)).select(
        "message_id", "alert_type", "detected_at", "source_ip"
    )
    return with_sequence_numbers(
        filtered_alerts, "alert_type", "detected_at", "message_id"
    ).select(
        "message_id",
        "alert_type",
        "place",
        "detected_at",
        "source_ip",
        seconds_between("previous_time", "detected_at").alias("gap_seconds"),
    )


def recent_alerts(alerts: DataFrame, as_of: datetime, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` alerts by event time up to ``as_of``, ranked newest first."""
    detail_columns = ["alert_type", "source_ip", "severity", "confidence"]
    latest_alerts = top_n_rows(
        alerts.filter(_as_of_filter(as_of)), [desc("ts"), desc("message_id")], limit
    )
    return latest_alerts.select(
        "place",
        "message_id",
        date_format("ts", "HH:mm:ss").alias("clock_time"),
        *detail_columns,
    )


def latest_traffic(
    deliveries: DataFrame, as_of: datetime, limit: int = 100
) -> DataFrame:
    """Return the most recently received messages whose event time is null or at most ``as_of``.

    Takes the raw ``deliveries`` so that messages can be ranked on IDs and timestamps alone. Only
    the payloads of the ``limit`` selected messages are decoded, and no payload is shuffled.
    """
    candidates = deduplicate_messages(deliveries).filter(
        col("ts").isNull() | _as_of_filter(as_of)
    )
    latest_messages = top_n_rows(
        candidates, [desc("received_at"), desc("message_id")], limit
    )
    selected_deliveries = deliveries.join(
        broadcast(latest_messages.select("place", "message_id")), "message_id"
    )
    envelope_columns = [
        "message_id",
        "received_at",
        "ts",
        "source_ip",
        "dest_ip",
        "protocol",
    ]
    payload_fields = ["dest_port", "packet_size"]
    decoded = decode_payload(parse_envelope(selected_deliveries), payload_fields)
    return decoded.select("place", *envelope_columns, *payload_fields).distinct()


def compute_playback_totals(
    messages: DataFrame, alerts: DataFrame, step_seconds: int = 10
) -> DataFrame:
    """Compute running totals of messages, alerts and distinct sources at fixed event-time steps.

    Each message, alert and first occurrence of a source is assigned to the first step at or after
    its timestamp. Steps are generated and summed in daily partitions, with one row per day holding
    the totals of all prior days, so even an outlier timestamp decades away cannot overload a task.
    """
    traffic = messages.filter(col("ts").isNotNull())
    alerts = alerts.filter(col("ts").isNotNull())
    first_seen = (
        traffic.filter(is_valid_source())
        .groupBy("source_ip")
        .agg(F.min("ts").alias("ts"))
    )
    events = {"records": traffic, "alerts": alerts, "unique_sources": first_seen}

    step_micros = step_seconds * MICROS_PER_SECOND
    time_range = traffic.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    elapsed_sql = "(unix_micros({}) - unix_micros(first))".format
    step_index = expr(
        f"greatest(0, ({elapsed_sql('ts')} + {step_micros - 1}) div {step_micros})"
    )
    step_counts = (
        reduce(
            DataFrame.unionByName,
            [df.select("ts", lit(name).alias("kind")) for name, df in events.items()],
        )
        .withColumn("first", time_range.select("first").scalar())
        .select("kind", step_index.alias("step"))
        .groupBy("step")
        .agg(*[count_if(col("kind") == name).alias(name) for name in events])
    )
    steps_per_day = max(DAY // step_seconds, 1)
    day_index_sql = f"{{}} div {steps_per_day}".format
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    grouped_by_day = step_counts.groupBy(expr(day_index_sql("step")).alias("day"))
    daily_offsets = (
        time_range.withColumn("last", expr(f"{elapsed_sql('last')} div {step_micros}"))
        .withColumn("day", explode(expr(f"sequence(0, {day_index_sql('last')})")))
        .join(
            grouped_by_day.agg(*[F.sum(name).alias(name) for name in events]),
            "day",
            "left",
        )
        .withColumn(
            "carried",
            struct(
                *[F.sum(name).over(prior_days_window).alias(name) for name in events]
            ),
        )
        .drop(*events)
        .repartition(get_shuffle_partitions(messages.sparkSession), "day")
    )
    day_start_step = col("day") * steps_per_day
    steps = explode(
        sequence(day_start_step, least(day_start_step + steps_per_day - 1, "last"))
    )
    cumulative_window = Window.partitionBy("day").orderBy("step")
    return (
        daily_offsets.withColumn("step", steps)
        .join(step_counts, "step", "left")
        .select(
            add_seconds("first", col("step") * step_seconds).alias("as_of"),
            *[
                (
                    zeroifnull(f"carried.{name}")
                    + zeroifnull(F.sum(name).over(cumulative_window))
                ).alias(name)
                for name in events
            ],
        )
    )


def alert_latency(alerts: DataFrame) -> DataFrame:
    """Compute alert counts and event-to-alert latency in seconds, per detection hour and type."""
    keys = ["hour_start", "alert_type"]
    latencies = alerts.filter(col("ts").isNotNull()).select(
        hour_start("detected_at"),
        "alert_type",
        seconds_between("ts", "detected_at").alias("value"),
    )
    counts = value_counts(latencies, keys)
    latency_stats = counts.groupBy(*keys).agg(
        total("occurrences").alias("alerts"),
        (F.sum(col("value") * col("occurrences")) / F.sum("occurrences")).alias(
            "mean_seconds"
        ),
        F.max("value").alias("max_seconds"),
    )
    percentiles = exact_percentiles(
        counts, keys, {"p50_seconds": 0.5, "p95_seconds": 0.95}
    )
    return latency_stats.join(percentiles, keys).select(
        *keys, "alerts", "mean_seconds", "p50_seconds", "p95_seconds", "max_seconds"
    )
