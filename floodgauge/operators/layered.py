"""Run all four detection layers together, producing one alert per source, minute and rule.

The log is scanned once by :func:`aggregate_activity`, whose counts are additive across any split
of the input. Everything else is derived from these counts, so the batch job and the streaming job,
which accumulates them file by file, raise the same alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline_outer,
    lit,
    lower,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from floodgauge.functions import rules
from floodgauge.functions.stats import array_sum, total
from floodgauge.functions.times import (
    MINUTE,
    minute_start,
    add_seconds,
    format_timestamp,
)
from floodgauge.functions.values import all_not_null
from floodgauge.operators import cleaning
from floodgauge.operators.baseline import exceeds_baseline, rolling_baseline
from floodgauge.operators.schedule import with_known_window
from floodgauge.sources.alerts import to_alert_json, build_evidence
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds

SOURCE_MINUTE = ["source_ip", "minute_start"]
ALERT_KEY = [*SOURCE_MINUTE, "alert_type"]


def _flag_column_name(rule: rules.Rule) -> str:
    return rule.alert_type.lower()


def prepare_detection_input(log_df: DataFrame) -> DataFrame:
    """Select the detection columns from batch or streaming rows with a valid time and source."""
    flags = [
        condition.alias(_flag_column_name(rule))
        for rule, condition in rules.signature_conditions().items()
    ]
    valid_df = cleaning.rows_with_valid_time_and_source(log_df)
    return valid_df.select("source_ip", "ts", "dest_port", "is_attack", *flags)


def aggregate_activity(
    prepared_df: DataFrame, schedule_df: DataFrame | None = None
) -> DataFrame:
    """Count ``requests`` per source, minute, port, label, known window and matched signatures."""
    if schedule_df is None:
        enriched_df = prepared_df.withColumn(
            "known_alert_type", lit(None).cast("string")
        )
    else:
        enriched_df = with_known_window(prepared_df, schedule_df)
    dimensions = [
        "dest_port",
        "is_attack",
        "known_alert_type",
        *map(_flag_column_name, rules.SIGNATURE_RULES),
    ]
    counts_df = enriched_df.groupBy("source_ip", minute_start(), *dimensions).agg(
        count("*").alias("requests")
    )
    return counts_df.filter(all_not_null(*SOURCE_MINUTE))


def detect_minute_alerts(
    counts_df: DataFrame,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
    first_minutes_df: DataFrame | None = None,
) -> DataFrame:
    """Return an array of ``alerts`` per source and minute from :func:`aggregate_activity` counts.

    ``attack_label``, the majority label, is passed through for evaluation; no rule uses it.
    If ``counts_df`` covers only recent minutes, ``first_minutes_df`` must provide each source's
    ``first_minute`` over the full history.
    """
    minutes_df = _aggregate_source_minutes(counts_df)
    baseline_df = rolling_baseline(minutes_df, thresholds)
    if first_minutes_df is None:
        first_minute = F.min("minute_start").over(Window.partitionBy("source_ip"))
        minutes_df = minutes_df.withColumn("first_minute", first_minute)
    else:
        minutes_df = minutes_df.join(first_minutes_df, "source_ip")

    requests = col("requests")
    ports = col("ports")
    is_first_minute = col("minute_start") == col("first_minute")
    traffic_alerts = array(
        rules.HIGH_REQUEST_RATE.alert(requests > thresholds.requests, requests),
        rules.PORT_SCAN.alert(ports > thresholds.ports, ports),
        rules.NEW_IP_ATTACK.alert(
            is_first_minute & (requests > thresholds.new_source_requests), requests
        ),
        rules.ANOMALOUS_TRAFFIC.alert(exceeds_baseline(), requests),
        *[
            rule.alert(col(_flag_column_name(rule)) > 0, col(_flag_column_name(rule)))
            for rule in rules.SIGNATURE_RULES
        ],
    )
    known_window_alerts = transform(
        array_distinct("announced.known_alert_type"), _known_window_alert
    )
    alerts = concat(array_compact(traffic_alerts), known_window_alerts)
    return minutes_df.join(baseline_df, "minute_start", "left").select(
        *SOURCE_MINUTE, "attack_label", alerts.alias("alerts")
    )


def _aggregate_source_minutes(counts_df: DataFrame) -> DataFrame:
    """Roll up counts per source and minute.

    Each group has only a few rows per port, regardless of request volume.
    """

    def sum_requests_if(condition: Column) -> Column:
        return total(when(condition, col("requests")))

    attack_count = sum_requests_if(col("is_attack"))
    normal_count = sum_requests_if(~col("is_attack"))
    known_window_entry = when(
        all_not_null("known_alert_type"), struct("known_alert_type", "requests")
    )
    return counts_df.groupBy(*SOURCE_MINUTE).agg(
        F.sum("requests").alias("requests"),
        size(collect_set("dest_port")).alias("ports"),
        *[
            sum_requests_if(col(_flag_column_name(rule))).alias(_flag_column_name(rule))
            for rule in rules.SIGNATURE_RULES
        ],
        collect_list(known_window_entry).alias("announced"),
        when(attack_count + normal_count > 0, attack_count > normal_count).alias(
            "attack_label"
        ),
    )


def _known_window_alert(alert_type: Column) -> Column:
    matching_entries = F.filter(
        "announced", lambda entry: entry["known_alert_type"] == alert_type
    )
    return rules.KNOWN_WINDOW.alert(
        lit(True), array_sum(matching_entries["requests"]), alert_type
    )


def explode_alerts(minute_alerts_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`detect_minute_alerts` into one row per alert."""
    return minute_alerts_df.select(*SOURCE_MINUTE, inline_outer("alerts")).filter(
        all_not_null("alert_type")
    )


def serialize_alerts(
    alerts_df: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Serialize the output of :func:`explode_alerts` to ``message_id`` and ``alert_json``.

    Each alert's detection time is the end of its minute.
    """
    alert_type = col("alert_type")
    known_prefix = rules.KNOWN_WINDOW.alert_type
    limits = thresholds.requests, thresholds.ports, thresholds.new_source_requests
    threshold_cases = [
        when(alert_type == rule.alert_type, limit)
        for rule, limit in zip(rules.THRESHOLD_RULES, limits)
    ]
    known_attack_type = lower(substr(alert_type, lit(len(known_prefix) + 1)))
    evidence = build_evidence(
        threshold=coalesce(*threshold_cases),
        attack_type=when(alert_type.startswith(known_prefix), known_attack_type),
    )
    record_level_cols = (
        "message_id dest_ip protocol source_port dest_port packet_size".split()
    )
    return (
        alerts_df.withColumns(dict.fromkeys(record_level_cols, lit(None)))
        .withColumns(
            {"evidence": evidence, "event_time": format_timestamp("minute_start")}
        )
        .select(
            xxhash64(*ALERT_KEY).alias("message_id"),
            to_alert_json(add_seconds("minute_start", MINUTE)).alias("alert_json"),
        )
    )


def detect_log_alerts(
    log_df: DataFrame,
    schedule_df: DataFrame | None = None,
    thresholds: Thresholds = DOCUMENTED_THRESHOLDS,
) -> DataFrame:
    """Run :func:`detect_minute_alerts` on a raw log.

    Without a schedule, only the first three layers apply.
    """
    return detect_minute_alerts(
        aggregate_activity(prepare_detection_input(log_df), schedule_df), thresholds
    )
