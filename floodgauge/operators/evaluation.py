"""Evaluation of rule accuracy and detection delay against the log's ground-truth labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from floodgauge.functions import rules
from floodgauge.functions.stats import array_sum, total
from floodgauge.functions.times import (
    MINUTE,
    minute_start,
    add_seconds,
    seconds_between,
)
from floodgauge.functions.values import all_not_null
from floodgauge.operators import cleaning, layered
from floodgauge.operators.running import trailing_distinct, trailing_sums
from floodgauge.operators.schedule import join_time_windows
from floodgauge.session import materialise
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds

EVALUATED_RULES = (
    *rules.THRESHOLD_RULES,
    rules.ANOMALOUS_TRAFFIC,
    *rules.SIGNATURE_RULES,
)
PER_RECORD_RULES = (rules.HIGH_REQUEST_RATE, rules.PORT_SCAN, *rules.SIGNATURE_RULES)

# The attack type predicted by each signature, in order of precedence.
SIGNATURE_TYPES = {
    rules.SYN_FLOOD: "syn_flood",
    rules.HTTP_FLOOD: "http_flood",
    rules.UDP_AMPLIFICATION: "amplification",
}


def majority_label() -> Column:
    """Return whether over half of a group's labelled rows are attacks; null if none is labelled."""
    labelled_count = count("is_attack")
    return when(labelled_count > 0, count_if("is_attack") * 2 > labelled_count).alias(
        "attack_label"
    )


def build_labelled_cases(log: DataFrame) -> DataFrame:
    """Compute ``requests`` and ``attack_label`` for each source and minute with a labelled row."""
    return (
        cleaning.rows_with_valid_time_and_source(log)
        .groupBy("source_ip", minute_start())
        .agg(count("*").alias("requests"), majority_label())
        .filter(col("attack_label").isNotNull())
    )


def _with_confusion_metrics(counts: DataFrame) -> DataFrame:
    """Add confusion matrix metrics from ``attacks``, ``normals``, ``true_pos`` and ``false_pos``."""
    attacks = col("attacks")
    normals = col("normals")
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    return counts.withColumns(
        {
            "false_neg": attacks - true_pos,
            "true_neg": normals - false_pos,
            "precision_rate": try_divide(true_pos, true_pos + false_pos),
            "recall_rate": try_divide(true_pos, attacks),
            "accuracy": try_divide(true_pos + normals - false_pos, attacks + normals),
        }
    )


def score_detectors(cases: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Compute confusion metrics per ``detector`` in one pass over cases with an ``attack_label``."""
    is_attack = col("attack_label")
    scores = [
        struct(
            lit(name).alias("detector"),
            count_if(is_attack).alias("attacks"),
            count_if(~is_attack).alias("normals"),
            count_if(is_flagged & is_attack).alias("true_pos"),
            count_if(is_flagged & ~is_attack).alias("false_pos"),
        )
        for name, is_flagged in predictions.items()
    ]
    return _with_confusion_metrics(
        cases.agg(array(*scores).alias("scores")).select(inline("scores"))
    )


def evaluate_rules(
    log: DataFrame, schedule: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Score the layered detection rules, individually and combined, on the labelled minutes.

    Scheduled attack windows are scored separately because they leak the ground truth.
    """
    detections = layered.detect_log_alerts(log, schedule, thresholds)
    cases = detections.select("attack_label", col("alerts.alert_type").alias("raised"))
    alert_types = [rule.alert_type for rule in EVALUATED_RULES]
    predictions = {
        **{
            alert_type: array_contains("raised", alert_type)
            for alert_type in alert_types
        },
        "ANY_RULE": arrays_overlap("raised", lit(alert_types)),
        "KNOWN_WINDOW": size(array_except("raised", lit(alert_types))) > 0,
    }
    scores = score_detectors(cases, predictions)
    return scores.withColumnRenamed("detector", "rule_name").drop("attacks", "normals")


def sweep_request_threshold(log: DataFrame, max_threshold: int = 200) -> DataFrame:
    """Compute confusion metrics for every request threshold from 1 to ``max_threshold``.

    Cases are first aggregated into a histogram of request counts, with one overflow bin above
    ``max_threshold``, so the cost of the sweep itself is independent of the log size.
    """
    is_attack = col("attack_label")
    histogram = (
        build_labelled_cases(log)
        .groupBy(least("requests", lit(max_threshold + 1)).alias("requests"))
        .agg(
            count_if(is_attack).alias("attacks"), count_if(~is_attack).alias("normals")
        )
        .agg(
            total("attacks").alias("attacks"),
            total("normals").alias("normals"),
            collect_list(struct("requests", "attacks", "normals")).alias("bins"),
        )
    )
    flagged_bins = F.filter("bins", lambda x: x["requests"] > col("threshold"))
    threshold_values = sequence(lit(1), lit(max_threshold).cast("bigint"))
    counts = histogram.withColumn("threshold", explode(threshold_values)).withColumns(
        {
            "true_pos": array_sum(flagged_bins["attacks"]),
            "false_pos": array_sum(flagged_bins["normals"]),
        }
    )
    return _with_confusion_metrics(counts).drop(
        "attacks", "normals", "bins", "accuracy"
    )


def measure_detection_delay(
    log: DataFrame, schedule: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Measure the delay from first attack row to first alert, per attack window and per-record rule.

    Both timestamps are null for a window with no attack rows of its type. Only rows within a window
    or the preceding minute affect the result, and the log is scanned once to select them.
    """
    padded_schedule = schedule.withColumn(
        "starts_at", add_seconds("starts_at", -MINUTE)
    )
    signature_matches = [
        when(condition, rule.alert_type)
        for rule, condition in rules.signature_conditions().items()
    ]
    window_traffic = join_time_windows(
        cleaning.rows_with_valid_time_and_source(log), padded_schedule, "left_semi"
    ).select(
        "source_ip",
        "ts",
        "dest_port",
        when(col("is_attack"), col("attack_type")).alias("labelled_type"),
        array(*signature_matches).alias("signatures"),
    )
    traffic = materialise(window_traffic, "announced-rows")
    attack_starts = (
        join_time_windows(traffic, schedule)
        .filter(col("labelled_type") == col("attack_type"))
        .groupBy("window_id", "ends_at")
        .agg(F.min("ts").alias("starts_at"))
    )
    attack_starts = materialise(attack_starts, "attack-starts")
    first_alerts = (
        join_time_windows(_get_rule_hits(traffic, thresholds), attack_starts)
        .groupBy("window_id", "alert_type")
        .agg(F.min("ts").alias("first_alert"))
    )
    alert_types = lit([rule.alert_type for rule in PER_RECORD_RULES])
    return (
        schedule.select("window_id", explode(alert_types).alias("alert_type"))
        .join(attack_starts, "window_id", "left")
        .join(first_alerts, ["window_id", "alert_type"], "left")
        .select(
            "window_id",
            "alert_type",
            col("starts_at").alias("attack_start"),
            "first_alert",
            seconds_between("starts_at", "first_alert").alias("delay_seconds"),
        )
    )


def _get_rule_hits(traffic: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the ``ts`` and ``alert_type`` of every match of the per-record rules."""

    def filter_above_threshold(
        df: DataFrame, threshold: int, rule: rules.Rule
    ) -> DataFrame:
        alert_type = lit(rule.alert_type).alias("alert_type")
        return df.filter(col("measure") > threshold).select("ts", alert_type)

    request_counts = trailing_sums(traffic, "source_ip", {"measure": (lit(1), MINUTE)})
    port_counts = trailing_distinct(
        traffic, "source_ip", "dest_port", MINUTE, "measure", thresholds.ports
    )
    return (
        traffic.select("ts", explode("signatures").alias("alert_type"))
        .filter(all_not_null("alert_type"))
        .unionByName(
            filter_above_threshold(
                request_counts, thresholds.requests, rules.HIGH_REQUEST_RATE
            )
        )
        .unionByName(
            filter_above_threshold(port_counts, thresholds.ports, rules.PORT_SCAN)
        )
    )


def attack_type_confusion_matrix(log: DataFrame) -> DataFrame:
    """Count labelled records by actual attack type and the type predicted by the signatures."""
    actual = when(~col("is_attack"), "normal").otherwise(
        coalesce("attack_type", lit("untyped"))
    )
    conditions = rules.signature_conditions()
    predicted = coalesce(
        *[
            when(conditions[rule], attack_type)
            for rule, attack_type in SIGNATURE_TYPES.items()
        ],
        lit("normal"),
    )
    actual_type_total = F.sum("records").over(Window.partitionBy("actual_type"))
    return (
        cleaning.labelled_records(log)
        .groupBy(actual.alias("actual_type"), predicted.alias("predicted_type"))
        .agg(count("*").alias("records"))
        .withColumn("share_of_actual", col("records") / actual_type_total)
    )
