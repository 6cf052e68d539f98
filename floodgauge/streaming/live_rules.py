"""Per-message detection rules and the evidence included in their alerts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from floodgauge.functions import rules
from floodgauge.functions.times import MINUTE, add_seconds
from floodgauge.operators.baseline import exceeds_baseline
from floodgauge.sources.alerts import to_alert_json, build_evidence
from floodgauge.thresholds import Thresholds

LIVE_RULES = (
    rules.HIGH_REQUEST_RATE,
    rules.PORT_SCAN,
    *rules.SIGNATURE_RULES,
    rules.KNOWN_WINDOW,
)
HISTORY_RULES = (rules.NEW_IP_ATTACK, rules.ANOMALOUS_TRAFFIC)
ALL_RULES = (*LIVE_RULES, *HISTORY_RULES)

_RULE_BITS = (len(ALL_RULES) - 1).bit_length()


def generate_alerts(
    messages: DataFrame,
    thresholds: Thresholds,
    enabled_rules: Collection[rules.Rule],
    detected_at: Column,
) -> DataFrame:
    """Return one alert per message and enabled rule it triggers, as JSON plus typed columns."""
    rule_expressions = _build_rule_expressions(thresholds)
    alert_structs = [
        struct(
            lit(rule_index).alias("rule"),
            alert.alias("alert"),
            evidence.alias("evidence"),
        )
        for rule_index, (alert, evidence) in enumerate(
            map(rule_expressions.get, ALL_RULES)
        )
        if ALL_RULES[rule_index] in enabled_rules
    ]
    return (
        messages.select("*", inline(array(*alert_structs)))
        .filter(col("alert").isNotNull())
        .select("*", "alert.*")
        .select(
            _alert_id().alias("message_id"),
            to_alert_json(detected_at).alias("alert_json"),
            col("message_id").alias("traffic_message_id"),
            "alert_type",
            "ts",
            "source_ip",
            "severity",
            "confidence",
            "metric",
        )
    )


def _build_rule_expressions(
    thresholds: Thresholds,
) -> dict[rules.Rule, tuple[Column, Column]]:
    """Map each rule to its alert and evidence columns. The alert is null unless the rule fires."""
    request_count = col("request_count")
    port_count = col("port_count")
    is_new_source = col("received_at") < add_seconds("first_arrival", MINUTE)
    known_type = rules.known_alert_type("attack_type")
    signature_evidence = {
        rules.SYN_FLOOD: build_evidence("flags"),
        rules.HTTP_FLOOD: build_evidence("http_method"),
        rules.UDP_AMPLIFICATION: build_evidence("packet_size"),
    }
    return {
        rules.HIGH_REQUEST_RATE: (
            rules.HIGH_REQUEST_RATE.alert(
                request_count > thresholds.requests, request_count
            ),
            build_evidence(threshold=thresholds.requests),
        ),
        rules.PORT_SCAN: (
            rules.PORT_SCAN.alert(port_count > thresholds.ports, port_count),
            build_evidence(threshold=thresholds.ports),
        ),
        rules.NEW_IP_ATTACK: (
            rules.NEW_IP_ATTACK.alert(
                is_new_source & (request_count > thresholds.new_source_requests),
                request_count,
            ),
            build_evidence(threshold=thresholds.new_source_requests),
        ),
        rules.ANOMALOUS_TRAFFIC: (
            rules.ANOMALOUS_TRAFFIC.alert(
                exceeds_baseline("request_count"), request_count
            ),
            build_evidence("threshold", "baseline_avg", "baseline_std"),
        ),
        **{
            rule: (rule.alert(condition), signature_evidence[rule])
            for rule, condition in rules.signature_conditions().items()
        },
        rules.KNOWN_WINDOW: (
            rules.KNOWN_WINDOW.alert(known_type.isNotNull(), None, known_type),
            build_evidence("attack_type", "window"),
        ),
    }


def _alert_id() -> Column:
    """Build the alert ID by shifting the message ID left and adding the rule index as the low bits.

    Any high bits lost in the shift are hashed into the remaining bits, so they still help
    distinguish IDs.
    """
    overflow_bits = shiftrightunsigned("message_id", 64 - _RULE_BITS)
    hashed_id = col("message_id").bitwiseXOR(xxhash64(overflow_bits))
    base_id = when(overflow_bits == 0, col("message_id")).otherwise(hashed_id)
    return shiftleft(base_id, _RULE_BITS).bitwiseOR(col("rule"))
