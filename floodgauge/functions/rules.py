"""Alert rule definitions and per-record attack signatures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, struct, upper, when


@dataclass(frozen=True)
class Rule:
    """An alert type with its severity and confidence."""

    alert_type: str
    severity: str
    confidence: float

    def rating(self) -> list[Column]:
        """Return the ``severity`` and ``confidence`` columns for this rule's alerts."""
        return [
            lit(self.severity).alias("severity"),
            lit(self.confidence).alias("confidence"),
        ]

    def alert(
        self,
        condition: Column,
        metric: Column | None = None,
        alert_type: Column | None = None,
    ) -> Column:
        """Return a struct of type, severity, confidence and metric; null unless ``condition``."""
        type_col = lit(self.alert_type) if alert_type is None else alert_type
        metric_col = lit(metric).cast("bigint").alias("metric")
        return when(
            condition, struct(type_col.alias("alert_type"), *self.rating(), metric_col)
        )


# Layer 1: fixed thresholds per source.
HIGH_REQUEST_RATE = Rule("HIGH_REQUEST_RATE", "HIGH", 0.9)
PORT_SCAN = Rule("PORT_SCAN", "MEDIUM", 0.8)
NEW_IP_ATTACK = Rule("NEW_IP_ATTACK", "HIGH", 0.85)
# Layer 2: deviation from the adaptive baseline.
ANOMALOUS_TRAFFIC = Rule("ANOMALOUS_TRAFFIC", "MEDIUM", 0.7)
# Layer 3: per-record signatures.
SYN_FLOOD = Rule("SYN_FLOOD_SUSPECT", "MEDIUM", 0.6)
HTTP_FLOOD = Rule("HTTP_FLOOD_SUSPECT", "MEDIUM", 0.5)
UDP_AMPLIFICATION = Rule("UDP_AMPLIFICATION_SUSPECT", "HIGH", 0.8)
# Layer 4: scheduled attack windows. The window's attack type is appended to this prefix.
KNOWN_WINDOW = Rule("KNOWN_", "HIGH", 0.95)

THRESHOLD_RULES = (HIGH_REQUEST_RATE, PORT_SCAN, NEW_IP_ATTACK)
SIGNATURE_RULES = (SYN_FLOOD, HTTP_FLOOD, UDP_AMPLIFICATION)

# Packet sizes, ports and HTTP methods matched by the signatures.
SYN_PACKET_SIZE_LIMIT = 100
HTTP_FLOOD_PORTS = (80, 443, 8080)
HTTP_FLOOD_METHODS = ("GET", "POST")
AMPLIFIED_PACKET_SIZE = 2000


def signature_conditions() -> dict[Rule, Column]:
    """Return a non-null match condition per signature. Expects blanks normalized to null."""
    packet_size = coalesce("packet_size", lit(0))
    conditions = {
        SYN_FLOOD: (
            (col("protocol") == "TCP")
            & (col("flags") == "SYN")
            & col("response_time_ms").isNull()
            & (packet_size < SYN_PACKET_SIZE_LIMIT)
        ),
        HTTP_FLOOD: (
            col("dest_port").isin(*HTTP_FLOOD_PORTS)
            & col("http_method").isin(*HTTP_FLOOD_METHODS)
        ),
        UDP_AMPLIFICATION: (col("protocol") == "UDP")
        & (packet_size > AMPLIFIED_PACKET_SIZE),
    }
    return {
        rule: coalesce(condition, lit(False)) for rule, condition in conditions.items()
    }


def signature_alerts() -> list[Column]:
    """Return one alert struct per signature, null where the record does not match."""
    return [rule.alert(condition) for rule, condition in signature_conditions().items()]


def known_alert_type(attack_type: Column | str) -> Column:
    """Return the alert type for a scheduled window of ``attack_type``."""
    return concat(lit(KNOWN_WINDOW.alert_type), upper(attack_type))


def detection_layer() -> Column:
    """Map ``alert_type`` to its detection layer (1-4), or null for types raised elsewhere."""
    alert_type = col("alert_type")
    return (
        when(alert_type.isin(*[rule.alert_type for rule in THRESHOLD_RULES]), 1)
        .when(alert_type == ANOMALOUS_TRAFFIC.alert_type, 2)
        .when(alert_type.startswith(KNOWN_WINDOW.alert_type), 4)
        .when(alert_type.endswith("_SUSPECT"), 3)
    )


def response_tier() -> Column:
    """Return the alert's response tier. Baseline deviations are informational only."""
    return (
        when(col("alert_type") == ANOMALOUS_TRAFFIC.alert_type, "INFO")
        .when(col("severity") == "HIGH", "IMMEDIATE")
        .otherwise("WARNING")
    )
