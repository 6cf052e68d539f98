"""Serialization and parsing of the JSON alerts that detectors publish and dashboards read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    try_variant_get,
)

from floodgauge.functions.json_text import (
    unwrap_json_document,
    member_to_text_sql,
    build_object_schema,
    parse_json_document,
)
from floodgauge.functions.reshape import evaluate_once
from floodgauge.functions.times import parse_timestamp, format_timestamp
from floodgauge.functions.values import cast_from_text
from floodgauge.session import ensure_min_partitions

DEFAULT_CONFIDENCE = 0.5

# Optional fields of an alert's metrics object, besides "metric". Each rule populates a subset.
EVIDENCE_FIELDS = {
    "threshold": "double",
    "baseline_avg": "double",
    "baseline_std": "double",
    "attack_type": "string",
    "window": "string",
    "flags": "string",
    "http_method": "string",
    "packet_size": "bigint",
}

_STRING_FIELDS = ("alert_type", "severity", "source_ip", "dest_ip", "protocol")
_ALERT_JSON_TYPE = build_object_schema(
    dict.fromkeys(["timestamp", *_STRING_FIELDS, "confidence", "metrics"], "string")
    | {"record_data": "variant"}
)


def decode_alerts(
    alert_messages: DataFrame,
    evidence_fields: Sequence[str] = ("threshold",),
    record_fields: Sequence[str] = ("dest_port", "packet_size"),
) -> DataFrame:
    """Parse ``alert_json`` into typed columns on a batch or streaming DataFrame, keeping all rows.

    ``detected_at`` is when the alert was raised and ``ts`` is the event time of the triggering
    record. ``evidence_fields`` and ``record_fields`` select which evidence fields and integer
    record fields to extract.
    """
    metric_types = {"metric": "double"} | {
        name: EVIDENCE_FIELDS[name] for name in evidence_fields
    }
    confidence = coalesce(
        _cast_field("_alert.confidence", "double"), lit(DEFAULT_CONFIDENCE)
    )
    record_types = {"timestamp": "string"} | dict.fromkeys(record_fields, "variant")
    record_cols = {
        f"_{name}": try_variant_get("_alert.record_data", f"$.{name}", dtype)
        for name, dtype in record_types.items()
    }
    timestamps = evaluate_once(
        detected_at=parse_timestamp("_alert.timestamp"),
        ts=parse_timestamp("_timestamp"),
    )
    return (
        alert_messages.select(
            "*",
            evaluate_once(_parsed=parse_json_document("alert_json", _ALERT_JSON_TYPE)),
        )
        .withColumn("_alert", unwrap_json_document("_parsed"))
        .withColumns(record_cols)
        .select("*", timestamps)
        .withColumn(
            "_metrics", from_json("_alert.metrics", build_object_schema(metric_types))
        )
        .withColumns(
            {
                **{
                    name: _cast_field(f"_alert.{name}", "string")
                    for name in _STRING_FIELDS
                },
                "confidence": confidence,
                **{
                    name: _cast_field(f"_metrics.{name}", dtype)
                    for name, dtype in metric_types.items()
                },
                **{name: _cast_field(f"_{name}", "bigint") for name in record_fields},
            }
        )
        .drop("_parsed", "_alert", "_metrics", *record_cols)
    )


def _cast_field(field: str, dtype: str) -> Column:
    return cast_from_text(member_to_text_sql(field, dtype), dtype)


def is_valid_alert() -> Column:
    """Return whether a decoded alert has the required ``alert_type`` and ``detected_at``."""
    return col("alert_type").isNotNull() & col("detected_at").isNotNull()


def parse_valid_alerts(alert_messages: DataFrame) -> DataFrame:
    """Parse alerts, drop invalid ones and deduplicate by ``message_id``.

    Parsing runs first so that only the required columns are shuffled, not the raw JSON.
    """
    valid_df = decode_alerts(ensure_min_partitions(alert_messages)).filter(
        is_valid_alert()
    )
    return valid_df.drop("alert_json").dropDuplicates(["message_id"])


def build_evidence(*columns: str, **values: object) -> Column:
    """Build an :data:`EVIDENCE_FIELDS` struct from columns and values; other fields are null."""
    field_values = {name: col(name) for name in columns} | values
    return struct(
        *(
            lit(field_values.get(name)).cast(dtype).alias(name)
            for name, dtype in EVIDENCE_FIELDS.items()
        )
    )


def to_alert_json(detected_at: Column) -> Column:
    """Serialize an alert raised on a decoded traffic message to JSON, with its ``evidence``."""
    record = struct(
        col("event_time").alias("timestamp"),
        "source_port",
        "dest_port",
        "packet_size",
        col("message_id").alias("traffic_message_id"),
    )
    return to_json(
        struct(
            format_timestamp(detected_at).alias("timestamp"),
            *_STRING_FIELDS,
            struct("metric", *(f"evidence.{name}" for name in EVIDENCE_FIELDS)).alias(
                "metrics"
            ),
            "confidence",
            record.alias("record_data"),
        )
    )
