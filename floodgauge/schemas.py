"""Explicit input schemas, mapping column name to Spark SQL type. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# Traffic record fields after the timestamp column, in file order.
RECORD_FIELDS: Schema = {
    "source_ip": "string",
    "dest_ip": "string",
    "source_port": "bigint",
    "dest_port": "bigint",
    "protocol": "string",
    "packet_size": "bigint",
    "ttl": "bigint",
    "flags": "string",
    "response_time_ms": "double",
    "country": "string",
    "service": "string",
    "bytes_sent": "bigint",
    "bytes_received": "bigint",
    "packets_sent": "bigint",
    "packets_received": "bigint",
    "session_id": "string",
    "is_attack": "boolean",
    "attack_type": "string",
    "http_method": "string",
    "uri_path": "string",
    "status_code": "bigint",
    "user_agent": "string",
}

# The event time is the sensor's raw string. CSV files and message payloads name it "timestamp".
TRAFFIC_LOG: Schema = {"event_time": "string", **RECORD_FIELDS}
WIRE_RECORD: Schema = {"timestamp": "string", **RECORD_FIELDS}
CLEAN_RECORD: Schema = {"ts": "timestamp", **RECORD_FIELDS}

# A sparse, labelled sample covering several weeks of traffic.
TRAFFIC_ARCHIVE: Schema = {
    name: TRAFFIC_LOG[name]
    for name in "event_time source_ip dest_ip protocol country is_attack attack_type".split()
}

CSV_LINES: Schema = {"file_name": "string", "line_text": "string"}

TRAFFIC_MESSAGES: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
    "event_time": "string",
    "source_ip": "string",
    "dest_ip": "string",
    "protocol": "string",
    "is_attack": "string",
}

ALERT_MESSAGES: Schema = {"message_id": "bigint", "alert_json": "string"}

SOURCE_PROFILES: Schema = {
    "source_ip": "string",
    "request_count": "bigint",
    "alert_count": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "ports_accessed": "array<bigint>",
    "protocols": "array<string>",
}

ATTACK_SCHEDULE: Schema = {
    "window_id": "bigint",
    "starts_at": "timestamp",
    "ends_at": "timestamp",
    "attack_type": "string",
}

PORT_SERVICES: Schema = {"port": "bigint", "service": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
