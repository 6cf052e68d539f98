"""Builders for small test inputs. All traffic, addresses and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from floodgauge import schemas

START = datetime(2025, 8, 12, 21)
HEADER = ",".join(schemas.WIRE_RECORD)

SCHEMAS = {
    "traffic_log": schemas.TRAFFIC_LOG,
    "traffic_archive": schemas.TRAFFIC_ARCHIVE,
    "traffic_csv_lines": {**schemas.CSV_LINES, "line_no": "bigint"},
    "traffic_messages": schemas.TRAFFIC_MESSAGES,
    "alert_messages": schemas.ALERT_MESSAGES,
    "source_profiles": schemas.SOURCE_PROFILES,
    "attack_schedule": schemas.ATTACK_SCHEDULE,
    "port_services": schemas.PORT_SERVICES,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def record(seconds: float = 0, **overrides) -> dict:
    """Build a valid, benign log row with ``overrides`` applied."""
    defaults = {
        "event_time": at(seconds).isoformat(),
        "source_ip": "10.0.0.1",
        "dest_ip": "192.0.2.1",
        "source_port": 40000,
        "dest_port": 22,
        "protocol": "TCP",
        "packet_size": 500,
        "flags": "ACK",
        "response_time_ms": 20.0,
        "is_attack": False,
    }
    return dict.fromkeys(schemas.TRAFFIC_LOG) | defaults | overrides


def to_wire_record(row: dict) -> dict:
    """Rename a log row's fields to the names used in CSV files and payloads."""
    return dict(zip(schemas.WIRE_RECORD, row.values(), strict=True))


def to_text_payload(row: dict) -> str:
    """Serialize a log row as a JSON string in the format of a printed pandas Series."""
    fields = to_wire_record(row).items()
    lines = [
        f"{name:<18}  {'NaN' if value is None else value!s:>26}"
        for name, value in fields
    ]
    return json.dumps("\n".join([*lines, "Name: 7, dtype: object"]))


def make_message(message_id: int, row: dict, received: float = 0, **overrides) -> dict:
    """Build the message for a log row, arriving ``received`` seconds after ``START``."""
    envelope = {
        name: "nan" if row[name] is None else str(row[name])
        for name in ("event_time", "source_ip", "dest_ip", "protocol", "is_attack")
    }
    broker_metadata = {"message_id": message_id, "received_at": at(received)}
    return (
        broker_metadata
        | {"payload": json.dumps(to_wire_record(row))}
        | envelope
        | overrides
    )


def alert(
    message_id: int, seconds: float = 0, dest_port: int | None = 80, **overrides
) -> dict:
    """Build an alert for a record at ``seconds`` after ``START``, detected one second later."""
    defaults = {
        "timestamp": at(seconds + 1).isoformat(),
        "alert_type": "PORT_SCAN",
        "severity": "MEDIUM",
        "source_ip": "10.0.0.1",
        "dest_ip": "192.0.2.1",
        "record_data": {"timestamp": at(seconds).isoformat(), "dest_port": dest_port},
    }
    return {"message_id": message_id, "alert_json": json.dumps(defaults | overrides)}


def make_attack_window(
    window_id: int,
    start_seconds: float,
    end_seconds: float,
    attack_type: str = "syn_flood",
) -> dict:
    """Build a row of the attack schedule."""
    return dict(
        zip(
            schemas.ATTACK_SCHEDULE,
            (window_id, at(start_seconds), at(end_seconds), attack_type),
        )
    )


def csv_line(row: dict) -> str:
    """Serialize a log row as a line of a sensor's CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def write_csv(path: Path, lines: list[str]) -> str:
    """Write a CSV file with a header, and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(path.parent)


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir``; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)
