"""Synthetic edge-case inputs covering boundary values. Malformed values are intentional.

Timestamps fall on a coarse grid with a microsecond of jitter, so that ties and gaps of exactly a
second, a minute or an hour are common.
"""

from __future__ import annotations

import math
import random

from tests.builders import (
    HEADER,
    alert,
    at,
    csv_line,
    make_message,
    to_text_payload,
    record,
    make_attack_window,
)

BLANKS = [None, "", " ", "nan", " NaN "]
BAD_TIMES = [
    *BLANKS,
    "2025",
    "2025-08-12",
    "2025-08-12T21:07",
    "2025-02-30T00:00:00",
    "2025-08-12T24:00:00",
    "2025-08-12T21:00:60",
    "2025-08-12T21:00:00Z",
    "2025-08-12T21:00:00.1234567",
    " 2025-08-12T21:00:00",
    "0000-00-00 00:00:00",
]
BAD_SOURCES = [
    *BLANKS,
    "0.0.0.0",
    "10.0.0.256",
    "10.0.0.01",
    "10.0.0",
    "10.0.0.1.2",
    "10.0.0.1:80",
    " 10.0.0.1",
    "１0.0.0.1",
    "2001:db8::1",
    "NAN",
]
_HOT_SOURCE_IP = "203.0.113.7"
_SOURCES = [f"10.0.{i % 3}.{i}" for i in range(1, 31)]
_FIELD_VALUES = {
    "dest_ip": ["192.0.2.1", "192.0.2.2", "192.0.2.10"],
    "source_port": [0, 53, 123, 1023, 1024, 49151, 49152],
    "dest_port": [80, 80, 80, 443, 8080, 8443, 53, *range(20, 33)],
    "protocol": ["TCP", "TCP", "UDP", "tcp"],
    "packet_size": [20, 99, 100, 499, 500, 1500, 1501, 2000, 2001, 65535] * 4
    + [19, 65536],
    "ttl": [1, 64, 255],
    "flags": ["SYN", "SYN", "ACK", "PSH,ACK", "FIN,ACK", "SYN,ACK"],
    "response_time_ms": [None, math.nan, 0.0, 0.125, 29999.5, 30000.0] * 6
    + [-0.5, 1e6, math.inf],
    "country": ["XA", "XB", "xa", "UNKNOWN"],
    "service": ["HTTP", "null"],
    "bytes_sent": [0, 10, 100],
    "bytes_received": [0, 100, 1000, 1001, 2**33],
    "packets_sent": [1, 5],
    "packets_received": [1, 5],
    "session_id": ["00000001", "1e100000"],
    "is_attack": [True, True, False],
    "attack_type": ["syn_flood", "udp_flood", "slowloris", "SYN_FLOOD"],
    "http_method": ["GET", "POST", "PUT", "get"],
    "uri_path": ["/", '/find?q="a,b"', "/目録\\", " /padded "],
    "status_code": [None, None, 200, 499, 500, 599, 600],
    "user_agent": ["bot", "bot ", "Bot"],
}
# Bursts at both ends of the time slice, an hour later, at the dashboard time and at midnight.
_BURST_OFFSETS = [-60, 840, 3540, 7080, 10740]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the input tables for a data folder, keyed by table name."""
    rng = random.Random(seed)
    return {
        "traffic_log": _generate_log(rng),
        "traffic_csv_lines": _generate_csv_lines(rng),
        "traffic_messages": _generate_messages(rng),
        "alert_messages": _alerts(rng),
        "source_profiles": [
            {"source_ip": _SOURCES[0]},
            {
                "source_ip": "gone",
                "ports_accessed": [9, None, 1, 9],
                "protocols": ["UDP", "nan"],
            },
            {
                "source_ip": _SOURCES[1],
                "request_count": 2**31 - 1,
                "last_seen": at(99999),
            },
        ],
        "attack_schedule": [
            make_attack_window(5, -30, 45.000001),
            make_attack_window(2, 15, 30, "udp_flood"),
            make_attack_window(3, 3500, 7200, "slowloris"),
            make_attack_window(4, 900, 900),
            make_attack_window(1, 10800, 10700),
            make_attack_window(6, 50000, 50600),
        ],
        "port_services": [
            {"port": 80, "service": "HTTP"},
            {"port": 53, "service": "DNS"},
        ],
    }


def _random_time_offset(rng: random.Random, jitter: float = 1e-6) -> float:
    grid_offset = (
        rng.choice(_BURST_OFFSETS) + 15 * rng.randrange(13) + rng.choice([0, 0, 0.5, 1])
    )
    return grid_offset + jitter * rng.choice([0, 0, 1, -1])


def _generate_row(rng: random.Random, seconds: float) -> dict:
    fields = {name: rng.choice(values) for name, values in _FIELD_VALUES.items()}
    for name in rng.sample(list(fields), 2):
        fields[name] = rng.choice(BLANKS) if isinstance(fields[name], str) else None
    source_ips = rng.choices(
        [[_HOT_SOURCE_IP], _SOURCES[:3], _SOURCES, BAD_SOURCES], [45, 20, 28, 7]
    )[0]
    timestamps = (
        BAD_TIMES
        if rng.random() < 0.05
        else [at(seconds).isoformat(sep) for sep in "T "]
    )
    return record(
        event_time=rng.choice(timestamps), source_ip=rng.choice(source_ips), **fields
    )


def _generate_log(rng: random.Random) -> list[dict]:
    log = [_generate_row(rng, _random_time_offset(rng)) for _ in range(4000)]
    log += rng.sample(log, 100)
    for field, value in [
        ("packet_size", 777),
        ("country", None),
        ("country", ""),
        ("ttl", None),
    ]:
        log += [row | {field: value} for row in log[:40]]
    # These rows differ only in which of two adjacent fields is null.
    log += [record(packets_sent=5), record(packets_received=5)]
    flood_fields = {
        "flags": "SYN",
        "dest_port": 80,
        "http_method": "GET",
        "is_attack": True,
    }
    log += [
        record(seconds, source_ip="10.9.9.9", **flood_fields)
        for seconds in [1200, 1260] * 3000
    ]
    slow_request_fields = {
        "dest_port": 8443,
        "http_method": "PUT",
        "response_time_ms": 30000.0,
    }
    log += [
        record(seconds, source_ip="10.8.8.8", **slow_request_fields)
        for seconds in range(289, 310)
    ]
    rng.shuffle(log)
    return log


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    rows = [_generate_row(rng, _random_time_offset(rng)) for _ in range(800)]
    lines = [csv_line(row) for row in rows + rows[:30]]
    malformed_values = ["12x4", "200.0", "1.5", "+7", " 7", "9" * 20, "true", "-0"]
    for row in rows[:90]:
        field = rng.choice(
            ["dest_port", "packet_size", "response_time_ms", "is_attack"]
        )
        lines.append(csv_line(row | {field: rng.choice(malformed_values)}))
    lines += [line[: rng.randrange(len(line))] for line in lines[:30]]
    lines += [
        lines[0] + lines[1],
        csv_line(record()) + '"open',
        HEADER,
        HEADER,
        "",
        " ",
    ]
    return [
        {"file_name": f"sensor{i % 3}.csv", "line_no": i // 3 + 1, "line_text": line}
        for i, line in enumerate(lines)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(-100, 5000), 900):
        received = _random_time_offset(rng, jitter=1e-3)
        row = _generate_row(
            rng, received - rng.choice([0, 0, 0, 1, -2, 60, 300, 300.000001, 3600])
        )
        message = make_message(message_id, row, received)
        payload = rng.choice([message["payload"]] * 2 + [to_text_payload(row)])
        malformed_payloads = [
            None,
            "",
            "[]",
            "7",
            payload + "x",
            payload[: rng.randrange(len(payload))],
        ]
        edge_case_payloads = [
            *malformed_payloads,
            "{}",
            '{"dest_port": "80", "sensor": {"dest_port": 9, "flags": "SYN"}}',
        ]
        if rng.random() < 0.1:
            payload = rng.choice(edge_case_payloads)
        messages.append(message | {"payload": payload})
    resent_messages = [
        msg | {"message_id": msg["message_id"] + 9000} for msg in messages[:30]
    ]
    return messages + resent_messages + rng.sample(messages, 60)


def _alerts(rng: random.Random) -> list[dict]:
    alert_types = [
        "PORT_SCAN",
        "NEW_IP_ATTACK",
        "ANOMALOUS_TRAFFIC",
        "KNOWN_X_SUSPECT",
        "Y_SUSPECT",
        "Z",
    ]
    edge_case_overrides = [
        {"alert_type": "nan"},
        {"timestamp": "2025"},
        {"timestamp": at(-7200).isoformat()},
        {"record_data": None},
        {"record_data": "gone"},
        {"record_data": {"timestamp": "later"}},
        {"severity": " "},
        {"dest_ip": ""},
        {"confidence": "high"},
        {"metrics": [1]},
    ]
    alerts = []
    for message_id in range(700):
        fields = {
            "alert_type": rng.choice(alert_types),
            "severity": rng.choice(["HIGH", "MEDIUM", "high"]),
            "source_ip": rng.choice([_HOT_SOURCE_IP] * 4 + _SOURCES * 2 + BAD_SOURCES),
            "dest_ip": rng.choice(_FIELD_VALUES["dest_ip"]),
            "confidence": rng.choice([None, -1, 0.25, "0.9", 1, 1.5]),
            "metrics": {
                "metric": 7,
                "threshold": "2.5",
                "severity": "HIGH",
                "confidence": 0.1,
            },
        } | (rng.choice(edge_case_overrides) if rng.random() < 0.15 else {})
        port = rng.choice([None, *range(12)])
        message = alert(message_id, _random_time_offset(rng), port, **fields)
        if rng.random() < 0.05:
            message["alert_json"] = message["alert_json"][: -rng.randrange(1, 120)]
        alerts.append(message)
    return alerts + rng.sample(alerts, 40)
