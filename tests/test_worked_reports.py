"""Check boundary cases of the quality, history and evaluation reports against hand-computed values.

All traffic records, including the malformed ones, are synthetic.
"""

import math

import pytest

from floodgauge.plans import dashboard, detection, history, quality
from tests.builders import alert, at, make_message, record
from tests.compare import rows

ATTACK_FIELDS = {"is_attack": True, "attack_type": "syn_flood"}


def test_quarantine_lists_all_reasons_and_accepts_boundary_values(run):
    log = [record(packet_size=20, response_time_ms=0.0), record(packet_size=65535)] * 2
    log += [record(packet_size=None, response_time_ms=None)]
    log += [
        record(
            packet_size=19,
            event_time=" nan ",
            source_ip="0.0.0.0",
            response_time_ms=1e6,
        )
    ]
    log += [
        record(packet_size=65536, event_time="2025-02-30T00:00:00", source_ip="")
    ] * 2
    undersized_reasons = [
        "missing_timestamp",
        "malformed_source_ip",
        "packet_size_outlier",
    ]
    oversized_reasons = [
        "corrupt_timestamp",
        "missing_source_ip",
        "packet_size_outlier",
    ]
    actual = rows(
        run(quality.traffic_quarantine, traffic_log=log), "packet_size", "reasons"
    )
    assert actual == [
        (19, [*undersized_reasons, "response_time_outlier"]),
        (65536, oversized_reasons),
        (65536, oversized_reasons),
    ]


def test_source_ip_validation_checks_raw_values_and_groups_blanks(run):
    addresses = [
        None,
        "",
        "NaN",
        "0.0.0.0",
        "1.2.3.255",
        "1.2.3.256",
        "1.2.3.04",
        "1.2.3.4\n",
    ]
    log = [record(source_ip=address) for address in addresses] + [
        record(source_ip=" ", **ATTACK_FIELDS)
    ]
    assert rows(run(quality.source_ip_validation, traffic_log=log)) == [
        (None, "missing", 4, 1),
        ("0.0.0.0", "unspecified", 1, 0),
        ("1.2.3.04", "malformed", 1, 0),
        ("1.2.3.255", "valid", 1, 0),
        ("1.2.3.256", "malformed", 1, 0),
        ("1.2.3.4\n", "malformed", 1, 0),
    ]


def test_duplicate_key_ignores_packet_size_and_distinguishes_empty_string_from_null(
    run,
):
    log = [record(), record(), record(packet_size=None), record(country="")]
    log += [record(source_port=1)] * 2
    duplicates_df = run(quality.duplicate_records, traffic_log=log)
    assert rows(duplicates_df, "source_port", "copies", "variants") == [
        (1, 2, 1),
        (40000, 3, 2),
    ]


def test_column_profile_uses_only_finite_values(run):
    response_times = [1.0, 1.0, 3.0, 7.0, math.inf, math.nan]
    log = [record(response_time_ms=time) for time in response_times] + [
        record(response_time_ms=None, ttl=9)
    ]
    stats_by_column = {
        row[0]: row[1:]
        for row in rows(run(quality.numeric_column_profile, traffic_log=log))
    }
    assert len(stats_by_column) == 10
    assert stats_by_column["response_time_ms"] == pytest.approx(
        (4, 3, 1, 7, 3, math.sqrt(8), 2)
    )
    assert stats_by_column["ttl"] == (1, 1, 9, 9, 9, None, 9)
    assert stats_by_column["status_code"] == (0, 0, None, None, None, None, None)


def test_confusion_matrix_excludes_duplicates_and_unlabelled_records(run):
    syn_fields = {"flags": "SYN", "response_time_ms": None}
    log = [
        record(**syn_fields, **ATTACK_FIELDS, packet_size=size)
        for size in (None, 99, 99, 100)
    ]
    log += [record(protocol="UDP", packet_size=size) for size in (2000, 2001)]
    log += [
        record(dest_port=8080, http_method="POST", is_attack=label)
        for label in (True, None)
    ]
    assert rows(run(detection.attack_type_confusion, traffic_log=log)) == [
        ("normal", "amplification", 1, 0.5),
        ("normal", "normal", 1, 0.5),
        ("syn_flood", "normal", 1, 1 / 3),
        ("syn_flood", "syn_flood", 2, 2 / 3),
        ("untyped", "http_flood", 1, 1.0),
    ]


def test_threshold_sweep_counts_unlabelled_rows_and_requires_attack_majority(run):
    labels_by_minute = [[True, None, None], [True, False], [None] * 5]
    log = [
        record(60 * n, is_attack=label)
        for n, labels in enumerate(labels_by_minute)
        for label in labels
    ]
    actual = rows(run(detection.rate_threshold_sweep, traffic_log=log))
    assert actual[:2] == [(1, 1, 1, 0, 0, 0.5, 1.0), (2, 1, 0, 0, 1, 1.0, 1.0)]
    assert actual[2:] == [
        (threshold, 0, 0, 1, 1, None, 0.0) for threshold in range(3, 201)
    ]


def test_coordinated_sources_are_grouped_transitively(run):
    alert_specs = [
        ("9", 0, 80),
        ("2", 59, 80),
        ("2", 60, 80),
        ("10", 119, 80),
        ("4", 0, 81),
    ]
    alert_specs += [("5", 0, None)]
    alerts = [
        alert(message_id, seconds, port, source_ip=f"10.0.0.{host}")
        for message_id, (host, seconds, port) in enumerate(alert_specs)
    ]
    assert rows(run(detection.coordinated_source_groups, alert_messages=alerts)) == [
        ("10.0.0.10", "10.0.0.10", 3),
        ("10.0.0.2", "10.0.0.10", 3),
        ("10.0.0.4", "10.0.0.4", 1),
        ("10.0.0.9", "10.0.0.10", 3),
    ]


def test_slow_port_scan_requires_eleven_distinct_ports(run):
    ports = [5, 1, 2, 80, 3, 4, 22, 23, 443, 8080, 7]
    log = [record(20 * n, dest_port=port) for n, port in enumerate(ports)]
    log += [record(dest_port=5, dest_ip=dest_ip) for dest_ip in ("192.0.2.2", "")]
    log += [
        record(source_ip="10.0.0.2", dest_port=port) for port in [*ports[:10], None]
    ]
    actual = rows(run(history.port_scan_report, traffic_log=log))
    assert actual == [("10.0.0.1", 11, 1, 8080, 13, 2, 3, 5)]


def test_attack_window_requires_over_ten_times_median_volume(run):
    log = [record(60 * minute) for minute in range(5)] + [record(300)] * 10
    log += [
        record(360, attack_type="udp_flood"),
        record(420, **ATTACK_FIELDS),
        record(540),
    ] * 11
    actual = rows(run(history.attack_window_discovery, traffic_log=[*log, record(479)]))
    assert actual == [
        (at(360), at(480), 23, 12, 11 / 23, "syn_flood"),
        (at(540), at(600), 11, 11, 0.0, None),
    ]


def test_volume_by_attack_type_matches_types_exactly(run):
    attack_types = [
        "syn_flood",
        "syn_flood",
        "amplification",
        "SYN_FLOOD",
        "slowloris",
        "nan",
        None,
    ]
    log = [record(59, attack_type=attack_type) for attack_type in attack_types] + [
        record(180, attack_type="udp_flood")
    ]
    actual = rows(
        run(
            history.volume_by_attack_type, traffic_log=[*log, record(event_time="soon")]
        )
    )
    assert actual == [(at(0), 2, 0, 0, 1, 2, 2, 7), (at(180), 0, 0, 1, 0, 0, 0, 1)]


def test_protocol_distribution_excludes_unlabelled_rows(run):
    log = [record(protocol=protocol) for protocol in ("TCP", "TCP", "tcp", " ")]
    log += [record(**ATTACK_FIELDS), record(is_attack=None)]
    assert rows(run(history.protocol_distribution, traffic_log=log)) == [
        (False, "TCP", 2, 0.5, 0.4),
        (False, "UNKNOWN", 1, 0.25, 0.2),
        (False, "tcp", 1, 0.25, 0.2),
        (True, "TCP", 1, 1.0, 0.2),
    ]


def test_geo_distribution_counts_source_once_per_country(run):
    log = [
        record(country="NL"),
        record(country="NL"),
        record(country="", **ATTACK_FIELDS),
    ]
    log += [record(country="NL", source_ip="10.0.0", **ATTACK_FIELDS)]
    actual = rows(run(history.geo_distribution, traffic_log=log))
    assert actual == [
        ("NL", 3, 0.75, 1, 1 / 3, 1, 0),
        ("UNKNOWN", 1, 0.25, 1, 1.0, 1, 1),
    ]


def test_traffic_trend_fills_gaps_and_computes_five_minute_moving_average(run):
    log = [record(0)] * 4 + [record(120)] * 2 + [record(180)] * 3 + [record(300)]
    assert [row[1:] for row in rows(run(history.traffic_trend, traffic_log=log))] == [
        (at(0), 4, None, None, 4.0),
        (at(60), 0, -4, -100.0, 2.0),
        (at(120), 2, 2, None, 2.0),
        (at(180), 3, 1, 50.0, 2.25),
        (at(240), 0, -3, -100.0, 1.8),
        (at(300), 1, 1, None, 1.2),
    ]


def test_gap_of_exactly_one_hour_does_not_end_session(run):
    log = [record(seconds) for seconds in (0, 0, 3600, 7200.5)]
    assert rows(run(history.source_visits, traffic_log=log)) == [
        ("10.0.0.1", 1, at(0), at(3600), 3, None),
        ("10.0.0.1", 2, at(7200.5), at(7200.5), 1, 3600.5),
    ]


def test_traffic_volume_fills_gaps_and_deduplicates_redeliveries(run):
    messages = [make_message(1, record(59))] * 2 + [
        make_message(2, record(59), received=9000)
    ]
    messages += [
        make_message(3, record(120, source_ip=None)),
        make_message(4, record(event_time="soon")),
    ]
    actual = rows(run(dashboard.traffic_volume_per_minute, traffic_messages=messages))
    assert actual == [(at(0), 2), (at(60), 0), (at(120), 1)]


def test_alert_latency_interpolates_percentiles_and_allows_negative_values(run):
    detected_at = at(10).isoformat()
    latencies = [-1, 2, 3, 23]
    alerts = [
        alert(n, 10 - latency, timestamp=detected_at)
        for n, latency in enumerate(latencies)
    ]
    (actual,) = rows(run(dashboard.alert_latency, alert_messages=[*alerts, alerts[3]]))
    assert actual[:3] == (at(0), "PORT_SCAN", 4)
    assert actual[3:] == pytest.approx((6.75, 2.5, 20, 23))
