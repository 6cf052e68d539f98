"""Check reports, correlations and features on small inputs against hand-computed values."""

import math

import pytest

from floodgauge.plans import dashboard, detection, history, learning, quality
from tests.builders import alert, at, make_message, record, make_attack_window
from tests.compare import rows

GET = {"dest_port": 80, "http_method": "GET"}
ATTACK_FIELDS = {"is_attack": True, "attack_type": "syn_flood"}


def test_slowloris_requires_eleven_incomplete_requests(run):
    slow = record(**GET, response_time_ms=30000)
    completed = record(**GET, response_time_ms=29999)
    no_response = record(**GET, response_time_ms=None)
    log = (
        [slow] * 10
        + [no_response, completed]
        + [no_response | {"source_ip": "10.0.0.2"}] * 10
    )
    actual = rows(run(detection.slowloris_suspects, traffic_log=log))
    assert actual == [("10.0.0.1", "192.0.2.1", at(0), 12, 11, 11 / 12)]


def test_syn_ratio_of_exactly_80_percent_does_not_alert(run):
    log = []
    for minute, (syn_count, ack_count) in enumerate([(12, 3), (10, 2), (9, 0)]):
        log += [record(60 * minute, flags="SYN")] * syn_count + [
            record(60 * minute)
        ] * ack_count
    actual = rows(
        run(detection.syn_ratio_alerts, traffic_log=[*log, record(60, flags="SYN,ACK")])
    )
    assert actual == [("10.0.0.1", at(60), 10, 2, 10 / 12)]


def test_http_flood_requires_over_twenty_requests_and_at_most_one_user_agent(run):
    agents_by_minute = [["bot"] * 20, ["bot"] * 20 + [""], ["bot"] * 20 + ["bot "]]
    log = [
        record(60 * n, **GET, user_agent=agent)
        for n, agents in enumerate(agents_by_minute)
        for agent in agents
    ]
    actual = rows(run(detection.http_flood_sources, traffic_log=log))
    assert actual == [("10.0.0.1", at(60), 21, 1, "bot")]


def test_spatial_correlation_requires_three_suspect_sources_per_country(run):
    log = [record(source_ip=f"10.0.0.{n}", country="NL", **GET) for n in (1, 1, 2, 3)]
    log += [record(source_ip="10.0.0.4", country="NL")]
    log += [
        record(300, source_ip=f"10.0.0.{n}", country="NL", **GET) for n in (1, 1, 2)
    ]
    assert rows(run(detection.spatial_correlation, traffic_log=log)) == [
        (at(0), "NL", 3, 4, 4)
    ]


def test_behavioral_correlation_requires_three_sources(run):
    alert_specs = [(0, 1), (1, 1), (2, 2), (299, 3), (300, 1), (301, 2)]
    alerts = [
        alert(n, seconds, source_ip=f"10.0.0.{host}")
        for n, (seconds, host) in enumerate(alert_specs)
    ]
    actual = rows(
        run(detection.behavioral_correlation, alert_messages=alerts + alerts[:1])
    )
    assert actual == [(at(0), "PORT_SCAN", 3, 4, 1, at(0), at(299))]


def test_infrastructure_correlation_requires_five_sources_per_target(run):
    log = [record(source_ip=f"10.0.0.{n}") for n in range(1, 6)] + [
        record(response_time_ms=None)
    ]
    log += [record(60, source_ip=f"10.0.0.{n}") for n in range(1, 5)]
    services = [{"port": 22, "service": "SSH"}]
    actual = rows(
        run(
            detection.infrastructure_correlation,
            traffic_log=log,
            port_services=services,
        )
    )
    assert actual == [(at(0), "192.0.2.1", 22, "SSH", 5, 6, 1)]


def test_repeated_alert_type_does_not_increase_combined_confidence(run):
    alerts = [
        alert(1, confidence=0.8),
        alert(2, confidence=0.6),
        alert(3, alert_type="KNOWN_X"),
    ]
    actual = rows(run(detection.combined_confidence, alert_messages=alerts))
    assert actual == [
        ("10.0.0.1", at(0), 3, ["KNOWN_X", "PORT_SCAN"], 2, pytest.approx(0.9))
    ]


def test_detection_quality_treats_minute_with_tied_labels_as_benign(run):
    log = [
        record(0, **GET, **ATTACK_FIELDS),
        record(60, **GET, **ATTACK_FIELDS),
        record(61),
    ]
    log += [
        record(120, **ATTACK_FIELDS),
        record(180, **ATTACK_FIELDS),
        record(240),
        record(300, is_attack=None),
    ]
    metrics_by_rule = {
        row[0]: row[1:]
        for row in rows(run(detection.detection_quality, traffic_log=log))
    }
    assert (
        metrics_by_rule["HTTP_FLOOD_SUSPECT"]
        == metrics_by_rule["ANY_RULE"]
        == (1, 1, 2, 1, 1 / 2, 1 / 3, 2 / 5)
    )
    assert metrics_by_rule["PORT_SCAN"] == (0, 0, 3, 2, None, 0.0, 2 / 5)


def test_detection_delay_is_measured_from_first_attack_row(run):
    log = [record(1, **GET), record(2, **ATTACK_FIELDS), record(4.5, **GET)]
    delays_df = run(
        detection.detection_delay,
        traffic_log=log,
        attack_schedule=[make_attack_window(1, 0, 60)],
    )
    delays = dict(rows(delays_df, "alert_type", "delay_seconds"))
    assert (len(delays), delays["HTTP_FLOOD_SUSPECT"], delays["PORT_SCAN"]) == (
        5,
        2.5,
        None,
    )


def test_quality_findings_and_cleaning_stages(run):
    log = [
        record(),
        record(),
        record(country=""),
        record(packet_size=20),
        record(packet_size=19),
    ]
    log += [
        record(event_time="soon"),
        record(event_time=" "),
        record(source_ip="0.0.0.0"),
    ]
    assert dict(
        rows(run(quality.data_quality_report, traffic_log=log), "finding", "records")
    ) == {
        "missing_timestamp": 1,
        "corrupt_timestamp": 1,
        "missing_source_ip": 0,
        "malformed_source_ip": 1,
        "packet_size_outlier": 1,
        "response_time_outlier": 0,
        "rejected": 4,
        "duplicate": 1,
        "clean": 2,
    }
    stages = rows(
        run(quality.cleaning_impact, traffic_log=log), "stage_no", "records", "removed"
    )
    assert stages == [(0, 8, 0), (1, 6, 2), (2, 5, 1), (3, 4, 1), (4, 2, 2)]


def test_attacker_ranking_breaks_ties_lexicographically(run):
    log = [
        record(n, source_ip="10.0.0.9", bytes_sent=5, **ATTACK_FIELDS)
        for n in (0, 0, 1)
    ]
    log += [record(n, source_ip="10.0.0.10", **ATTACK_FIELDS) for n in (60, 120)] + [
        record()
    ]
    attackers_df = run(history.top_attackers, traffic_log=log)
    actual = rows(
        attackers_df, "place", "source_ip", "records", "bytes_sent", "peak_per_minute"
    )
    assert actual == [(1, "10.0.0.10", 2, 0, 1), (2, "10.0.0.9", 2, 10, 2)]
    assert rows(run(history.attack_pattern_report, traffic_log=log)) == [
        ("syn_flood", 4, 80.0, 2, 1, at(0), at(120), at(0), 2, "10.0.0.10", "192.0.2.1")
    ]


def test_playback_running_totals_carry_across_days(run):
    event_times = [0, 10, 10.5, 2 * 86400, 2 * 86400 + 5]
    messages = [
        make_message(n, record(t, source_ip=f"10.0.0.{n // 2}"))
        for n, t in enumerate(event_times)
    ]
    alerts = [alert(1, -5), alert(2, 86400)]
    playback_df = run(
        dashboard.dashboard_playback, traffic_messages=messages, alert_messages=alerts
    )
    steps = rows(playback_df)
    assert steps[:3] == [(at(0), 1, 1, 1), (at(10), 2, 1, 1), (at(20), 3, 1, 2)]
    assert steps[8639:8641] == [(at(86390), 3, 1, 2), (at(86400), 3, 2, 2)]
    assert steps[17280:] == [(at(2 * 86400), 4, 2, 2)]


def test_rolling_features_exclude_window_start(run):
    log = [
        record(seconds, packet_size=size)
        for seconds, size in [(0, 100), (1, 200), (300, 400)]
    ]
    assert [
        row[1:] for row in rows(run(learning.feature_request_rates, traffic_log=log))
    ] == [
        (at(0), 1, 1, 1, None, True),
        (at(1), 1, 2, 2, 1.0, False),
        (at(300), 1, 1, 3, 299.0, False),
    ]
    size_stats = rows(run(learning.feature_rolling_packet_size, traffic_log=log))
    assert [row[2:] for row in size_stats] == [
        (1, 100.0, None),
        (2, 150.0, pytest.approx(50 * 2**0.5)),
        (2, 300.0, pytest.approx(100 * 2**0.5)),
    ]


def test_port_entropy_and_rarity_features(run):
    log = [record(n, dest_port=port) for n, port in enumerate([443, 443, 80, 22, None])]
    entropy_rows = rows(run(learning.feature_port_entropy, traffic_log=log))
    assert entropy_rows == [("10.0.0.1", at(0), 4, 3, 1.5, 443)]
    expected_rarities = pytest.approx(1.5 * math.log(2)), pytest.approx(math.log(4))
    assert rows(run(learning.feature_port_rarity, traffic_log=log))[0][2:] == (
        4,
        *expected_rarities,
    )


def test_protocol_flag_ratios_and_packet_size_buckets(run):
    packets = [(99, "SYN"), (100, "SYN,ACK"), (1500, None), (2000, "ACK")]
    log = [record(packet_size=size, flags=flags) for size, flags in packets]
    (ratios,) = rows(run(learning.feature_protocol_flag_ratios, traffic_log=log))
    assert ratios[2:] == (
        4,
        1.0,
        0.0,
        0.25,
        0.25,
        0.0,
        0.0,
        0.25,
        ["ACK", "SYN", "SYN,ACK"],
    )
    (size_distribution,) = rows(
        run(learning.feature_packet_size_distribution, traffic_log=log)
    )
    assert size_distribution[2:] == (4, 1, 1, 1, 1, 0, 800.0)


def test_rate_acceleration_treats_empty_minute_as_zero(run):
    log = [record(seconds) for seconds in (0, 60, 61, 62, 180, 181)]
    actual = rows(run(learning.feature_rate_acceleration, traffic_log=log))
    assert [row[2:] for row in actual] == [(1, 1, 1), (3, 2, 1), (2, 2, 5)]
