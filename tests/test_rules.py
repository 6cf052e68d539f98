"""Each detection rule fires just above its threshold, but not at the threshold itself."""

import pytest

from floodgauge.plans import detection
from tests.builders import at, record, make_attack_window
from tests.compare import rows


def test_high_request_rate_alerts_above_100_requests_per_minute(run):
    log = [record(0)] * 100 + [record(59.999999)] * 2 + [record(60)]
    actual = rows(
        run(detection.high_request_rate, traffic_log=log),
        "ts",
        "requests_60s",
        "alerts",
    )
    assert actual == [(at(59.999999), 102, 2)]


def test_session_count_continues_across_gap_of_exactly_one_minute(run):
    log = [record(seconds) for seconds in (0, 60, 120, 180, 240, 300, 360.000001)]
    actual = rows(
        run(detection.session_request_rate, traffic_log=log), "ts", "session_requests"
    )
    assert actual == [(at(300), 6)]


def test_port_scan_alerts_above_10_distinct_ports(run):
    log = [record(port, dest_port=port) for port in range(11)]
    log += [
        record(9.5, dest_port=9),
        record(59, dest_port=None),
        record(60, dest_port=1),
    ]
    actual = rows(run(detection.port_scan, traffic_log=log), "ts", "ports_60s")
    assert actual == [(at(10), 11), (at(59), 11)]


def test_new_ip_attack_requires_unknown_source_with_initial_burst(run):
    def make_burst(source_ip: str, last_seconds: float) -> list[dict]:
        return [record(30, source_ip=source_ip)] * 50 + [
            record(last_seconds, source_ip=source_ip)
        ]

    log = (
        make_burst("10.0.0.1", 89.999999)
        + make_burst("10.0.0.2", 90)
        + make_burst("10.0.0.3", 31)
    )
    known_sources = [{"source_ip": "10.0.0.3"}]
    result_df = run(
        detection.new_ip_attack, traffic_log=log, source_profiles=known_sources
    )
    assert rows(result_df, "source_ip", "requests") == [("10.0.0.1", 51)]


@pytest.mark.parametrize(
    ("samples", "requests", "flagged"),
    [
        ([1] * 5 + [3] * 5 + [2], 5, True),
        ([1] * 5 + [3] * 5 + [2], 4, False),
        ([1] * 5 + [3] * 4, 50, False),
        ([2] * 10, 50, False),
    ],
    ids=["above", "exactly two deviations", "nine samples", "no spread"],
)
def test_baseline_anomalies(run, samples, requests, flagged):
    log = [
        record(source_ip=f"10.1.0.{n}")
        for n, count in enumerate(samples)
        for _ in range(count)
    ]
    result_df = run(
        detection.anomalous_traffic, traffic_log=log + [record(300)] * requests
    )
    assert rows(result_df, "requests") == [(requests,)] * flagged


@pytest.mark.parametrize(("volume", "flagged"), [(20, False), (21, True)])
def test_spike_requires_over_ten_times_trailing_five_minute_average(
    run, volume, flagged
):
    log = [record(0)] + [record(240)] * 9 + [record(300)] * volume + [record(6000)] * 99
    actual = rows(
        run(detection.traffic_spike, traffic_log=log), "minute_start", "baseline_avg"
    )
    assert actual == [(at(300), 2.0)] * flagged


def test_pattern_alerts_match_attack_signatures(run):
    syn_fields = {"flags": "SYN", "response_time_ms": None, "packet_size": 99}
    cases = [
        (syn_fields, "SYN_FLOOD_SUSPECT"),
        (syn_fields | {"packet_size": None, "source_ip": "nan"}, "SYN_FLOOD_SUSPECT"),
        (syn_fields | {"packet_size": 100}, None),
        (syn_fields | {"response_time_ms": 0.0}, None),
        (syn_fields | {"flags": "SYN,ACK"}, None),
        ({"dest_port": 8080, "http_method": "POST"}, "HTTP_FLOOD_SUSPECT"),
        ({"dest_port": 8443, "http_method": "GET"}, None),
        ({"dest_port": 80, "http_method": "PUT"}, None),
        ({"protocol": "UDP", "packet_size": 2001}, "UDP_AMPLIFICATION_SUSPECT"),
        ({"protocol": "UDP", "packet_size": 2000}, None),
        ({"packet_size": 4000}, None),
    ]
    log = [record(n, **fields) for n, (fields, _) in enumerate(cases)]
    expected = [
        (at(n), alert_type) for n, (_, alert_type) in enumerate(cases) if alert_type
    ]
    assert (
        rows(run(detection.pattern_alerts, traffic_log=log), "ts", "alert_type")
        == expected
    )


def test_known_attack_alerts_prefer_lowest_window_id_and_exclude_window_end(run):
    schedule = [
        make_attack_window(2, 10, 7300),
        make_attack_window(1, 3590, 3610, "udp_flood"),
    ]
    log = [record(seconds) for seconds in (9.999999, 10, 3590, 3600, 3610, 7299, 7300)]
    result_df = run(
        detection.known_attack_alerts, traffic_log=log, attack_schedule=schedule
    )
    assert rows(result_df, "ts", "alert_type") == [
        (at(10), "KNOWN_SYN_FLOOD"),
        (at(3590), "KNOWN_UDP_FLOOD"),
        (at(3600), "KNOWN_UDP_FLOOD"),
        (at(3610), "KNOWN_SYN_FLOOD"),
        (at(7299), "KNOWN_SYN_FLOOD"),
    ]


def test_amplification_alert_requires_ratio_above_ten(run):
    byte_counts = [(10, 100), (10, 101), (0, 500)]
    log = [
        record(
            60 * n,
            protocol="UDP",
            source_port=53,
            bytes_sent=sent,
            bytes_received=received,
        )
        for n, (sent, received) in enumerate(byte_counts)
    ]
    result_df = run(detection.amplification_ratio_alerts, traffic_log=log)
    assert rows(result_df, "amplification") == [(10.1,)]
