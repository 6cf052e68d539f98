"""Tests for the streaming detector's counters, alert documents and progress metrics."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from floodgauge.jobs import detection
from floodgauge.operators.correlation import assign_alert_tiers, combined_confidence
from floodgauge.plans import live, sql
from floodgauge.plans.folder import DataFolder
from floodgauge.session import settings
from floodgauge.sources.alerts import parse_valid_alerts
from floodgauge.sources.table import Table, read_table
from floodgauge.streaming import source_state
from floodgauge.streaming.detector import Detector
from floodgauge.streaming.runner import RunOptions
from tests.builders import (
    at,
    make_message,
    record,
    make_attack_window,
    write_data_folder,
    write_table,
)
from tests.compare import assert_same_rows, records, rows, run_sql
from tests.metrics import scanned_rows


def _generate_bursts_around_expiry(seed: int) -> list[dict]:
    """Generate per-source bursts about one state TTL apart, so that entries expire mid-second."""
    rng = random.Random(seed)
    message_ids = iter(rng.sample(range(10**6), 10**4))
    messages = []
    for source in range(1, 25):
        for start in [*range(0, 480, 60), *range(3480, 3720, 60)]:
            for _ in range(rng.choice([0, 1, 8, 8])):
                port = rng.choice([None, *range(5)])
                row = record(source_ip=f"10.0.0.{source}", dest_port=port)
                messages.append(
                    make_message(next(message_ids), row, start + rng.randrange(12) / 8)
                )
    return sorted(messages, key=lambda row: (row["received_at"], row["message_id"]))


@pytest.mark.parametrize("batches", [1, 5])
def test_counters_match_sequential_reference_sql(spark, tmp_path, batches):
    messages = _generate_bursts_around_expiry(seed=batches)
    reference_dir = write_data_folder(tmp_path / "whole", traffic_messages=messages)
    detector = Detector(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    batch_size = len(messages) // batches + 1
    for start in range(0, len(messages), batch_size):
        batch = messages[start : start + batch_size]
        write_table(tmp_path / "in" / f"{start}.parquet", "traffic_messages", batch)
        report = detector.run()

    expected = run_sql(sql.load_statements()["stream_detect_alerts"], reference_dir)
    assert_same_rows(detector.alerts(), expected)
    assert_same_rows(
        detector.live_state(),
        run_sql(sql.load_statements()["stream_state_expiry"], reference_dir),
    )
    assert (report.total_records, report.total_alerts) == (
        len(messages),
        expected.num_rows,
    )


@pytest.mark.parametrize(
    "limit", [{"max_files_per_batch": 1}, {"max_messages_per_batch": 500}]
)
def test_interleaved_files_raise_same_alerts_at_any_batch_size(spark, tmp_path, limit):
    messages = _generate_bursts_around_expiry(seed=7)
    reference_dir = write_data_folder(tmp_path / "whole", traffic_messages=messages)
    for i in range(3):
        write_table(
            tmp_path / "in" / f"{i}.parquet", "traffic_messages", messages[i::3]
        )
    detector = Detector(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    detector.run(RunOptions(**limit))

    assert_same_rows(
        detector.alerts(),
        run_sql(sql.load_statements()["stream_detect_alerts"], reference_dir),
    )
    assert_same_rows(
        detector.live_state(),
        run_sql(sql.load_statements()["stream_state_expiry"], reference_dir),
    )


def test_outlier_arrival_times_do_not_affect_counters(spark, tmp_path):
    far_future = make_message(
        99, record(source_ip="10.0.0.9"), received=200 * 365 * 86400
    )
    backfill = make_message(98, record(source_ip="10.0.0.8"), received=-2 * 86400)
    steady = [make_message(n, record(), received=n) for n in range(6)]
    low_rate = [
        make_message(10 + n, record(source_ip="10.0.0.2"), received=61 * n)
        for n in range(1, 8)
    ]
    detector = Detector(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for i, batch in enumerate(
        [[*steady[:3], far_future], [*steady[3:], *low_rate, backfill]]
    ):
        write_table(tmp_path / "in" / f"{i}.parquet", "traffic_messages", batch)
        detector.run()
    assert rows(detector.alerts(), "message_id", "metric") == [(5, 6)]
    assert rows(detector.progress(), "batch_no", "out_of_order_records") == [
        (0, 0),
        (1, 1),
    ]


def test_alerts_from_all_four_layers_reach_downstream_consumers(spark, tmp_path):
    baseline_ips = [f"10.0.1.{n}" for n in (*range(10), 0)]
    messages = [
        make_message(n, record(-60, source_ip=ip), -60)
        for n, ip in enumerate(baseline_ips)
    ]
    flood_record = record(dest_port=80, http_method="GET")
    messages += [make_message(20 + n, flood_record, received=n) for n in range(3)]
    input_path = write_table(tmp_path / "in.parquet", "traffic_messages", messages)
    overnight_windows = [(21 * 60, 30, "http_flood")]
    detection.publish_all_layers(
        spark, input_path, str(tmp_path), daily_windows=overnight_windows
    )

    published_df = (
        Detector(spark, input_path, str(tmp_path))
        .published_alerts()
        .filter("message_id = 22")
    )
    assert rows(
        published_df, "alert_type", "metric", "threshold", "baseline_avg", "window"
    ) == [
        ("ANOMALOUS_TRAFFIC", 3, pytest.approx(1.1 + 2 * 0.1**0.5), 1.1, None),
        ("HTTP_FLOOD_SUSPECT", None, None, None, None),
        ("KNOWN_HTTP_FLOOD", None, None, None, "1260-30"),
        ("NEW_IP_ATTACK", 3, 2.0, None, None),
    ]
    documents_df = read_table(spark, tmp_path / "alerts").select(
        "message_id", "alert_json"
    )
    alerts_df = parse_valid_alerts(documents_df)
    assert set(rows(assign_alert_tiers(alerts_df), "tier")) == {
        ("IMMEDIATE",),
        ("WARNING",),
        ("INFO",),
    }
    combined = rows(combined_confidence(alerts_df), "layers", "combined_confidence")
    assert combined == [(4, pytest.approx(1 - 0.3 * 0.5 * 0.05 * 0.15))]


def test_all_layers_share_single_scan_of_state_updates(run, monkeypatch):
    leaf_columns_by_table = {}
    original_append = Table.append

    def append_spy(table, df, label=None):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_columns = [
            list(leaves.apply(n).schema().fieldNames()) for n in range(leaves.size())
        ]
        leaf_columns_by_table[table.path.rpartition("/")[2]] = leaf_columns
        return original_append(table, df, label)

    monkeypatch.setattr(Table, "append", append_spy)
    run(live.stream_publish_all_layers, traffic_messages=[make_message(1, record())])

    assert (
        sum("known_ports" in columns for columns in leaf_columns_by_table["alerts"])
        == 1
    )
    # One scan each for messages with a source IP, messages without one, and the list of senders.
    assert (
        sum("message_id" in columns for columns in leaf_columns_by_table["alerts"]) == 3
    )


@pytest.mark.parametrize("minute", [at(0), datetime(1969, 12, 31, 23, 50)])
def test_edge_case_messages_use_baseline_of_their_arrival_minute(run, minute):
    start = (minute - at(0)).total_seconds()
    baseline_ips = [f"10.0.1.{n}" for n in (*range(10), 0)]
    messages = [
        make_message(n, record(source_ip=ip), start - 300)
        for n, ip in enumerate(baseline_ips)
    ]
    # Only the minute beginning at `start` has a baseline. These arrive in or after its last second.
    for n, delay in enumerate([59.25, 59.5, 59.75, 60]):
        messages += [make_message(20 + n, record(dest_port=None), start + delay)] * 2
        messages += [
            make_message(30 + n, record(source_ip=None), start + delay, payload=None)
        ]
    messages += [
        make_message(40, record(source_ip=None, dest_port=80, http_method="GET"), start)
    ]

    alerts_df = run(live.stream_publish_all_layers, traffic_messages=messages)
    assert rows(alerts_df, "message_id", "alert_type", "metric", "baseline_avg") == [
        (21, "ANOMALOUS_TRAFFIC", 2, 1.1),
        (22, "ANOMALOUS_TRAFFIC", 3, 1.1),
        (22, "NEW_IP_ATTACK", 3, None),
        (23, "NEW_IP_ATTACK", 4, None),
        (40, "HTTP_FLOOD_SUSPECT", None, None),
    ]


def test_known_window_alerts_include_window_bounds_and_have_distinct_ids(
    spark, tmp_path
):
    messages = [
        make_message(5 + (high_bits << 61), record(source_ip=None))
        for high_bits in range(-4, 4)
    ]
    data_dir = write_data_folder(
        tmp_path,
        traffic_messages=messages,
        attack_schedule=[make_attack_window(1, 0, 7200)],
    )
    data = DataFolder(spark, data_dir)
    Detector(spark, data.messages_path, f"{data_dir}/out", data.schedule()).run()

    documents = dict(
        rows(read_table(spark, f"{data_dir}/out/alerts"), "message_id", "alert_json")
    )
    window_bounds = "2025-08-12T21:00:00.000000/2025-08-12T23:00:00.000000"
    alert_metrics = [json.loads(document)["metrics"] for document in documents.values()]
    assert alert_metrics == [{"attack_type": "syn_flood", "window": window_bounds}] * 8


def test_stored_batch_alerts_are_published_idempotently_in_streaming_format(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path,
        traffic_log=[record()] * 51,
        attack_schedule=[make_attack_window(1, 0, 9)],
    )
    data = DataFolder(spark, data_dir)
    detection.detect_in_log(spark, data.log_path, data.schedule_path, data_dir)
    for _ in range(2):
        detection.publish_stored_alerts(
            spark, f"{data_dir}/alerts", f"{data_dir}/stream"
        )
    alerts_df = parse_valid_alerts(read_table(spark, f"{data_dir}/stream"))
    assert rows(
        alerts_df, "alert_type", "ts", "detected_at", "metric", "threshold"
    ) == [
        ("KNOWN_SYN_FLOOD", at(0), at(60), 51.0, None),
        ("NEW_IP_ATTACK", at(0), at(60), 51.0, 50.0),
    ]


def test_hot_key_with_identical_timestamps_is_sliced_and_counted_in_order(spark):
    skewed_df = spark.range(-3000, 3000).selectExpr(
        "id * 1000003 AS message_id",
        "'hot' AS source_ip",
        "id % 7 AS dest_port",
        "5L AS at",
    )
    messages_df = source_state.with_slices(skewed_df)
    counters_df = source_state.with_counters(
        messages_df, source_state.update_state(None, messages_df)
    )

    assert max(Counter(rows(messages_df, "slice_no")).values()) < 150
    seen_ports = set()
    actual = rows(counters_df, "message_id", "dest_port", "request_count", "port_count")
    for row_number, (_, port, request_count, port_count) in enumerate(actual, 1):
        seen_ports.add(port)
        assert (request_count, port_count) == (row_number, len(seen_ports))
    assert len(actual) == 6000


def test_alert_documents_round_trip(spark, tmp_path):
    flood_record = record(dest_port=80, http_method="GET")
    messages = [make_message(n, flood_record, received=n) for n in range(6)]
    input_path = write_table(tmp_path / "in.parquet", "traffic_messages", messages)
    Detector(spark, input_path, str(tmp_path)).run()

    documents_df = read_table(spark, tmp_path / "alerts").select(
        "message_id", "alert_json"
    )
    columns = [
        "alert_type",
        "ts",
        "source_ip",
        "confidence",
        "metric",
        "threshold",
        "dest_port",
    ]
    assert rows(parse_valid_alerts(documents_df), *columns) == [
        ("HIGH_REQUEST_RATE", at(0), "10.0.0.1", 0.9, 6.0, 5.0, 80),
        *[("HTTP_FLOOD_SUSPECT", at(0), "10.0.0.1", 0.5, None, None, 80)] * 6,
    ]


def test_alert_count_does_not_scan_alert_rows(spark, tmp_path):
    messages = [
        make_message(n, record(dest_port=80, http_method="GET"), n) for n in range(300)
    ]
    input_path = write_table(tmp_path / "in.parquet", "traffic_messages", messages)
    with scanned_rows(spark) as scanned_counts:
        report = Detector(spark, input_path, str(tmp_path)).run()
    assert report.alerts == 300 + 295
    assert 300 <= sum(scanned_counts) < 400


def test_alert_counts_are_correct_for_edge_case_batches_and_split_files(
    spark, tmp_path
):
    null_source_record = record(source_ip=None, dest_port=80, http_method="GET")
    flood_messages = [
        make_message(n, null_source_record, received=1) for n in range(1, 1501)
    ]
    batches = [
        [make_message(0, record(), payload=None)],
        flood_messages * 2,
        flood_messages[:5],
    ]
    detector = Detector(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    original_v1_sources = spark.conf.get("spark.sql.sources.useV1SourceList")
    with settings(
        spark, {"parquet.block.size": "4096", "spark.sql.files.maxPartitionBytes": "8k"}
    ):
        for i, batch in enumerate(batches):
            write_table(tmp_path / "in" / f"{i}.parquet", "traffic_messages", batch)
            detector.run()
    actual = rows(detector.progress(), "batch_no", "records", "alerts")
    assert actual == [(0, 1, 0), (1, 1500, 1500), (2, 0, 0)]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == original_v1_sources


def test_progress_metrics_show_backlog_draining(run):
    messages = [make_message(n, record(n), received=n + 2) for n in range(90)]
    # Deliberately truncate the first three payloads so that they fail to parse.
    messages[:3] = [row | {"payload": "{"} for row in messages[:3]]
    progress_df = run(live.stream_progress_metrics, traffic_messages=messages)

    columns = ["batch_no", "records", "backlog_records", "error_rate", "total_alerts"]
    expected = [(0, 30, 60, 0.1, 25), (1, 30, 30, 0.0, 55), (2, 30, 0, 0.0, 85)]
    assert rows(progress_df, *columns) == expected
    assert all(row["records_per_second"] > 0 for row in records(progress_df))


def test_next_run_resumes_after_time_limit(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    for time_limit in (0.7, 1.5, 2.2, None):
        detector = Detector(spark, data.messages_path, str(tmp_path), data.schedule())
        detector.run(RunOptions(time_limit_seconds=time_limit))
    expected = run_sql(sql.load_statements()["stream_detect_alerts"], awkward_dir)
    assert_same_rows(detector.alerts(), expected)


def test_follow_mode_stops_at_time_limit(spark, tmp_path):
    (tmp_path / "in").mkdir()
    options = RunOptions(follow=True, time_limit_seconds=2, trigger_seconds=0.2)
    report = Detector(spark, str(tmp_path / "in"), str(tmp_path / "out")).run(options)
    assert report.records == 0 and report.elapsed_seconds >= 2
