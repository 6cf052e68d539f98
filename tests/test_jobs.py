"""End-to-end tests for the batch jobs, from input files to tables. Malformed lines are synthetic."""

import json
from collections import Counter

import pytest

from floodgauge import cli
from floodgauge.jobs import cleaning, detection, loading, producer, replay, reporting
from floodgauge.operators.cleaning import clean_records
from floodgauge.plans import ingest
from floodgauge.plans.folder import DataFolder
from floodgauge.schemas import WIRE_RECORD
from floodgauge.sources import csv_files
from floodgauge.sources.inputs import read_log
from floodgauge.sources.table import read_table
from floodgauge.sources.traffic_store import as_log, open_traffic_store
from floodgauge.thresholds import CODED_THRESHOLDS, DOCUMENTED_THRESHOLDS
from tests.builders import (
    START,
    alert,
    at,
    csv_line,
    make_message,
    record,
    make_attack_window,
    write_csv,
    write_data_folder,
    write_table,
)
from tests.compare import assert_same_rows, records, rows


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    duplicate = record(event_time="2025-08-12 21:00:00.0", country=" ")
    log = [
        record(),
        duplicate,
        record(1),
        record(event_time="nan", source_ip="0.0.0.0"),
    ]
    path = write_table(tmp_path / "log.parquet", "traffic_log", log)

    report = cleaning.clean_log(spark, path, str(tmp_path))

    assert report == cleaning.CleaningReport(
        rows_read=4, kept=2, rejected=1, duplicates=1
    )
    reasons = {"reasons": ["missing_timestamp", "malformed_source_ip"]}
    assert records(read_table(spark, tmp_path / "quarantine")) == [log[3] | reasons]
    clean_df = read_table(spark, tmp_path / "clean")
    assert_same_rows(clean_records(as_log(clean_df)), clean_df)


def test_load_csv_is_idempotent(spark, tmp_path):
    invalid_lines = ["cut,off", csv_line(record(packet_size=1))]
    valid_lines = [csv_line(record(0)), csv_line(record(3600))]
    csv_dir = write_csv(tmp_path / "csv" / "a.csv", valid_lines + invalid_lines)
    store_dir = str(tmp_path / "store")
    assert loading.load_csv(spark, csv_dir, store_dir) == loading.LoadReport(
        4, rejected=2
    )

    write_csv(
        tmp_path / "csv" / "b.csv", [csv_line(record(0)), csv_line(record(10800))]
    )
    for _ in range(2):
        loading.load_csv(spark, csv_dir, store_dir)
        stored_rows = rows(
            open_traffic_store(spark, store_dir).read(), "ts", "event_hour"
        )
        assert stored_rows == [(at(0), 21), (at(3600), 22), (at(10800), 0)]
    rejected_df = read_table(spark, f"{store_dir}/rejected_lines")
    assert rows(rejected_df, "reasons", "line_text") == [
        (["malformed_line"], invalid_lines[0]),
        (["packet_size_outlier"], invalid_lines[1]),
    ]


def test_read_log_accepts_parquet_csv_and_stored_records(spark, tmp_path):
    log = [record(0.5, user_agent='a "b", c'), record(3600, is_attack=True)]
    parquet_path = write_table(tmp_path / "log.parquet", "traffic_log", log)
    csv_dir = write_csv(tmp_path / "csv" / "a.csv", list(map(csv_line, log)))
    loading.load_csv(spark, csv_dir, str(tmp_path / "store"))
    cleaning.clean_log(spark, parquet_path, str(tmp_path))
    for path in (
        parquet_path,
        csv_dir,
        f"{csv_dir}/a.csv",
        f"{tmp_path}/store",
        f"{tmp_path}/clean",
    ):
        assert rows(
            clean_records(read_log(spark, path)), "ts", "user_agent", "is_attack"
        ) == [
            (at(0.5), 'a "b", c', False),
            (at(3600), None, True),
        ]


def test_published_payloads_decode_to_csv_records(spark, awkward_dir):
    published_df = ingest.csv_to_message_stream(spark, awkward_dir)
    expected_df = csv_files.to_traffic_log(DataFolder(spark, awkward_dir).csv_lines())
    documents = [json.loads(payload) for (payload,) in rows(published_df, "payload")]
    assert {tuple(document) for document in documents} == {tuple(WIRE_RECORD)}
    assert Counter(tuple(document.values()) for document in documents) == Counter(
        rows(expected_df)
    )


def test_producer_fills_missing_values_and_appends_to_stream(spark, tmp_path):
    incomplete = record(event_time=" ", source_ip=None, is_attack="maybe")
    lines = [csv_line(record(5)), csv_line(incomplete), "cut,off", csv_line(record(1))]
    csv_dir = write_csv(tmp_path / "csv" / "a.csv", lines)
    stream_dir = str(tmp_path / "stream")

    first = producer.publish_csv(spark, csv_dir, stream_dir, send_time=at(100))
    second = producer.publish_csv(spark, csv_dir, stream_dir, limit=1, send_time=at(50))

    assert (first.records_sent, first.malformed_lines, second.records_sent) == (3, 1, 1)
    stream_df = read_table(spark, stream_dir)
    assert rows(
        stream_df, "message_id", "event_time", "time_filled", "source_ip", "is_attack"
    ) == [
        (1, at(5).isoformat(), False, "10.0.0.1", "False"),
        (2, at(100).isoformat(), True, "nan", "maybe"),
        (3, at(1).isoformat(), False, "10.0.0.1", "False"),
        (4, at(1).isoformat(), False, "10.0.0.1", "False"),
    ]
    arrival_times = [
        received_at for _, received_at in rows(stream_df, "message_id", "received_at")
    ]
    assert arrival_times == sorted(arrival_times)


def test_replays_preserve_event_intervals_and_append_sequentially(spark, tmp_path):
    log = [record(event_time=None), record(9), record(2)]
    csv_dir = write_csv(tmp_path / "csv" / "a.csv", list(map(csv_line, log)))
    for _ in range(2):
        producer.publish_csv(spark, csv_dir, str(tmp_path / "stream"), replay=True)
    messages = rows(
        read_table(spark, tmp_path / "stream"),
        "message_id",
        "received_at",
        "event_time",
    )
    assert [row[1] for row in messages] == [at(n) for n in (2, 9, 9, 9, 16, 16)]
    assert [row[2] for row in messages] == [at(n).isoformat() for n in (2, 9, 9)] * 2


def test_slice_has_inclusive_bounds_and_replays_end_to_end(spark, tmp_path):
    offsets = (-0.000001, 0, 1, 2, 3, 4, 5, 900, 900.000001)
    log = [record(seconds, uri_path="/two\r\nlines") for seconds in offsets]
    data = DataFolder(
        spark,
        write_data_folder(
            tmp_path,
            traffic_log=[*log, record(event_time="soon")],
            attack_schedule=[make_attack_window(1, 4, 60)],
        ),
    )
    csv_dir = str(tmp_path / "slice")

    summary_df = replay.export_slice(spark, data.log_path, csv_dir, START)
    alerts_df = replay.replay_slice(
        spark, csv_dir, data.schedule_path, str(tmp_path / "run"), START
    )

    assert rows(summary_df, "records", "first_ts", "last_ts") == [(7, at(0), at(900))]
    alert_counts = dict(rows(alerts_df, "alert_type", "alerts"))
    assert alert_counts == {"HIGH_REQUEST_RATE": 1, "KNOWN_SYN_FLOOD": 2}
    with pytest.raises(FileExistsError):
        replay.export_slice(spark, data.log_path, csv_dir, START)


def test_detection_rerun_overwrites_alerts(spark, tmp_path):
    data = DataFolder(spark, write_data_folder(tmp_path, traffic_log=[record()] * 60))

    def run_detection(thresholds):
        detection.detect_in_log(
            spark, data.log_path, data.schedule_path, str(tmp_path), thresholds
        )
        return rows(read_table(spark, tmp_path / "alerts"), "alert_type")

    assert run_detection(CODED_THRESHOLDS) == [
        ("HIGH_REQUEST_RATE",),
        ("NEW_IP_ATTACK",),
    ]
    assert run_detection(DOCUMENTED_THRESHOLDS) == [("NEW_IP_ATTACK",)]


def test_dashboard_panels_default_to_latest_timestamp(spark, tmp_path):
    messages = [make_message(1, record(0)), make_message(2, record(130))]
    alerts = [alert(1, 130), alert(2, 131)]
    data_dir = write_data_folder(
        tmp_path, traffic_messages=messages, alert_messages=alerts
    )
    data = DataFolder(spark, data_dir)

    snapshot_df = reporting.refresh_dashboard(
        spark, data.messages_path, data.alerts_path, data_dir
    )

    assert rows(snapshot_df, "as_of", "total_alerts", "alerts_as_of") == [
        (at(130), 2, 1)
    ]
    panels = {
        "alert_timeline": ("message_id", [(1,)]),
        "recent_alerts": ("message_id", [(1,)]),
        "source_alert_matrix": ("alerts", [(1,)]),
        "volume_per_minute": ("records", [(0,), (1,), (1,)]),
    }
    for name, (column, expected) in panels.items():
        assert rows(read_table(spark, tmp_path / name), column) == expected


def test_cli_pipeline_from_csv_to_dashboard(spark, tmp_path, capsys):
    csv_dir = write_csv(
        tmp_path / "csv" / "a.csv", [csv_line(record(n)) for n in range(7)]
    )
    stream_dir = str(tmp_path / "stream")
    detector_dir = str(tmp_path / "detector")

    def run_cli(*args: str) -> str:
        assert cli.main(args) == 0
        return capsys.readouterr().out

    assert (
        json.loads(run_cli("publish", csv_dir, stream_dir, "--replay"))["records_sent"]
        == 7
    )
    report = json.loads(
        run_cli("live-detect", stream_dir, detector_dir, "--thresholds", "coded")
    )
    assert report["alerts"] == 2
    run_cli(
        "dashboard",
        stream_dir,
        f"{detector_dir}/alerts",
        str(tmp_path),
        "--as-of",
        at(5).isoformat(),
    )
    output = run_cli("show", str(tmp_path / "recent_alerts"))
    assert "21:00:05" in output and "21:00:06" not in output


def test_cli_pipeline_from_all_layers_to_live_dashboard(spark, tmp_path):
    messages = [make_message(n, record(n), received=n) for n in range(3)]
    stream_path = write_table(tmp_path / "in.parquet", "traffic_messages", messages)
    detector_dir = str(tmp_path / "detector")
    dashboard_dir = str(tmp_path / "dashboard")
    assert (
        cli.main(
            [
                "live-all-layers",
                stream_path,
                detector_dir,
                "--daily-windows",
                "1260-1261:scan",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["live-dashboard", stream_path, f"{detector_dir}/alerts", dashboard_dir]
        )
        == 0
    )
    cells = rows(read_table(spark, f"{dashboard_dir}/heat_map"), "alert_type", "alerts")
    assert cells == [("KNOWN_SCAN", 3), ("NEW_IP_ATTACK", 1)]


def test_missing_input_fails_with_clear_error(spark, tmp_path, capsys):
    assert (
        cli.main(["publish", str(tmp_path / "absent.csv"), str(tmp_path / "stream")])
        == 1
    )
    assert "input does not exist" in capsys.readouterr().err
    assert not (tmp_path / "stream").exists()
