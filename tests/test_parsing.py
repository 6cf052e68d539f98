"""Test parsing of timestamps, IPs, CSV lines, payloads and alerts. Malformed data is synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from floodgauge.functions.times import parse_timestamp
from floodgauge.functions.validity import is_valid_source
from floodgauge.plans import detection, ingest, quality
from floodgauge.sources import csv_files
from floodgauge.sources.alerts import parse_valid_alerts
from floodgauge.sources.inputs import SchemaMismatchError, read_log
from floodgauge.sources.messages import decode_payload
from tests.awkward import BAD_SOURCES, BAD_TIMES
from tests.builders import (
    START,
    alert,
    csv_line,
    make_message,
    to_text_payload,
    record,
    write_csv,
    write_table,
)
from tests.compare import records, rows


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-08-12 21:00:00.5": datetime(2025, 8, 12, 21, 0, 0, 500000),
        "2025-08-12T21:00:00.000001": datetime(2025, 8, 12, 21, 0, 0, 1),
    }
    invalid = dict.fromkeys(
        [*BAD_TIMES, "2025-08-12T21:00:00\n", "２025-08-12T21:00:00"]
    )
    input_df = spark.createDataFrame(
        [[text] for text in valid | invalid], "text string"
    )
    assert (
        dict(rows(input_df.select("text", parse_timestamp("text")))) == valid | invalid
    )


def test_only_well_formed_ipv4_sources_are_valid(spark):
    expected = dict.fromkeys([*BAD_SOURCES, "10.0.0.1\n"], False)
    expected |= dict.fromkeys(["0.0.0.1", "255.255.255.255", "10.199.249.0"], True)
    sources_df = spark.createDataFrame(
        [[text] for text in expected], "source_ip string"
    )
    assert dict(rows(sources_df.select("source_ip", is_valid_source()))) == expected


def test_json_and_text_payloads_decode_identically(run):
    row = record(
        flags="PSH,ACK", http_method="GET", response_time_ms=None, dest_port=8080
    )
    messages = [
        make_message(1, row),
        make_message(2, row, payload=to_text_payload(row)),
    ]
    json_row, text_row = rows(run(ingest.message_decode, traffic_messages=messages))
    assert (json_row[1], text_row[1]) == ("object", "printed")
    assert json_row[2:] == text_row[2:]
    assert json_row[-6:] == (40000, 8080, 500, "PSH,ACK", None, "GET")


def test_payload_decoding_edge_cases(run):
    expected = {
        '{"dest_port": "80", "flags": NaN}': ("object", 80, None),
        '{"dest_port": 12345678.0, "flags": "SYN"}': ("object", 12345678, "SYN"),
        '{"dest_port": 80.5, "sensor": {"flags": "SYN"}}': ("object", None, None),
        ' {"dest_port": 9223372036854775808}\n': ("object", None, None),
        '{"dest_port": 80}{"dest_port": 81}': ("unreadable", None, None),
        '{"dest_port": 80}}': ("unreadable", None, None),
        '{"dest_port": 80, "flags": {"a": 1.': ("unreadable", None, None),
        "{'dest_port': 80}": ("unreadable", None, None),
        '{"dest_port":80},"x":{"a":1}': ("unreadable", None, None),
        '{"dest_port":80},"closed":true}': ("unreadable", None, None),
        '"dest_port  80","x":"y"': ("unreadable", None, None),
        '{"a": {"b": NaN}, "dest_port": 80, "flags": "},"}': ("object", 80, "},"),
        '{"dest_port": "1.2E3"}': ("object", None, None),
        '{"dest_port": 1.2E3}': ("object", None, None),
        '{"dest_port": NaN, "flags": "SYN"}': ("object", None, "SYN"),
        '{"dest_port": [80]}': ("object", None, None),
        '{"dest_port": 9007199254740993.0}': ("object", 9007199254740993, None),
        json.dumps("dest_port  4.43E2"): ("printed", None, None),
        json.dumps("dest_port  9007199254740993.0"): (
            "printed",
            9007199254740993,
            None,
        ),
        json.dumps('flags  "A", "B"'): ("printed", None, '"A", "B"'),
        "null": ("unreadable", None, None),
        json.dumps("old_dest_port  1\ndest_port 2\nflags   A  B"): (
            "printed",
            None,
            "A  B",
        ),
        json.dumps("dest_port  80.0\nflags  \nttl  64"): ("printed", 80, None),
    }
    messages = [
        make_message(n, record(), payload=payload) for n, payload in enumerate(expected)
    ]
    decoded_df = run(ingest.message_decode, traffic_messages=messages)
    actual = rows(decoded_df, "message_id", "payload_form", "dest_port", "flags")
    assert [row[1:] for row in actual] == list(expected.values())


def test_booleans_parse_from_json_literals_or_capitalised_strings(spark):
    expected = {"true": True, "false": False, '"True"': True, '"true"': None, "1": None}
    payloads = [[value, f'{{"is_attack": {value}}}'] for value in expected]
    payloads.append(["printed", json.dumps("is_attack  true")])
    messages_df = spark.createDataFrame(payloads, "value string, payload string")
    actual = dict(
        rows(decode_payload(messages_df, ["is_attack"]), "value", "is_attack")
    )
    assert actual == expected | {"printed": None}


def test_alert_parsing_edge_cases(spark):
    ports = {
        '"1.2E3"': None,
        '"80"': 80,
        "12345678.0": 12345678,
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    valid_json = alert(0, dest_port=4711)["alert_json"]
    payloads = [valid_json.replace("4711", port) for port in ports]
    payloads += [
        alert(0, record_data="none")["alert_json"],
        valid_json + ',"x":{"a":1}',
    ]
    alerts_df = spark.createDataFrame(
        enumerate(payloads), "message_id bigint, alert_json string"
    )
    actual = rows(parse_valid_alerts(alerts_df), "message_id", "dest_port")
    assert actual == list(enumerate([*ports.values(), None]))


def test_alert_truncated_at_any_position_is_dropped(run):
    valid_json = alert(0, metrics={"metric": 1.5, "threshold": None})["alert_json"]
    prefixes = [
        {"message_id": end, "alert_json": valid_json[:end]}
        for end in range(len(valid_json) + 1)
    ]
    assert rows(run(detection.alert_tiers, alert_messages=prefixes), "message_id") == [
        (len(valid_json),)
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(3)
    texts = ["x" + "".join(rng.choices("\",\\ #'\tä目", k=6)) for _ in range(300)]
    log = [
        record(n, uri_path=text[::-1], user_agent=text) for n, text in enumerate(texts)
    ]
    log += [
        record(response_time_ms=value, is_attack=None) for value in (1e-7, 12345678.9)
    ]
    expected = rows(
        read_log(spark, write_table(tmp_path / "log.parquet", "traffic_log", log))
    )

    csv_dir = write_csv(tmp_path / "in" / "a.csv", [csv_line(row) for row in log])
    parsed_df = csv_files.to_traffic_log(csv_files.read_lines(spark, csv_dir))
    assert rows(parsed_df) == expected
    csv_files.write_log(parsed_df, str(tmp_path / "out"))
    assert (
        rows(
            csv_files.to_traffic_log(csv_files.read_lines(spark, str(tmp_path / "out")))
        )
        == expected
    )


def test_schema_mismatch_error_lists_each_invalid_column(spark, awkward_dir, tmp_path):
    log_df = spark.read.parquet(f"{awkward_dir}/traffic_log.parquet")
    log_df.drop("ttl").withColumn("dest_port", lit("80")).write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(
        SchemaMismatchError, match="dest_port should be bigint .* ttl .* missing"
    ):
        read_log(spark, str(tmp_path / "log"))


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark, run):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    (valid_row,) = records(run(quality.timestamp_validation, traffic_log=[record()]))
    assert valid_row["first_ts"] == START
