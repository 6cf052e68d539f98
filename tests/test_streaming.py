"""Streaming jobs produce the same tables regardless of batching, arrival order and failures."""

import json
import os
import random
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from floodgauge.jobs.loading import load_csv
from floodgauge.plans import ingest, live, sql
from floodgauge.plans.catalogue import QUERIES
from floodgauge.plans.folder import DataFolder
from floodgauge.schemas import TRAFFIC_MESSAGES, to_ddl
from floodgauge.sources.inputs import SchemaMismatchError
from floodgauge.sources.table import Table, read_table
from floodgauge.sources.traffic_store import open_traffic_store
from floodgauge.streaming import metrics, runner, stores
from floodgauge.streaming.runner import RunOptions
from tests.builders import (
    SCHEMAS,
    alert,
    at,
    csv_line,
    make_message,
    record,
    write_csv,
    write_data_folder,
    write_table,
)
from tests.compare import assert_same_rows, records, rows, run_sql

STREAM_INPUTS = ("traffic_log", "traffic_messages", "alert_messages")
ORDER_DEPENDENT_QUERIES = [
    "stream_detect_alerts",
    "stream_publish_all_layers",
    "stream_state_expiry",
]
ORDER_INDEPENDENT_QUERIES = [
    "alert_history_store",
    "live_history_merge",
    "source_profile_upsert",
    "stream_baseline_mix",
    "stream_baseline_scores",
    "stream_dashboard_refresh",
    "stream_dedup",
    "stream_ingest_store",
    "stream_late_records",
    "stream_layered_alerts",
    "stream_metrics_store",
    "stream_new_sources",
    "stream_sliding_request_rate",
    "stream_source_reputation",
    "stream_source_sessions",
]


class StreamingJobHarness:
    """Adds input files to a data directory incrementally and restarts one streaming job over it."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = base_dir / "data"
        self.monkeypatch = monkeypatch
        self.deliveries = 0
        for module in (ingest, live):
            monkeypatch.setattr(module, "work_folder", lambda *_: str(base_dir / "job"))

    def deliver(self, **tables):
        self.deliveries += 1
        for table_name in SCHEMAS:
            path = self.folder / f"{table_name}.parquet"
            if table_name in STREAM_INPUTS:
                write_table(
                    path / f"{self.deliveries}.parquet",
                    table_name,
                    tables.get(table_name, []),
                )
            elif not path.exists():
                write_table(path, table_name, tables.get(table_name, []))

    def run(self, query_name):
        return QUERIES[query_name](self.spark, str(self.folder))

    def written(self, table_name, batch_id):
        """Return the rows that the given micro-batch wrote to one of the job's tables."""
        return Table(self.spark, self.folder.parent / "job" / table_name).read_commit(
            f"batch{batch_id}"
        )

    def run_with_crashes(self, query_name):
        """Run the job, injecting one failure per table right after a commit and restarting it."""
        original_commit = Table._commit
        crashed_paths = set()

        def commit_then_fail(table, *args):
            label = original_commit(table, *args)
            if table.path not in crashed_paths:
                crashed_paths.add(table.path)
                raise RuntimeError("power cut")
            return label

        with self.monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_then_fail)
            while True:
                try:
                    result = self.run(query_name)
                except StreamingQueryException as exc:
                    assert "power cut" in str(exc)
                else:
                    assert crashed_paths
                    return result


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    return StreamingJobHarness(spark, tmp_path, monkeypatch)


def _get_stream_inputs(query_name):
    """Return the incremental inputs. `live_history_merge` treats the log as static history."""
    return STREAM_INPUTS[1:] if query_name == "live_history_merge" else STREAM_INPUTS


@pytest.mark.parametrize("name", ["stream_detect_alerts", "stream_metrics_store"])
def test_cache_loss_does_not_change_results(site, awkward_tables, awkward_dir, name):
    """Disable caching so every use of a batch recomputes it, as after an executor loss."""
    site.monkeypatch.setattr(type(site.spark.range(1)), "persist", lambda df: df)
    messages = sorted(
        awkward_tables["traffic_messages"], key=lambda row: row["received_at"]
    )
    early_messages = [row for row in messages if row["received_at"] < at(3600)]

    site.deliver(**awkward_tables | {"traffic_messages": early_messages})
    site.run(name)
    site.deliver(traffic_messages=messages)
    assert_same_rows(site.run(name), run_sql(sql.load_statements()[name], awkward_dir))


def test_late_message_merges_two_sessions(site):
    site.deliver(
        traffic_messages=[make_message(1, record(0)), make_message(2, record(120))]
    )
    assert len(rows(site.run("stream_source_sessions"))) == 2
    site.deliver(traffic_messages=[make_message(3, record(60), received=9000)])
    actual = rows(site.run("stream_source_sessions"), "first_ts", "last_ts", "requests")
    assert actual == [(at(0), at(120), 3)]


def test_earlier_event_retracts_new_source_alert(site):
    site.deliver(traffic_log=[record(4000)] * 51)
    assert rows(site.run("stream_layered_alerts"), "alert_type") == [("NEW_IP_ATTACK",)]
    site.deliver(traffic_log=[record(0)])
    assert rows(site.run("stream_layered_alerts")) == []


def test_deduplicates_messages_regardless_of_arrival_time(spark, tmp_path):
    seconds_per_day = 86400
    arrival_times = {
        "first": 0,
        "future": 9000 * seconds_per_day,
        "normal": 1,
        "backfill": -2 * seconds_per_day,
    }
    messages = {
        name: make_message(n, record(), seconds)
        for n, (name, seconds) in enumerate(arrival_times.items())
    }
    batches = [
        ["first"],
        ["future"],
        ["normal", "normal"],
        ["backfill", "first", "future"],
    ]
    for batch_id, names in enumerate(batches):
        path = tmp_path / "in" / f"{batch_id}.parquet"
        write_table(path, "traffic_messages", [messages[name] for name in names])
        os.utime(path, (batch_id * 30 * seconds_per_day + 1,) * 2)
    options = RunOptions(max_files_per_batch=1)
    report = metrics.keep_minute_metrics(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", options
    )
    assert (report.batches, report.rows) == (4, 4)
    assert rows(read_table(spark, tmp_path / "out" / "metrics"), "records") == [(4,)]


def test_late_row_writes_only_changed_alerts(site):
    http_fields = {"dest_port": 80, "http_method": "GET"}
    site.deliver(traffic_log=[record(600 * step, **http_fields) for step in range(20)])
    site.run("stream_layered_alerts")
    site.deliver(traffic_log=[record(601, **http_fields)])
    assert len(rows(site.run("stream_layered_alerts"))) == 20
    assert rows(site.written("alerts", 1), "minute_start", "metric") == [(at(600), 2)]
    assert rows(site.written("first_minutes", 1)) == []


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_state_expiry", "state"),
        ("stream_source_reputation", "source_minutes"),
        ("stream_dashboard_refresh", "volume"),
    ],
)
def test_one_new_message_writes_one_row(site, name, table):
    initial_messages = [
        make_message(n, record(60 * n, source_ip=f"10.0.0.{n % 3}"), n)
        for n in range(9)
    ]
    site.deliver(traffic_messages=initial_messages)
    site.run(name)
    site.deliver(traffic_messages=[*initial_messages, make_message(9, record(61), 9)])
    site.run(name)
    assert len(rows(site.written(table, 1))) == 1


def test_rejects_stream_with_mismatched_schema(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    load_csv(
        spark, write_csv(tmp_path / "csv" / "a.csv", [csv_line(record())]), store_dir
    )
    rate_df = spark.readStream.format("rate").load()
    for source in (store_dir, DataFolder(spark, awkward_dir).alerts_path, rate_df):
        with pytest.raises(
            SchemaMismatchError, match="event_time should be string but is missing"
        ):
            runner.read_log_stream(spark, source, RunOptions())


def test_stream_reads_only_completed_commits(spark, tmp_path):
    def run_and_count_rows() -> int:
        return metrics.keep_minute_metrics(
            spark, source_table.path, f"{tmp_path}/out"
        ).rows

    source_table = Table(spark, tmp_path / "in")
    data = DataFolder(
        spark, write_data_folder(tmp_path, traffic_messages=[make_message(1, record())])
    )
    source_table.append(data.deliveries())
    incomplete_dir = tmp_path / "in" / "commit=0000000001-part-copied"
    for message_id, directory in enumerate(
        [incomplete_dir, tmp_path / "in" / "_draft-0"], start=2
    ):
        write_table(
            directory / "part.parquet",
            "traffic_messages",
            [make_message(message_id, record())],
        )
    assert run_and_count_rows() == 1
    (incomplete_dir / "_table.json").write_text(
        next(tmp_path.glob("in/*/_table.json")).read_text()
    )
    (incomplete_dir / "_SUCCESS").touch()
    assert run_and_count_rows() == 1


def test_job_accepts_any_streaming_dataframe(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        json.dumps(make_message(message_id, record()), default=str)
        for message_id in (1, 2, 1)
    ]
    (tmp_path / "in" / "messages.json").write_text("\n".join(lines))
    stream_df = spark.readStream.schema(to_ddl(TRAFFIC_MESSAGES)).json(f"{tmp_path}/in")
    metrics.keep_minute_metrics(spark, stream_df, f"{tmp_path}/out")
    assert rows(read_table(spark, tmp_path / "out" / "metrics"), "records") == [(2,)]


def test_follow_mode_picks_up_new_files(spark, tmp_path):
    def write_message(message_id):
        write_table(
            tmp_path / "in" / f"{message_id}",
            "traffic_messages",
            [make_message(message_id, record())],
        )

    processed_batches = []

    def process_batch(batch):
        processed_batches.append(rows(batch.rows, "message_id"))
        if batch.number == 1:
            raise RuntimeError("seen enough")
        write_message(2)

    write_message(1)
    options = RunOptions(follow=True, trigger_seconds=0.1, time_limit_seconds=120)
    stream = runner.read_message_stream(spark, str(tmp_path / "in"), options)
    with pytest.raises(StreamingQueryException, match="seen enough"):
        runner.run(stream, process_batch, str(tmp_path / "out"), options)
    assert processed_batches == [[(1,)], [(2,)]]


def test_retains_late_rejected_and_unparseable_messages(spark, tmp_path):
    # The payload and the alert JSON are truncated on purpose.
    messages = [
        make_message(1, record(), 300),
        make_message(2, record(), 300.001, payload='{"ttl'),
    ]
    alerts = [alert(1), {"message_id": 2, "alert_json": '{"alert_type": "PORT'}]
    data_dir = write_data_folder(
        tmp_path, traffic_messages=messages, alert_messages=alerts
    )
    data = DataFolder(spark, data_dir)

    metrics.track_late_messages(spark, data.messages_path, f"{tmp_path}/late")
    stores.ingest_messages(spark, data.messages_path, f"{tmp_path}/store")
    stores.keep_alert_history(spark, data.alerts_path, f"{tmp_path}/alerts")

    late_df = read_table(spark, f"{tmp_path}/late/late_messages")
    assert records(late_df) == [messages[1] | {"delay_seconds": 300.001}]
    rejected_df = read_table(spark, f"{tmp_path}/store/rejected_messages")
    assert rows(rejected_df, "payload", "reason") == [('{"ttl', "bad_payload")]
    assert records(read_table(spark, f"{tmp_path}/alerts/unreadable")) == alerts[1:]


def test_batch_and_streaming_ingestion_share_one_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    load_csv(
        spark, write_csv(tmp_path / "csv" / "a.csv", [csv_line(record(0))]), store_dir
    )
    stream_path = write_table(
        tmp_path / "in.parquet", "traffic_messages", [make_message(7, record(1))]
    )
    stores.ingest_messages(spark, stream_path, store_dir)
    hour_df = open_traffic_store(spark, store_dir).read(col("event_hour") == 21)
    assert rows(hour_df, "ts", "message_id") == [(at(0), None), (at(1), 7)]
