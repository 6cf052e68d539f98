"""Queries that ingest and export traffic across CSV files, message streams and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs import loading, producer, replay
from floodgauge.plans.folder import DataFolder
from floodgauge.plans.moments import SEND_TIME, SLICE_MINUTES, SLICE_START
from floodgauge.session import work_folder
from floodgauge.sources.messages import decode_messages
from floodgauge.sources.table import read_table
from floodgauge.sources.traffic_store import open_traffic_store
from floodgauge.streaming import stores


def csv_to_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV records as messages and return their envelopes and payloads."""
    stream_dir = work_folder(spark, "csv-to-message-stream")
    producer.publish_lines(
        DataFolder(spark, data_dir).csv_lines(), stream_dir, send_time=SEND_TIME
    )
    return read_table(spark, stream_dir).drop("message_id", "received_at")


def csv_load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the traffic store and return its contents."""
    store_dir = work_folder(spark, "csv-load-store")
    loading.load_lines(DataFolder(spark, data_dir).csv_lines(), store_dir)
    return open_traffic_store(spark, store_dir).read().drop("message_id")


def time_slice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a time slice of the log as CSV and return a summary of its contents."""
    log_path = DataFolder(spark, data_dir).log_path
    csv_dir = work_folder(spark, "time-slice")
    return replay.export_slice(spark, log_path, csv_dir, SLICE_START, SLICE_MINUTES)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the typed record used by the detector."""
    return decode_messages(DataFolder(spark, data_dir).deliveries())


def stream_ingest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return each message's stored record or rejection reason."""
    store_dir = work_folder(spark, "stream-ingest-store")
    stores.ingest_messages(spark, DataFolder(spark, data_dir).messages_path, store_dir)
    record_columns = [
        "ts",
        "source_ip",
        "dest_ip",
        "bytes_sent",
        "status_code",
        "event_date",
        "event_hour",
    ]
    return stores.read_message_outcomes(spark, store_dir).select(
        "message_id", "outcome", *record_columns
    )


def alert_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream of alert documents to a typed history table and return it."""
    output_dir = work_folder(spark, "alert-history-store")
    stores.keep_alert_history(
        spark, DataFolder(spark, data_dir).alerts_path, output_dir
    )
    history = read_table(spark, f"{output_dir}/history")
    leading_columns = ["message_id", "detected_at", "alert_date"]
    return history.select(*leading_columns, *history.drop(*leading_columns).columns)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed records, removing both redeliveries and duplicate sends."""
    output_dir = work_folder(spark, "stream-dedup")
    stores.deduplicate_records(
        spark, DataFolder(spark, data_dir).messages_path, output_dir
    )
    return read_table(spark, f"{output_dir}/records").drop("digest")
