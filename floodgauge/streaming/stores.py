"""Streaming ingestion jobs that store or quarantine each message exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2, to_date, unhex, when

from floodgauge.functions.validity import is_outlier, is_valid_source
from floodgauge.functions.values import all_not_null
from floodgauge.operators.cleaning import with_ts
from floodgauge.schemas import WIRE_RECORD
from floodgauge.sources.alerts import is_valid_alert
from floodgauge.sources.inputs import StreamSource
from floodgauge.sources.messages import decode_payload, is_payload_parseable
from floodgauge.sources.table import Table, read_table
from floodgauge.sources.traffic_store import to_store_layout, open_traffic_store
from floodgauge.streaming import runner
from floodgauge.streaming.runner import CATCH_UP, MicroBatch, RunOptions, RunReport


def ingest_messages(
    spark: SparkSession,
    stream_path: StreamSource,
    store_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Append valid messages to the traffic store and invalid ones to ``rejected_messages``.

    Only the payload is validated. When the event time is missing, the envelope may fall back to
    the send time, which must not be mistaken for the event time.
    """
    store = open_traffic_store(spark, store_dir)
    quarantine_table = Table(spark, f"{store_dir}/rejected_messages")
    rejection_reason = (
        when(~is_payload_parseable(), "bad_payload")
        .when(col("ts").isNull(), "bad_time")
        .when(~is_valid_source(), "bad_source")
        .when(is_outlier(), "outlier")
    )
    messages = runner.read_message_stream(spark, stream_path, options)
    validated = (
        with_ts(decode_payload(messages, list(WIRE_RECORD)), "timestamp")
        .withColumn("reason", rejection_reason)
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .drop("event_time", "timestamp", "payload_form")
    )

    def process_batch(batch: MicroBatch) -> None:
        store.append(
            to_store_layout(batch.rows.filter(col("reason").isNull())), batch.label
        )
        rejected = batch.rows.filter(col("reason").isNotNull())
        quarantine_table.append(
            rejected.select("message_id", "received_at", "payload", "reason"),
            batch.label,
        )

    return runner.run_deduplicated(validated, process_batch, store_dir, options)


def read_message_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each ingested message's outcome: ``stored`` with its record, or the rejection reason."""
    stored = open_traffic_store(spark, store_dir).read(col("message_id").isNotNull())
    rejected = read_table(spark, f"{store_dir}/rejected_messages")
    return stored.withColumn("outcome", lit("stored")).unionByName(
        rejected.select("message_id", col("reason").alias("outcome")),
        allowMissingColumns=True,
    )


def keep_alert_history(
    spark: SparkSession,
    alerts_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Append valid alerts to ``history``, partitioned by date, and invalid ones to ``unreadable``."""
    history_table = Table(spark, f"{output_dir}/history", partition_by=["alert_date"])
    quarantine_table = Table(spark, f"{output_dir}/unreadable")
    decoded = runner.read_alert_stream(spark, alerts_path, options).withColumn(
        "alert_json", when(~is_valid_alert(), col("alert_json"))
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_alerts = batch.rows.filter(is_valid_alert()).drop("alert_json")
        history_table.append(
            valid_alerts.withColumn("alert_date", to_date("detected_at")), batch.label
        )
        quarantine_table.append(
            batch.rows.filter(~is_valid_alert()).select("message_id", "alert_json"),
            batch.label,
        )

    return runner.run(decoded, process_batch, output_dir, options)


def deduplicate_records(
    spark: SparkSession,
    stream_path: StreamSource,
    output_dir: str,
    options: RunOptions = CATCH_UP,
) -> RunReport:
    """Append each record to ``records`` once, even if the producer sent it under several IDs.

    Duplicates can arrive arbitrarily far apart, so streaming state could never expire. Instead,
    each batch is anti-joined against the output table on a content digest. Duplicates share an
    event time, so only the matching partitions need to be read.
    """
    records_table = Table(
        spark, f"{output_dir}/records", auto_compact=True, hourly_by="ts"
    )
    messages = runner.read_message_stream(spark, stream_path, options)
    records = with_ts(messages.select("event_time", "payload")).filter(
        all_not_null("ts", "payload")
    )
    digest = unhex(sha2(concat_ws("\n", "event_time", "payload"), 256))

    def process_batch(batch: MicroBatch) -> None:
        new_records = batch.rows.distinct().withColumn("digest", digest)
        if records_table.exists():
            new_records = new_records.join(
                records_table.read(during=batch.events), "digest", "left_anti"
            )
        records_table.append(
            new_records.select(*records.columns, "digest"), batch.label
        )

    return runner.run(records, process_batch, output_dir, options)
