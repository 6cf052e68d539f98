"""The live detector: reads traffic messages and emits one alert per message and triggered rule."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from floodgauge.functions import rules
from floodgauge.functions.times import timestamp_literal, seconds_between
from floodgauge.operators.schedule import AttackPlan, with_scheduled_attack
from floodgauge.session import cached, settings
from floodgauge.sources.alerts import decode_alerts
from floodgauge.sources.inputs import StreamSource
from floodgauge.sources.messages import (
    DETECTOR_FIELDS,
    decode_payload,
    is_payload_parseable,
    parse_envelope,
)
from floodgauge.sources.table import Table, read_table
from floodgauge.streaming import expiry, runner, source_state
from floodgauge.streaming.arrivals import ArrivalHistory
from floodgauge.streaming.backlog import BacklogChunk, split_backlog
from floodgauge.streaming.live_rules import HISTORY_RULES, LIVE_RULES, generate_alerts
from floodgauge.streaming.runner import CATCH_UP, MicroBatch, RunOptions
from floodgauge.thresholds import CODED_THRESHOLDS, Thresholds

logger = logging.getLogger(__name__)

# Only Spark's V2 Parquet reader can compute a count from file footers without a scan.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class _Counters(NamedTuple):
    """The global counters after a batch, and the latest arrival time so far in microseconds.

    Arrival times in the future indicate a faulty clock and are excluded from ``trusted_clock``.
    """

    batch_no: int = -1
    total_records: int = 0
    total_alerts: int = 0
    clock: int | None = None
    trusted_clock: int | None = None


@dataclass(frozen=True)
class DetectorReport:
    """Metrics for one run, and the global counters after it."""

    records: int
    alerts: int
    total_records: int
    total_alerts: int
    elapsed_seconds: float
    records_per_second: float
    alerts_per_second: float


class Detector:
    """Applies the ``enabled`` rules to each message in a stream.

    The detector uses arrival time as its clock and processes any backlog in arrival order. A replay
    therefore raises the same alerts as the live run, regardless of file layout and batch size. A
    message delivered after later ones have been evaluated keeps its own arrival time and is counted
    as out of order in ``progress``. The ``schedule`` is a table of announced attack windows or a
    daily plan. The detector maintains these tables under ``output_dir``:

    * ``alerts``: the alert stream (``message_id`` and ``alert_json``), plus typed columns;
    * ``state``: per-source state, upserted on new messages, with expired entries evicted hourly;
    * ``progress``: one row per batch, with the global counters.
    """

    def __init__(
        self,
        spark: SparkSession,
        stream: StreamSource,
        output_dir: str,
        schedule: DataFrame | AttackPlan | None = None,
        thresholds: Thresholds = CODED_THRESHOLDS,
        enabled: Collection[rules.Rule] = LIVE_RULES,
    ):
        self.spark = spark
        self.stream = stream
        self.output_dir = output_dir
        self.schedule = () if schedule is None else schedule
        self.thresholds = thresholds
        self.enabled = enabled
        self._alerts = Table(spark, f"{output_dir}/alerts")
        self._state = Table(spark, f"{output_dir}/state", keys=["source_ip"])
        self._progress = Table(spark, f"{output_dir}/progress", auto_compact=True)
        self._history = ArrivalHistory(spark, output_dir, thresholds)
        self._counters = _Counters()

    def run(self, options: RunOptions = CATCH_UP) -> DetectorReport:
        """Process the stream from the last checkpoint, or from the beginning on the first run."""
        before = self._counters = self._stored_counters()
        uncapped_options = replace(
            options, max_files_per_batch=None, max_bytes_per_batch=None
        )
        envelopes = parse_envelope(
            runner.read_message_stream(self.spark, self.stream, uncapped_options)
        )
        messages = decode_payload(envelopes, DETECTOR_FIELDS).drop(
            "payload", "is_attack"
        )

        def process_batch(batch: MicroBatch) -> None:
            timer_start = batch.began
            for chunk in split_backlog(batch, options.max_messages_per_batch):
                if not self._state.has(chunk.label):
                    self._process(chunk, timer_start)
                timer_start = time.monotonic()

        elapsed = runner.run_deduplicated(
            messages, process_batch, self.output_dir, options
        ).elapsed_seconds
        after = self._counters
        record_count = after.total_records - before.total_records
        alert_count = after.total_alerts - before.total_alerts
        report = DetectorReport(
            record_count,
            alert_count,
            after.total_records,
            after.total_alerts,
            elapsed,
            record_count / elapsed,
            alert_count / elapsed,
        )
        logger.info("%s", report)
        return report

    def alerts(self) -> DataFrame:
        """Return all alerts as typed columns, with the ``message_id`` of the triggering message."""
        typed_alerts = read_table(self.spark, self._alerts.path).drop(
            "message_id", "alert_json"
        )
        return typed_alerts.withColumnRenamed("traffic_message_id", "message_id")

    def published_alerts(self) -> DataFrame:
        """Return all alerts and their evidence, parsed from the JSON that consumers receive."""
        evidence_fields = ["threshold", "baseline_avg", "baseline_std", "attack_type"]
        documents = read_table(self.spark, self._alerts.path).select("alert_json")
        return decode_alerts(
            documents, [*evidence_fields, "window"], ["traffic_message_id"]
        ).select(
            col("traffic_message_id").alias("message_id"),
            "alert_type",
            "ts",
            "source_ip",
            "severity",
            "confidence",
            col("metric").cast("bigint").alias("metric"),
            *evidence_fields,
            "window",
        )

    def live_state(self) -> DataFrame:
        """Return the current state of each source, with expired entries set to null."""
        stored_state = read_table(self.spark, self._state.path)
        clock = self._stored_counters().clock
        return source_state.drop_expired_state(stored_state, clock or 0).select(
            "source_ip",
            "request_count",
            "ports",
            timestamp_micros("first_seen").alias("first_seen"),
        )

    def progress(self) -> DataFrame:
        """Return the throughput, latency, backlog and error rate of each micro-batch."""
        return read_table(self.spark, self._progress.path).withColumns(
            {
                "records_per_second": col("records") / col("processing_seconds"),
                "alerts_per_second": col("alerts") / col("processing_seconds"),
                "error_rate": try_divide("unreadable_records", "records"),
            }
        )

    def _process(self, chunk: BacklogChunk, timer_start: float) -> None:
        now = timestamp_literal(datetime.now(timezone.utc))
        before = self._counters
        chunk_df = chunk.rows.withColumn("at", unix_micros("received_at"))
        max_trusted_arrival = F.max(when(col("received_at") <= now, col("at")))
        stats = chunk_df.agg(
            F.count("*").alias("records"),
            count_if(~is_payload_parseable()).alias("unreadable"),
            count_if(col("at") < lit(before.trusted_clock)).alias("out_of_order"),
            avg(seconds_between("ts", "received_at")).alias("delivery_seconds"),
            greatest(F.max("at"), lit(before.clock)).alias("clock"),
            greatest(max_trusted_arrival, lit(before.trusted_clock)).alias(
                "trusted_clock"
            ),
        ).first()
        messages = source_state.with_slices(chunk_df)
        source_ips = messages.select("source_ip").distinct()
        stored_state = (
            self._state.read(matching=source_ips) if self._state.exists() else None
        )
        with cached(source_state.update_state(stored_state, messages)) as state_steps:
            slice_states = state_steps
            if any(rule in self.enabled for rule in HISTORY_RULES):
                self._history.record(chunk)
                slice_states = self._history.annotate(state_steps, chunk)
            enriched = with_scheduled_attack(
                source_state.with_counters(messages, slice_states), self.schedule
            )
            alerts = generate_alerts(enriched, self.thresholds, self.enabled, now)
            self._alerts.append(alerts, chunk.label)
            if not self._progress.has(chunk.label):
                self._record_progress(chunk, stats, now, timer_start)
            # Commit state last, so a replay after a partial failure starts from the same state.
            updates = source_state.get_final_state(state_steps)
            self._save_state(
                updates, chunk.label, before.trusted_clock, stats.trusted_clock
            )

    def _save_state(
        self, updates: DataFrame, label: str, prev_clock: int | None, clock: int | None
    ) -> None:
        """Upsert state updates, or rewrite all unexpired state when the clock enters a new hour."""
        ttl = expiry.FIRST_SEEN_TTL_MICROS
        if clock is not None and (
            prev_clock is None or clock // ttl > prev_clock // ttl
        ):
            if self._state.exists():
                updates = updates.union(
                    self._state.read().join(updates, "source_ip", "left_anti")
                )
            self._state.replace(source_state.drop_expired_state(updates, clock), label)
        else:
            self._state.upsert(updates, label)

    def _record_progress(
        self, chunk: BacklogChunk, stats: Row, started_at: Column, timer_start: float
    ) -> None:
        before = self._counters
        with settings(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            alert_count = self._alerts.read_commit(chunk.label).count()
        after = _Counters(
            before.batch_no + 1,
            before.total_records + stats.records,
            before.total_alerts + alert_count,
            stats.clock,
            stats.trusted_clock,
        )
        counts = {
            "records": stats.records,
            "alerts": alert_count,
            "total_records": after.total_records,
            "total_alerts": after.total_alerts,
            "backlog_records": chunk.waiting,
            "unreadable_records": stats.unreadable,
            "out_of_order_records": stats.out_of_order,
        }
        clocks = {"stream_time": after.clock, "trusted_time": after.trusted_clock}
        progress_df = self.spark.range(1, numPartitions=1).select(
            lit(after.batch_no).cast("bigint").alias("batch_no"),
            started_at.alias("started_at"),
            *[
                timestamp_micros(lit(micros)).alias(name)
                for name, micros in clocks.items()
            ],
            *[lit(count).cast("bigint").alias(name) for name, count in counts.items()],
            lit(stats.delivery_seconds).cast("double").alias("mean_delivery_seconds"),
            lit(time.monotonic() - timer_start).alias("processing_seconds"),
        )
        self._progress.append(progress_df, chunk.label)
        self._counters = after

    def _stored_counters(self) -> _Counters:
        progress_table = Table(self.spark, self._progress.path)
        if not progress_table.exists():
            return _Counters()
        progress_df = progress_table.read().withColumns(
            {
                "clock": unix_micros("stream_time"),
                "trusted_clock": unix_micros("trusted_time"),
            }
        )
        return _Counters(*progress_df.agg(F.max(struct(*_Counters._fields))).first()[0])
