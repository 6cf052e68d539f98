"""Run streaming jobs with batch size limits, checkpoint recovery and message deduplication."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from floodgauge.functions.periods import TimeRanges, collect_distinct_minutes
from floodgauge.functions.validity import is_valid_source
from floodgauge.schemas import ALERT_MESSAGES, TRAFFIC_LOG, TRAFFIC_MESSAGES
from floodgauge.session import cached, settings
from floodgauge.sources.alerts import decode_alerts
from floodgauge.sources.inputs import StreamSource, stream_input
from floodgauge.sources.messages import parse_envelope
from floodgauge.sources.table import Table

logger = logging.getLogger(__name__)

# Columns a message stream must include for :func:`run_deduplicated` to detect redeliveries.
DELIVERY_KEY = ["message_id", "received_at"]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STREAM_CONF = {
    # Deduplication state holds every alert ID, so store it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single generated method that decodes a whole payload would be too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class RunOptions:
    """Trigger and batch size options. By default a job processes all available input and stops.

    Micro-batch size limits do not affect results.

    Attributes:
        follow: run continuously, polling for new files every ``trigger_seconds``.
        time_limit_seconds: stop after this long; the next run replays any unfinished batch.
        max_files_per_batch: maximum number of files per micro-batch.
        max_bytes_per_batch: approximate maximum bytes per micro-batch, if no file limit is set.
        max_messages_per_batch: batch limit for the detector, which must split a backlog by arrival
            time rather than by file. Change it only between runs that finished their batches.
    """

    follow: bool = False
    time_limit_seconds: float | None = None
    trigger_seconds: float = 10
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = 16 << 30
    max_messages_per_batch: int = 200_000_000

    def file_limits(self) -> dict[str, int]:
        """Return the per-trigger rate limit options for Spark's file source."""
        if self.max_files_per_batch:
            return {"maxFilesPerTrigger": self.max_files_per_batch}
        return (
            {"maxBytesPerTrigger": self.max_bytes_per_batch}
            if self.max_bytes_per_batch
            else {}
        )


CATCH_UP = RunOptions()


@dataclass(frozen=True)
class RunReport:
    """Summary statistics for one run of a streaming job."""

    batches: int
    rows: int
    elapsed_seconds: float


@dataclass(frozen=True)
class MicroBatch:
    """A cached micro-batch and the minutes it covers.

    ``events`` holds the event-time ranges and ``arrivals`` the arrival-time ranges. ``began`` is
    the monotonic clock time at which reading the batch started.
    """

    rows: DataFrame
    number: int
    size: int
    events: TimeRanges
    arrivals: TimeRanges
    began: float

    @property
    def label(self) -> str:
        """The label that identifies this batch's commits."""
        return f"batch{self.number}"


def read_message_stream(
    spark: SparkSession, source: StreamSource, options: RunOptions
) -> DataFrame:
    """Read the raw traffic message stream, which may contain duplicates."""
    return stream_input(spark, source, TRAFFIC_MESSAGES, options.file_limits())


def read_timestamped_messages(
    spark: SparkSession, source: StreamSource, options: RunOptions
) -> DataFrame:
    """Read messages that have a valid timestamp, with their envelopes parsed."""
    return parse_envelope(read_message_stream(spark, source, options)).filter(
        col("ts").isNotNull()
    )


def read_attributed_messages(
    spark: SparkSession, source: StreamSource, options: RunOptions
) -> DataFrame:
    """Read messages that have a valid timestamp and source IP, with their envelopes parsed."""
    return read_timestamped_messages(spark, source, options).filter(is_valid_source())


def read_alert_stream(
    spark: SparkSession, source: StreamSource, options: RunOptions
) -> DataFrame:
    """Read and decode the alert stream, deduplicated by ``message_id``.

    Alerts have no arrival time to partition their IDs by, so the IDs live in Spark's state store.
    """
    raw_alerts = stream_input(spark, source, ALERT_MESSAGES, options.file_limits())
    return decode_alerts(raw_alerts.dropDuplicates(["message_id"]))


def read_log_stream(
    spark: SparkSession, source: StreamSource, options: RunOptions
) -> DataFrame:
    """Read raw log files as a stream."""
    return stream_input(spark, source, TRAFFIC_LOG, options.file_limits())


def union_with_stored(
    changes: DataFrame, table: Table, time_ranges: TimeRanges | None = None
) -> DataFrame:
    """Union ``changes`` with stored rows that share their keys; ``time_ranges`` must cover them all."""
    if not table.exists():
        return changes
    stored = table.read(matching=changes.select(*table.keys), during=time_ranges)
    return changes.unionByName(stored.select(*changes.columns))


def run(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    output_dir: str,
    options: RunOptions,
) -> RunReport:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from the checkpoint.

    The checkpoint is stored in ``output_dir`` alongside the output tables. Their commits are
    labelled with its batch IDs, so the checkpoint and tables are only valid together.
    """
    return _run(stream, _open_micro_batch, process_batch, output_dir, options)


def run_deduplicated(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    output_dir: str,
    options: RunOptions,
) -> RunReport:
    """Like :func:`run`, but keep only the first delivery of each message, with no lateness limit.

    A redelivery has the same arrival time as the original. The ``seen`` table is partitioned by
    arrival hour, so a batch reads only the partitions it overlaps. The stream may also contain
    alerts, which keep their ``message_id`` and have no arrival time.
    """
    seen_table = Table(
        stream.sparkSession,
        f"{output_dir}/seen",
        auto_compact=True,
        hourly_by="received_at",
    )

    @contextmanager
    def open_deduplicated_batch(
        rows: DataFrame, number: int, began: float
    ) -> Iterator[MicroBatch]:
        with _open_micro_batch(
            rows.distinct(), number, began
        ) as input_batch, ExitStack() as stack:
            batch = input_batch
            if seen_table.holds_any(input_batch.arrivals):
                seen_keys = seen_table.read(during=input_batch.arrivals)
                new_messages = input_batch.rows.join(
                    seen_keys, DELIVERY_KEY, "left_anti"
                )
                batch = stack.enter_context(
                    _open_micro_batch(new_messages, number, began)
                )
            yield batch
            # Commit the keys last, so replaying a failed batch treats the same messages as new.
            seen_table.append(batch.rows.select(*DELIVERY_KEY).dropna(), batch.label)

    return _run(stream, open_deduplicated_batch, process_batch, output_dir, options)


@contextmanager
def _open_micro_batch(
    rows: DataFrame, number: int, began: float
) -> Iterator[MicroBatch]:
    minute_aggs = [
        collect_distinct_minutes(name) if name in rows.columns else array()
        for name in ("ts", "received_at")
    ]
    with cached(rows):
        row_count, event_minutes, arrival_minutes = rows.agg(
            count("*"), *minute_aggs
        ).first()
        yield MicroBatch(
            rows,
            number,
            row_count,
            TimeRanges.of(event_minutes),
            TimeRanges.of(arrival_minutes),
            began,
        )


def _run(
    stream: DataFrame,
    open_batch: Callable[[DataFrame, int, float], AbstractContextManager[MicroBatch]],
    process_batch: Callable[[MicroBatch], None],
    output_dir: str,
    options: RunOptions,
) -> RunReport:
    spark = stream.sparkSession
    start_time = time.monotonic()
    batch_sizes: list[int] = []
    # Spark disables AQE for stateful streams. Restore the setting for the merges, which are batch queries.
    aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def on_batch(rows: DataFrame, number: int) -> None:
        began = time.monotonic()
        with settings(rows.sparkSession, aqe_conf), open_batch(
            rows, number, began
        ) as batch:
            process_batch(batch)
        batch_sizes.append(batch.size)
        logger.info("%s: batch %d had %d rows", output_dir, number, batch.size)

    writer = stream.writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    if options.follow:
        writer = writer.trigger(processingTime=f"{options.trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with settings(spark, _STREAM_CONF):
        query = writer.start()
    try:
        query.awaitTermination(options.time_limit_seconds)
    finally:
        query.stop()
    return RunReport(len(batch_sizes), sum(batch_sizes), time.monotonic() - start_time)
