"""Producer that publishes CSV records as messages to a directory read by the streaming jobs."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
)

from floodgauge.functions.times import to_epoch_micros, to_naive_utc, timestamp_literal
from floodgauge.functions.values import cast_from_text
from floodgauge.operators.cleaning import with_ts
from floodgauge.operators.timeline import get_time_range
from floodgauge.sources import csv_files
from floodgauge.sources.messages import envelope_columns
from floodgauge.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProducerReport:
    """Record counts and throughput for one producer run."""

    records_sent: int
    malformed_lines: int
    elapsed_seconds: float
    records_per_second: float


def publish_csv(
    spark: SparkSession,
    csv_path: str,
    stream_dir: str,
    limit: int | None = None,
    send_time: datetime | None = None,
    replay: bool = False,
) -> ProducerReport:
    """Append all CSV records to a message stream, or only the earliest ``limit`` records.

    Messages become visible atomically, so they share the arrival time ``send_time`` (default: now).
    With ``replay``, each message arrives at its event time instead, so the detector sees traffic at
    its original rate, and records without a timestamp arrive at the latest event time. Malformed
    lines are written to ``_malformed``, which stream readers skip.
    """
    lines_df = csv_files.read_lines(spark, csv_path)
    return publish_lines(lines_df, stream_dir, limit, send_time, replay)


def publish_lines(
    lines_df: DataFrame,
    stream_dir: str,
    limit: int | None = None,
    send_time: datetime | None = None,
    replay: bool = False,
) -> ProducerReport:
    """Like :func:`publish_csv`, but for a DataFrame of ``file_name`` and ``line_text`` rows."""
    start_time = time.monotonic()
    stream = Table(lines_df.sparkSession, stream_dir)
    quarantine = Table(lines_df.sparkSession, f"{stream_dir}/_malformed")
    records_df = with_ts(
        csv_files.parse_well_formed_lines(lines_df), "written.timestamp"
    )
    if replay or limit is not None:
        # Break ties by port: the detector's port count depends on the order of equal timestamps.
        # File position is the last sort key, which spreads duplicate lines across tasks.
        dest_port = cast_from_text("written.dest_port", "bigint")
        indexed_df = records_df.withColumn("position", monotonically_increasing_id())
        records_df = indexed_df.orderBy(asc_nulls_last("ts"), dest_port, "position")
    if limit is not None:
        records_df = records_df.limit(limit)
    next_id, last_arrival_micros = _get_resume_position(stream)

    # Arrival times must never decrease within a stream, because consumers use them as their clock.
    if replay:
        min_ts, max_ts = get_time_range(records_df)
        send_time = send_time or max_ts
        offset_micros = max(0, last_arrival_micros - to_epoch_micros(min_ts))
        arrival_micros = (
            unix_micros(coalesce("ts", timestamp_literal(max_ts))) + offset_micros
        )
    else:
        send_time = send_time or datetime.now(timezone.utc)
        arrival_micros = lit(max(last_arrival_micros, to_epoch_micros(send_time)))
    messages_df = records_df.select(
        (monotonically_increasing_id() + next_id).alias("message_id"),
        timestamp_micros(arrival_micros).alias("received_at"),
        *envelope_columns(to_naive_utc(send_time).isoformat()),
    )

    sent_count = stream.read_commit(stream.append(messages_df)).count()
    malformed_count = quarantine.read_commit(
        quarantine.append(csv_files.malformed_lines(lines_df))
    ).count()
    elapsed = time.monotonic() - start_time
    report = ProducerReport(sent_count, malformed_count, elapsed, sent_count / elapsed)
    logger.info("%s", report)
    return report


def _get_resume_position(stream: Table) -> tuple[int, int]:
    """Return the next message id and the stream's latest arrival time in epoch microseconds."""
    if not stream.exists():
        return 1, 0
    max_values = (
        stream.read()
        .agg(F.max("message_id"), F.max(unix_micros("received_at")))
        .first()
    )
    return (max_values[0] or 0) + 1, max_values[1] or 0
