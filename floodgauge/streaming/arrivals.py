"""Live detector history that outlasts the expiring counters: first arrivals and baseline counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from floodgauge.functions.times import MINUTE, minute_start
from floodgauge.functions.values import all_not_null
from floodgauge.operators.baseline import rolling_baseline
from floodgauge.sources.table import Table
from floodgauge.streaming.backlog import BacklogChunk
from floodgauge.streaming.runner import union_with_stored
from floodgauge.streaming.source_state import slice_second
from floodgauge.thresholds import Thresholds


class ArrivalHistory:
    """Tracks each source's earliest arrival and per-minute message counts.

    These are stored in the ``first_arrivals`` and ``source_minutes`` tables.
    """

    def __init__(self, spark: SparkSession, output_dir: str, thresholds: Thresholds):
        self._thresholds = thresholds
        self._firsts = Table(spark, f"{output_dir}/first_arrivals", keys=["source_ip"])
        self._minutes = Table(
            spark,
            f"{output_dir}/source_minutes",
            keys=["source_ip", "minute_start"],
            hourly_by="minute_start",
        )

    def record(self, chunk: BacklogChunk) -> None:
        """Update both tables with a chunk's messages. Recording a chunk again has no effect."""
        messages = chunk.rows.filter(all_not_null("source_ip"))
        first_arrivals = messages.groupBy("source_ip").agg(
            F.min("received_at").alias("first_arrival")
        )
        if self._firsts.exists():
            stored = self._firsts.read(matching=first_arrivals.select("source_ip"))
            first_arrivals = (
                first_arrivals.join(
                    stored.toDF("source_ip", "known"), "source_ip", "left"
                )
                .filter(isnull("known") | (col("first_arrival") < col("known")))
                .drop("known")
            )
        self._firsts.upsert(first_arrivals, chunk.label)

        by_minute = messages.groupBy("source_ip", minute_start("received_at"))
        counts = by_minute.agg(count("*").alias("requests"))
        merged = union_with_stored(counts, self._minutes, chunk.arrivals).groupBy(
            *self._minutes.keys
        )
        self._minutes.upsert(
            merged.agg(F.sum("requests").alias("requests")), chunk.label
        )

    def annotate(self, slice_states: DataFrame, chunk: BacklogChunk) -> DataFrame:
        """Add ``first_arrival`` and the per-minute baseline to the slices of a recorded chunk.

        Both are attached to the messages later along with the counters, which avoids a
        message-level join here.
        """
        baseline_ranges = chunk.arrivals.widened(
            before=self._thresholds.baseline_minutes * MINUTE
        )
        baseline = rolling_baseline(
            self._minutes.read(during=baseline_ranges), self._thresholds
        )
        first_arrivals = self._firsts.read(
            matching=chunk.rows.select("source_ip").distinct()
        )
        return (
            slice_states.join(first_arrivals, "source_ip")
            .withColumn("second", slice_second())
            .select("*", minute_start("second"))
            .join(baseline, "minute_start", "left")
            .drop("second", "minute_start", "samples")
        )
