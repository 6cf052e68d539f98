"""The typed traffic store, which both file loads and streaming ingestion append to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit, to_date, unix_date, unix_seconds

from floodgauge.functions.times import DAY, HOUR, timestamp_literal, format_timestamp
from floodgauge.schemas import CLEAN_RECORD, RECORD_FIELDS
from floodgauge.sources.table import Table

_PARTITION_COLUMNS = ("event_date", "event_hour")


def open_traffic_store(spark: SparkSession, store_dir: str) -> Table:
    """Open the records table. Filters on ``event_date`` and ``event_hour`` prune partitions."""
    return Table(spark, f"{store_dir}/records", partition_by=_PARTITION_COLUMNS)


def partition_start() -> Column:
    """Return the start of a record's hour in epoch seconds. Filters on it prune partitions."""
    return unix_date("event_date").cast("bigint") * DAY + col("event_hour") * HOUR


def between(records: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter typed records to an inclusive time range, pruning partitions where possible."""
    bounds = timestamp_literal(start), timestamp_literal(end)
    if set(_PARTITION_COLUMNS) <= set(records.columns):
        start_epoch, end_epoch = map(unix_seconds, bounds)
        records = records.filter(
            (partition_start() > start_epoch - HOUR) & (partition_start() <= end_epoch)
        )
    return records.filter(col("ts").between(*bounds))


def as_log(records: DataFrame) -> DataFrame:
    """Convert typed records to the raw log layout so that any log analysis can run on them."""
    return records.select(format_timestamp("ts").alias("event_time"), *RECORD_FIELDS)


def to_store_layout(records: DataFrame) -> DataFrame:
    """Convert typed records to the store's schema. ``message_id`` is null for file loads.

    Rebalancing avoids small files in low-traffic hours and splits skewed hours, such as those
    during a flood, across many tasks.
    """
    message_id = col("message_id") if "message_id" in records.columns else lit(None)
    df = records.select(
        *CLEAN_RECORD,
        message_id.cast("bigint").alias("message_id"),
        to_date("ts").alias("event_date"),
        hour("ts").cast("bigint").alias("event_hour"),
    )
    return df.hint("rebalance", *_PARTITION_COLUMNS)
