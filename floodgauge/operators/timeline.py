"""Time series helpers: gap filling, sessionization and filtering to a source's initial window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    now,
    when,
)

from floodgauge.functions.times import (
    DAY,
    MINUTE,
    timestamp_sequence,
    period_start,
    add_seconds,
    format_timestamp,
)

_JOIN_BUCKET_SECONDS = 15


def get_time_range(df: DataFrame) -> tuple[datetime, datetime]:
    """Return the minimum and maximum ``ts`` in ``df``, defaulting to the current time."""
    bounds = df.agg(
        *[format_timestamp(coalesce(agg_fn("ts"), now())) for agg_fn in (F.min, F.max)]
    ).first()
    return datetime.fromisoformat(bounds[0]), datetime.fromisoformat(bounds[1])


def fill_missing_minutes(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill a series of ``records`` per ``minute_start`` between its first and last minute.

    Each row is exploded to cover the gap up to the next row. Gaps are exploded by day first, so
    that an outlier date cannot produce an oversized array.
    """
    next_minute = lead("minute_start").over(
        Window.partitionBy(*keys).orderBy("minute_start")
    )
    day_end = least(add_seconds("day", DAY - MINUTE), "last")
    record_count = when(col("minute") == col("minute_start"), col("records")).otherwise(
        0
    )
    return (
        counts.withColumn(
            "last", coalesce(add_seconds(next_minute, -MINUTE), "minute_start")
        )
        .withColumn("day", explode(timestamp_sequence(DAY, "minute_start", "last")))
        .withColumn("minute", explode(timestamp_sequence(MINUTE, "day", day_end)))
        .select(
            *keys, col("minute").alias("minute_start"), record_count.alias("records")
        )
    )


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a 1-based ``session_no`` per key to activity intervals from ``first_ts`` to ``last_ts``.

    A session ends after more than ``gap_seconds`` of inactivity. Intervals may overlap. All
    intervals of a key are shuffled to one partition, so callers should pre-aggregate rows to one
    interval per time bucket, using buckets no longer than the gap.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("first_ts") > add_seconds(max_previous_end, gap_seconds), lit(True)
    )
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session_no", count_if("_opens").over(window_spec))
        .drop("_opens")
    )


def filter_initial_window(
    df: DataFrame, first_seen_df: DataFrame, seconds: int = MINUTE
) -> DataFrame:
    """Keep rows in their source's ``[first_ts, first_ts + seconds)`` window and add ``first_ts``.

    The join key combines the source with a short time bucket. This reduces skew by spreading a
    high-volume source over several tasks, and its later rows match no key. The cost is five lookup
    rows per source for the default window.
    """
    window_end = add_seconds("first_ts", seconds)
    buckets = timestamp_sequence(
        _JOIN_BUCKET_SECONDS, period_start(_JOIN_BUCKET_SECONDS, "first_ts"), window_end
    )
    source_buckets_df = first_seen_df.select(
        "source_ip", "first_ts", explode(buckets).alias("_slot")
    )
    return (
        df.withColumn("_slot", period_start(_JOIN_BUCKET_SECONDS))
        .join(source_buckets_df, ["source_ip", "_slot"])
        .filter((col("first_ts") <= col("ts")) & (col("ts") < window_end))
        .drop("_slot")
    )
