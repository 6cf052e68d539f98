"""Per-source profiles. Stored profiles, new traffic and new alerts all use the same schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count_if

from floodgauge.functions.stats import collect_sorted_set, collect_sorted_union, total
from floodgauge.functions.values import remove_blank_elements


def build_profiles(events_df: DataFrame) -> DataFrame:
    """Aggregate request and alert events into one profile per source.

    Events have ``source_ip`` and ``is_alert``, plus the time, port and protocol for requests.
    Pre-aggregating by port keeps a random-port flood from shuffling one huge set per input split
    to the task that handles its source.
    """
    return (
        events_df.groupBy("source_ip", "dest_port", "protocol")
        .agg(
            count_if(~col("is_alert")).alias("request_count"),
            count_if("is_alert").alias("alert_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .groupBy("source_ip")
        .agg(
            *_profile_aggregates(),
            collect_sorted_set("dest_port").alias("ports_accessed"),
            collect_sorted_set("protocol").alias("protocols"),
        )
    )


def merge_profiles(profiles_df: DataFrame) -> DataFrame:
    """Merge profiles into one per source.

    Counts are never null. Arrays are sorted and deduplicated, with null and blank elements removed.
    """
    merged_df = profiles_df.groupBy("source_ip").agg(
        *_profile_aggregates(),
        array_compact(collect_sorted_union("ports_accessed")).alias("ports_accessed"),
        collect_sorted_union("protocols").alias("protocols"),
    )
    return merged_df.withColumn("protocols", remove_blank_elements("protocols"))


def _profile_aggregates() -> list[Column]:
    return [
        total("request_count").alias("request_count"),
        total("alert_count").alias("alert_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
