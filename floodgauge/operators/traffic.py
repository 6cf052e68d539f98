"""Historical analysis of all traffic: volume, protocol mix, origin, trends and sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from floodgauge.functions.reshape import explode_rows
from floodgauge.functions.stats import total
from floodgauge.functions.times import (
    DAY,
    HOUR,
    to_naive_utc,
    timestamp_literal,
    minute_start,
    period_start,
    seconds_between,
)
from floodgauge.functions.validity import is_valid_source, valid_source_or_null
from floodgauge.functions.values import null_if_blank, unknown_if_blank
from floodgauge.operators import cleaning
from floodgauge.operators.counting import count_by
from floodgauge.operators.timeline import fill_missing_minutes, sessionize

FLOOD_TYPES = ("syn_flood", "http_flood", "udp_flood", "amplification")


def filter_time_range(log: DataFrame, start: datetime, minutes: float) -> DataFrame:
    """Return the raw rows with an event time from ``start`` to ``minutes`` later, inclusive."""
    end = start + timedelta(minutes=minutes)
    # Valid timestamps in the same format sort lexicographically, which allows predicate pushdown.
    bounds = to_naive_utc(start), to_naive_utc(end) + timedelta(seconds=1)
    t_format_filter, space_format_filter = (
        col("event_time").between(
            *(bound.isoformat(separator, "seconds") for bound in bounds)
        )
        for separator in "T "
    )
    candidates_df = cleaning.with_ts(log.filter(t_format_filter | space_format_filter))
    return candidates_df.filter(
        col("ts").between(timestamp_literal(start), timestamp_literal(end))
    ).drop("ts")


def summarize_traffic_classes(
    log: DataFrame, records_per_second: float = 25
) -> DataFrame:
    """Count rows per traffic class and estimate the time to consume them at the given rate."""
    traffic_class = (
        when(col("is_attack").isNull(), "unlabelled")
        .when(~col("is_attack"), "normal")
        .otherwise(coalesce(null_if_blank("attack_type"), lit("untyped")))
    )
    record_count = col("records")
    return (
        cleaning.with_ts(log)
        .groupBy(traffic_class.alias("traffic_class"))
        .agg(
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "traffic_class",
            "records",
            (record_count * 100 / F.sum(record_count).over(Window.partitionBy())).alias(
                "percent_of_slice"
            ),
            "first_ts",
            "last_ts",
            (record_count / records_per_second / 60).alias("estimated_minutes"),
        )
    )


def volume_by_attack_type(log: DataFrame) -> DataFrame:
    """Count rows per minute, with one column per flood type."""
    attack_type = col("attack_type")
    return (
        cleaning.rows_with_valid_time(log)
        .groupBy(minute_start())
        .agg(
            *[count_if(attack_type == name).alias(name) for name in FLOOD_TYPES],
            count_if(~attack_type.isin(*FLOOD_TYPES)).alias("other_type"),
            count_if(attack_type.isNull()).alias("no_type"),
            count("*").alias("records"),
        )
    )


def protocol_mix(log: DataFrame) -> DataFrame:
    """Compute each protocol's share of attack traffic and of normal traffic."""
    record_count = col("records")
    return (
        log.filter(col("is_attack").isNotNull())
        .groupBy("is_attack", unknown_if_blank("protocol").alias("protocol"))
        .agg(count("*").alias("records"))
        .withColumn(
            "share_of_all",
            record_count / F.sum(record_count).over(Window.partitionBy()),
        )
        .withColumn(
            "of_class", F.sum(record_count).over(Window.partitionBy("is_attack"))
        )
        .withColumn("share_of_class", record_count / col("of_class"))
        .select("is_attack", "protocol", "records", "share_of_class", "share_of_all")
    )


def traffic_by_country(log: DataFrame) -> DataFrame:
    """Count records, attack records and distinct sources by country of origin."""
    record_count = col("records")
    attack_count = col("attack_records")
    return (
        log.groupBy(unknown_if_blank("country").alias("country"), "source_ip")
        .agg(count("*").alias("records"), count_if("is_attack").alias("attack_records"))
        .groupBy("country")
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(attack_count).alias("attack_records"),
            count_if(is_valid_source()).alias("sources"),
            count_if((attack_count > 0) & is_valid_source()).alias("attacking_sources"),
        )
        .select(
            "country",
            "records",
            (record_count / F.sum(record_count).over(Window.partitionBy())).alias(
                "share_of_all"
            ),
            "attack_records",
            (attack_count / record_count).alias("attack_share"),
            "sources",
            "attacking_sources",
        )
    )


def rollup_by_period(log: DataFrame) -> DataFrame:
    """Compute totals and exact distinct source counts by minute, hour and day, and overall.

    Rows are pre-aggregated by source and minute before being exploded into the coarser grains.
    """
    source_minutes_df = (
        cleaning.rows_with_valid_time(log)
        .groupBy("source_ip", minute_start())
        .agg(
            count("*").alias("records"),
            count_if("is_attack").alias("attack_records"),
            F.sum("bytes_sent").alias("bytes_sent"),
            F.sum("bytes_received").alias("bytes_received"),
        )
        .withColumn("source_ip", valid_source_or_null())
    )
    periods = explode_rows(
        [
            {"grain": "minute", "period_start": col("minute_start")},
            {"grain": "hour", "period_start": period_start(HOUR, "minute_start")},
            {"grain": "day", "period_start": period_start(DAY, "minute_start")},
            {"grain": "total", "period_start": None},
        ]
    )
    # Ensure a grand total row exists even when the log is empty; this does not affect the totals.
    placeholder_df = log.sparkSession.range(1).select(lit("total").alias("grain"))
    return (
        source_minutes_df.select("*", periods)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            total("records").alias("records"),
            total("attack_records").alias("attack_records"),
            countDistinct("source_ip").alias("sources"),
            total("bytes_sent").alias("bytes_sent"),
            total("bytes_received").alias("bytes_received"),
        )
    )


def server_trends(log: DataFrame, moving_avg_minutes: int = 5) -> DataFrame:
    """Compute zero-filled row counts per server and minute, with deltas and a moving average."""
    counts = count_by(
        cleaning.rows_with_valid_time(log), ["dest_ip", minute_start()], "records"
    )
    window_spec = Window.partitionBy("dest_ip").orderBy("minute_start")
    previous_count = lag("records").over(window_spec)
    delta = col("records") - previous_count
    return fill_missing_minutes(counts, ["dest_ip"]).withColumns(
        {
            "delta": delta,
            "percent_change": try_divide(delta * 100, previous_count),
            "moving_avg": avg("records").over(
                window_spec.rowsBetween(1 - moving_avg_minutes, 0)
            ),
        }
    )


def sessionize_sources(log: DataFrame, gap_seconds: int = HOUR) -> DataFrame:
    """Split each source's traffic into sessions separated by over ``gap_seconds`` of inactivity."""
    intervals = (
        cleaning.rows_with_valid_time_and_source(log)
        .groupBy("source_ip", period_start(gap_seconds).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("requests"),
        )
    )
    previous_session_end = lag("last_seen").over(
        Window.partitionBy("source_ip").orderBy("visit_no")
    )
    return (
        sessionize(intervals, ["source_ip"], gap_seconds)
        .groupBy("source_ip", col("session_no").alias("visit_no"))
        .agg(
            F.min("first_ts").alias("first_seen"),
            F.max("last_ts").alias("last_seen"),
            F.sum("requests").alias("requests"),
        )
        .withColumn(
            "absent_seconds", seconds_between(previous_session_end, "first_seen")
        )
    )
