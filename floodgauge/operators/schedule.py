"""Join records to time windows and to port service names.

A range condition alone would be planned as a nested loop join. Windows are therefore exploded into
the hourly buckets they overlap, and the hour is used as an equi-join key. Spark broadcasts the
windows when they are small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    hour,
    lit,
    minute,
    posexplode,
    sort_array,
    struct,
    when,
)

from floodgauge.functions.reshape import explode_rows
from floodgauge.functions.rules import known_alert_type
from floodgauge.functions.times import (
    HOUR,
    MINUTE,
    timestamp_sequence,
    period_start,
    add_seconds,
    format_timestamp,
)
from floodgauge.functions.values import UNKNOWN, all_not_null

# Attacks as (start minute, exclusive end minute, attack type), relative to a reference time.
AttackPlan = Sequence[tuple[int, int, str]]

# Attack windows of the standard two-hour exercise, in minutes from its start.
EXERCISE_PLAN = (
    (15, 25, "syn_flood"),
    (40, 50, "http_flood"),
    (70, 80, "udp_flood"),
    (95, 105, "amplification"),
)


def schedule_from_plan(df: DataFrame, plan: AttackPlan = EXERCISE_PLAN) -> DataFrame:
    """Build an attack schedule from ``plan``, relative to the earliest ``ts`` in ``df``."""
    windows = explode_rows(
        {
            "window_id": lit(window_id).cast("bigint"),
            "starts_at": add_seconds("began", start_minute * MINUTE),
            "ends_at": add_seconds("began", end_minute * MINUTE),
            "attack_type": attack_type,
        }
        for window_id, (start_minute, end_minute, attack_type) in enumerate(plan, 1)
    )
    return (
        df.agg(F.min("ts").alias("began")).filter(all_not_null("began")).select(windows)
    )


def _explode_by_hour(windows: DataFrame) -> DataFrame:
    hours = timestamp_sequence(HOUR, period_start(HOUR, "starts_at"), col("ends_at"))
    non_empty_df = windows.filter(col("starts_at") < col("ends_at"))
    return non_empty_df.withColumn("_hour", explode(hours))


def _window_join_condition() -> Column:
    in_range = (col("starts_at") <= col("ts")) & (col("ts") < col("ends_at"))
    return (period_start(HOUR) == col("_hour")) & in_range


def join_time_windows(
    df: DataFrame, windows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every window where ``starts_at <= ts < ends_at``."""
    return df.join(_explode_by_hour(windows), _window_join_condition(), how).drop(
        "_hour"
    )


def with_known_window(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the ``window_id`` and ``known_alert_type`` of the scheduled window containing ``ts``.

    If windows overlap, the lowest ID is used. Both columns are null outside all windows.
    """
    window_columns = {
        "window_id": col("lowest.window_id"),
        "known_alert_type": known_alert_type("lowest.attack_type"),
    }
    return _with_lowest_window(df, schedule, window_columns)


def _with_lowest_window(
    df: DataFrame, schedule: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add ``columns`` derived from ``lowest``, the window with the lowest ID containing ``ts``.

    Overlaps are resolved before the join by splitting the schedule into disjoint intervals, so each
    row matches at most one and no shuffle is needed to deduplicate matches.
    """
    window_struct = struct("window_id", "starts_at", "ends_at", "attack_type")
    boundaries = sort_array(array_union("windows.starts_at", "windows.ends_at"))
    start = col("starts_at")
    active_windows = F.filter(
        "windows", lambda w: (w["starts_at"] <= start) & (start < w["ends_at"])
    )
    intervals_df = (
        _explode_by_hour(schedule)
        .groupBy("_hour")
        .agg(sort_array(collect_list(window_struct)).alias("windows"))
        .withColumn("edges", boundaries)
        .select("*", posexplode("edges").alias("edge", "starts_at"))
        .withColumn("lowest", get(active_windows, 0))
        .filter(col("lowest").isNotNull())
        .select(
            "_hour",
            "starts_at",
            get("edges", col("edge") + 1).alias("ends_at"),
            *(column.alias(name) for name, column in columns.items()),
        )
    )
    return df.join(intervals_df, _window_join_condition(), "left").drop(
        "_hour", "starts_at", "ends_at"
    )


def with_scheduled_attack(df: DataFrame, schedule: DataFrame | AttackPlan) -> DataFrame:
    """Add the ``attack_type`` scheduled at ``ts`` and its ``window`` as a string.

    ``schedule`` is either a DataFrame of windows or a daily recurring plan in minutes of the day.
    In a plan, the first matching window is used, and one that ends before it starts spans midnight.
    """
    if isinstance(schedule, DataFrame):
        bounds = concat_ws(
            "/",
            format_timestamp("lowest.starts_at"),
            format_timestamp("lowest.ends_at"),
        )
        window_columns = {"attack_type": col("lowest.attack_type"), "window": bounds}
        return _with_lowest_window(df, schedule, window_columns)
    minute_of_day = hour("ts") * 60 + minute("ts")
    matched = lit(None).cast("array<string>")
    for start, end, attack_type in reversed(schedule):
        has_started = minute_of_day >= start
        before_end = minute_of_day < end
        in_window = (
            has_started & before_end if start <= end else has_started | before_end
        )
        matched = when(in_window, lit([attack_type, f"{start}-{end}"])).otherwise(
            matched
        )
    return df.withColumns({"attack_type": matched[0], "window": matched[1]})


def with_service(df: DataFrame, services: DataFrame) -> DataFrame:
    """Overwrite ``service`` with a lookup on ``dest_port``; sensor-reported names are unreliable."""
    lookup_df = services.select(col("port").alias("dest_port"), "service")
    joined_df = df.drop("service").join(lookup_df, "dest_port", "left")
    return joined_df.withColumn("service", coalesce("service", lit(UNKNOWN)))
