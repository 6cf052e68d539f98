"""Skew-resistant running and trailing totals that avoid processing a hot key in a single task.

A window partitioned by source would sort all rows of a flooding source in one task, and a sliding
frame would re-aggregate them for every row. This module buckets time into seconds instead. Each
second is summed independently, over at most a million distinct timestamps, and the pass over a
whole key reads only one row per second. Trailing sums use this bucketing only for hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from floodgauge.functions.reshape import explode_rows
from floodgauge.functions.stats import total
from floodgauge.functions.times import MICROS_PER_SECOND
from floodgauge.operators.timeline import sessionize
from floodgauge.session import materialise, settings, get_shuffle_partitions

# Timestamps compress so well that a default-sized split or partition holds millions of rows.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_ROWS_PER_PARTITION = 250_000
# Keys with more distinct timestamps than this are hot and are bucketed by second, largest first, up
# to _MAX_BUSY_KEYS. Any other key therefore has either few timestamps or under 1/10,000 of the
# total. Both limits affect only performance, not results.
_BUSY_INSTANTS = 10_000
_MAX_BUSY_KEYS = 10_000

_SumSpecs = Mapping[str, tuple[Column, int]]


def trailing_sums(df: DataFrame, key: str, sum_specs: _SumSpecs) -> DataFrame:
    """Compute sums over a trailing time window for every distinct ``key`` and ``ts``.

    ``sum_specs`` maps each output column to an integer expression and a window length in seconds.
    A window covers the interval ``(ts - length, ts]``. ``rows_at_ts`` counts the rows at exactly
    ``ts``, and ``previous_ts`` is the key's previous distinct timestamp.

    The cost is independent of the number of rows in a window. Bucketing by second shuffles each
    timestamp one extra time per window length, so it is applied only to hot keys.
    """
    per_ts_df = df.groupBy(key, unix_micros("ts").alias("at")).agg(
        count("*").alias("rows_at_ts"),
        *[total(expr).alias(name) for name, (expr, _) in sum_specs.items()],
    )
    # Spark reuses this shuffle exchange only across branches that read the same columns. The filter
    # stops rows_at_ts from being pruned in any of them, even if the caller drops it.
    per_ts_df = per_ts_df.filter(col("rows_at_ts") > 0)
    hot_keys_df = broadcast(_find_hot_keys(per_ts_df, key))
    flagged_df = per_ts_df.join(hot_keys_df, struct(key) == col("busy_key"), "left")
    is_hot_key = col("busy_key").isNotNull()
    regular_sums_df = _trailing_sums_by_key(
        flagged_df.filter(~is_hot_key), key, sum_specs
    )
    return regular_sums_df.unionByName(
        _trailing_sums_by_second(flagged_df.filter(is_hot_key), key, sum_specs)
    )


def _find_hot_keys(per_ts_df: DataFrame, key: str) -> DataFrame:
    """Return up to ``_MAX_BUSY_KEYS`` hot keys. ``busy_key`` is a struct, for a null-safe join."""
    # These columns are in the sort order only so that this branch also reuses the shuffle exchange.
    sum_cols = per_ts_df.drop(key, "at").columns
    return (
        per_ts_df.groupBy(key)
        .agg(
            count("*").alias("instants"),
            *[F.max(name).alias(name) for name in sum_cols],
        )
        .filter(col("instants") > _BUSY_INSTANTS)
        .orderBy(desc("instants"), *sum_cols, key)
        .limit(_MAX_BUSY_KEYS)
        .select(struct(key).alias("busy_key"))
    )


def _trailing_sums_by_key(
    per_ts_df: DataFrame, key: str, sum_specs: _SumSpecs
) -> DataFrame:
    """Compute trailing sums in one pass per key, as the difference of two cumulative sums."""
    key_window = Window.partitionBy(key).orderBy("at")

    def cumulative_sum(name: str, seconds_ago: int) -> Column:
        frame = key_window.rangeBetween(
            Window.unboundedPreceding, -seconds_ago * MICROS_PER_SECOND
        )
        return coalesce(F.sum(name).over(frame), lit(0))

    return per_ts_df.select(
        key,
        timestamp_micros("at").alias("ts"),
        "rows_at_ts",
        timestamp_micros(lag("at").over(key_window)).alias("previous_ts"),
        *[
            (cumulative_sum(name, 0) - cumulative_sum(name, length)).alias(name)
            for name, (_, length) in sum_specs.items()
        ],
    )


def _trailing_sums_by_second(
    per_ts_df: DataFrame, key: str, sum_specs: _SumSpecs
) -> DataFrame:
    """Compute trailing sums from deltas: add a value on window entry and subtract it on exit."""
    entry_delta = {name: col(name) for name in ("at", "rows_at_ts", *sum_specs)}
    exit_deltas = [
        {
            "at": col("at") + length * MICROS_PER_SECOND,
            "rows_at_ts": 0,
            **{
                name: -col(name) if spec_length == length else 0
                for name, (_, spec_length) in sum_specs.items()
            },
        }
        for length in sorted({length for _, length in sum_specs.values()})
    ]
    deltas_df = per_ts_df.select(key, explode_rows([entry_delta, *exit_deltas]))
    carry_exprs = {
        name: _sum_preceding_seconds(key, name, 0)
        - _sum_preceding_seconds(key, name, length)
        for name, (_, length) in sum_specs.items()
    }
    return _accumulate_deltas(
        deltas_df,
        _carry_forward_rows(per_ts_df, key, carry_exprs),
        key,
        list(sum_specs),
    )


def trailing_distinct(
    df: DataFrame, key: str, value: str, seconds: int, name: str, threshold: int = -1
) -> DataFrame:
    """Compute the exact distinct count of non-null values in a trailing window per key and ``ts``.

    Rows whose count exceeds ``threshold`` are eagerly materialised to the work directory. The
    number of partitions scales with the row count to keep per-task memory bounded.
    """
    spark = df.sparkSession
    with settings(spark, _SMALL_PARTITION_CONF):
        events_df = materialise(
            df.select(key, value, unix_micros("ts").alias("at")), "sightings"
        )
        num_partitions = max(
            get_shuffle_partitions(spark),
            math.ceil(events_df.count() / _ROWS_PER_PARTITION),
        )
        partition_conf = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        }
        with settings(spark, partition_conf):
            counts_df = _trailing_distinct_counts(
                events_df, key, value, seconds * MICROS_PER_SECOND, name
            )
            return materialise(
                counts_df.filter(col(name) > threshold), "trailing-distinct"
            )


def _trailing_distinct_counts(
    events_df: DataFrame, key: str, value: str, length: int, name: str
) -> DataFrame:
    """Count the distinct values in the ``length`` microseconds up to each timestamp ``at``.

    Each occurrence keeps its value in the window for ``length``. Occurrences in the same time
    bucket of that length overlap, so the first and last define a single interval, and each
    interval only needs to be clipped against the previous one.
    """
    intervals_df = (
        events_df.filter(col(value).isNotNull())
        .groupBy(key, value, F.expr(f"at - pmod(at, {length})"))
        .agg(F.min("at").alias("enters"), (F.max("at") + length).alias("leaves"))
    )
    previous_end = lag("leaves").over(Window.partitionBy(key, value).orderBy("enters"))
    boundaries_df = intervals_df.withColumn(
        "enters", greatest("enters", previous_end)
    ).select(
        key,
        explode_rows(
            [
                {"at": col("enters"), "rows_at_ts": 0, name: 1},
                {"at": col("leaves"), "rows_at_ts": 0, name: -1},
            ]
        ),
    )
    deltas_df = (
        events_df.select(key, "at", lit(1).alias("rows_at_ts"), lit(0).alias(name))
        .unionByName(boundaries_df)
        .groupBy(key, "at")
        .agg(F.sum("rows_at_ts").alias("rows_at_ts"), F.sum(name).alias(name))
    )
    carry_forward_df = _carry_forward_rows(
        deltas_df, key, {name: _sum_preceding_seconds(key, name, 0)}
    )
    return _accumulate_deltas(deltas_df, carry_forward_df, key, [name])


def session_counts(df: DataFrame, key: str, gap_seconds: int, name: str) -> DataFrame:
    """Compute a running row count per ``key`` that resets after a gap of over ``gap_seconds``."""
    per_ts_df = df.groupBy(key, unix_micros("ts").alias("at")).agg(
        count("*").alias("rows_at_ts"), count("*").alias(name)
    )
    per_second_df = per_ts_df.groupBy(key, _floor_to_second()).agg(
        timestamp_micros(F.min("at")).alias("first_ts"),
        timestamp_micros(F.max("at")).alias("last_ts"),
        F.sum(name).alias(name),
    )
    running_count = F.sum(name).over(
        Window.partitionBy(key, "session_no").orderBy("second")
    )
    carry_forward_df = sessionize(per_second_df, [key], gap_seconds).select(
        key,
        "second",
        (col("second") - 1).alias("at"),
        (running_count - col(name)).alias(name),
    )
    return _accumulate_deltas(per_ts_df, carry_forward_df, key, [name]).drop(
        "previous_ts"
    )


def _floor_to_second() -> Column:
    return F.expr(f"at - pmod(at, {MICROS_PER_SECOND})").alias("second")


def _preceding_seconds_window(key: str, skip_seconds: int) -> WindowSpec:
    key_window = Window.partitionBy(key).orderBy("second")
    return key_window.rangeBetween(
        Window.unboundedPreceding, -(skip_seconds + 1) * MICROS_PER_SECOND
    )


def _sum_preceding_seconds(key: str, name: str, skip_seconds: int) -> Column:
    """Sum ``name`` over a key's preceding seconds, excluding the most recent ``skip_seconds``."""
    return coalesce(
        F.sum(name).over(_preceding_seconds_window(key, skip_seconds)), lit(0)
    )


def _carry_forward_rows(
    df: DataFrame, key: str, carry_exprs: Mapping[str, Column]
) -> DataFrame:
    """Build a delta row with the opening totals just before each second in which a key has rows.

    ``carry_exprs`` defines these totals in terms of the per-second sums of ``df``.
    """
    latest_at = F.max(when(col("rows_at_ts") > 0, col("at"))).alias("latest")
    return (
        df.groupBy(key, _floor_to_second())
        .agg(latest_at, *[F.sum(name).alias(name) for name in carry_exprs])
        .withColumns(
            {
                **carry_exprs,
                "seen_at": F.max("latest").over(_preceding_seconds_window(key, 0)),
            }
        )
        .filter(col("latest").isNotNull())
        .select(key, "second", (col("second") - 1).alias("at"), "seen_at", *carry_exprs)
    )


def _accumulate_deltas(
    deltas_df: DataFrame, carry_forward_df: DataFrame, key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Cumulatively sum the deltas within each second, keeping only timestamps with input rows."""
    has_rows = col("rows_at_ts") > 0
    running_window = Window.partitionBy(key, "second").orderBy("at")
    previous_at = F.max("seen_at").over(
        running_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        deltas_df.select(
            "*", _floor_to_second(), when(has_rows, col("at")).alias("seen_at")
        )
        .unionByName(carry_forward_df, allowMissingColumns=True)
        .select(
            key,
            timestamp_micros("at").alias("ts"),
            "rows_at_ts",
            timestamp_micros(previous_at).alias("previous_ts"),
            *[F.sum(name).over(running_window).alias(name) for name in sum_cols],
        )
        .filter(has_rows)
    )
