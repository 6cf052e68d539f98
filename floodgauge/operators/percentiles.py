"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first
counts values in narrow buckets, then sorts only the few buckets that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from floodgauge.functions.reshape import evaluate_once
from floodgauge.operators.counting import count_by

# Buckets are evenly spaced on a log scale: each is about 0.1 percent wide, regardless of the unit.
_BUCKETS_PER_LOG_UNIT = 1024


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value`` per group."""
    return count_by(df, [*keys, "value"], "occurrences")


def exact_percentiles(
    counts_df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per :func:`value_counts` group, with one column per entry of ``fractions``.

    Percentile p is linearly interpolated at position p * (n - 1) of the values in ascending order.
    Values must be finite.
    """
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = counts_df.select("*", evaluate_once(band=bucket))
    positions = {
        name: (col("n") - 1) * fraction for name, fraction in fractions.items()
    }

    group_window = Window.partitionBy(*keys)
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("occurrences").alias("in_band"))
        .withColumn("n", F.sum("in_band").over(group_window))
        .withColumn(
            "below",
            F.sum("in_band").over(group_window.orderBy("band")) - col("in_band"),
        )
        .filter(reduce(or_, [_contains_rank(rank, "in_band") for rank in ranks]))
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    ranked_df = bucketed_df.join(target_buckets_df, [*keys, "band"]).withColumn(
        "below",
        col("below") + F.sum("occurrences").over(bucket_window) - col("occurrences"),
    )
    return ranked_df.groupBy(*keys).agg(
        *[_interpolate(position).alias(name) for name, position in positions.items()]
    )


def _contains_rank(rank: Column, count_col: str) -> Column:
    return (col("below") <= rank) & (rank < col("below") + col(count_col))


def _interpolate(position: Column) -> Column:
    low, high = (
        F.max(
            when(
                _contains_rank(round_fn(position), "occurrences"),
                col("value").cast("double"),
            )
        )
        for round_fn in (floor, ceil)
    )
    return low + (high - low) * F.max(position - floor(position))
