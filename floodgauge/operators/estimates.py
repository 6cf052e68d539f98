"""Approximate monitoring metrics that trade a small, known error for fixed-size aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from floodgauge.functions.times import hour_start, window_start
from floodgauge.functions.validity import is_response_time_outlier
from floodgauge.operators import cleaning
from floodgauge.operators.schedule import with_service

# 2^14 registers keep the standard error of a distinct count under 1 percent.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_RESPONSE_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def estimate_unique_sources(log: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct sources per server from hourly HLL sketches."""
    hourly_sketches = (
        cleaning.rows_with_valid_time_and_source(log)
        .filter(col("dest_ip").isNotNull())
        .groupBy("dest_ip", hour_start())
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("source_ip", _HLL_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("dest_ip").orderBy("hour_start")
    )
    return hourly_sketches.select(
        "dest_ip",
        "hour_start",
        "records",
        hll_sketch_estimate("sketch").alias("sources_in_hour"),
        hll_sketch_estimate(cumulative_sketch).alias("sources_so_far"),
    )


def estimate_response_percentiles(log: DataFrame, services: DataFrame) -> DataFrame:
    """Compute approximate response time percentiles per service and five-minute window."""
    valid_responses = cleaning.rows_with_valid_time(log).filter(
        col("response_time_ms").isNotNull() & ~is_response_time_outlier()
    )
    quantiles = list(_RESPONSE_PERCENTILES.values())
    return (
        with_service(valid_responses, services)
        .groupBy(window_start(), "service")
        .agg(
            count("*").alias("records"),
            percentile_approx(
                "response_time_ms", quantiles, _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: get("estimates", i) for i, name in enumerate(_RESPONSE_PERCENTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(log: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find sources that account for at least ``min_percent`` percent of an hour's rows.

    Map-side aggregation is effective for per-source counts, especially for high-volume sources,
    so a sketch would save little here and ``estimated_records`` is an exact count.
    """
    counts = (
        cleaning.rows_with_valid_time_and_source(log)
        .groupBy(hour_start(), "source_ip")
        .agg(count("*").alias("estimated_records"))
    )
    hourly_totals = counts.groupBy("hour_start").agg(
        F.sum("estimated_records").alias("hour_records")
    )
    return (
        counts.join(hourly_totals, "hour_start")
        .filter(col("estimated_records") * 100 >= col("hour_records") * min_percent)
        .select("hour_start", "source_ip", "hour_records", "estimated_records")
    )
