"""Rolling baselines for per-source request rates and total traffic volume per minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, unix_seconds, when

from floodgauge.functions.rules import ANOMALOUS_TRAFFIC
from floodgauge.functions.stats import exact_square, sample_std
from floodgauge.functions.times import (
    MINUTE,
    timestamp_sequence,
    minute_start,
    add_seconds,
)
from floodgauge.operators import cleaning
from floodgauge.operators.counting import count_by
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds

# Stops floating-point error in the square root from flagging a count equal to the threshold.
_TIE_TOLERANCE = 1e-9


def requests_per_minute(df: DataFrame) -> DataFrame:
    """Count ``requests`` per ``source_ip`` for each clock minute in which it was active."""
    return count_by(df, ["source_ip", minute_start()], "requests")


def _explode_following_minutes(num_minutes: int) -> Column:
    start, end = (
        add_seconds("minute_start", offset * MINUTE) for offset in (1, num_minutes)
    )
    return explode(timestamp_sequence(MINUTE, start, end))


def rolling_baseline(
    rates_df: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Compute each minute's mean, stddev and threshold from all sources' preceding request rates.

    ``rates_df`` is the output of :func:`requests_per_minute`. Each minute is excluded from its own
    baseline so that an attack cannot inflate its own threshold. Rates are pre-aggregated to a
    count, sum and sum of squares per minute before being exploded to the following minutes.
    Minutes with too few samples are omitted.
    """
    sums_df = (
        rates_df.groupBy("minute_start")
        .agg(
            count("*").alias("samples"),
            F.sum("requests").alias("requests"),
            F.sum(exact_square("requests")).alias("squares"),
        )
        .withColumn(
            "minute_start", _explode_following_minutes(thresholds.baseline_minutes)
        )
        .groupBy("minute_start")
        .agg(*[F.sum(name).alias(name) for name in ("samples", "requests", "squares")])
    )
    mean = col("requests") / col("samples")
    stddev = sample_std("samples", "requests", col("squares"))
    return sums_df.filter(col("samples") >= thresholds.baseline_min_samples).select(
        "minute_start",
        "samples",
        mean.alias("baseline_avg"),
        stddev.alias("baseline_std"),
        (mean + stddev * thresholds.baseline_sigmas).alias("threshold"),
    )


def exceeds_baseline(count_col: str = "requests") -> Column:
    """Return whether ``count_col`` exceeds the joined baseline's threshold.

    The result is never null, and is false if the baseline is missing or has zero variance.
    """
    is_above_threshold = col(count_col) > col("threshold") + _TIE_TOLERANCE
    return coalesce((col("baseline_std") > 0) & is_above_threshold, lit(False))


def anomalous_sources(
    log: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Return the sources and minutes whose request count exceeds the baseline threshold."""
    rates_df = requests_per_minute(cleaning.rows_with_valid_time_and_source(log))
    return (
        rates_df.join(rolling_baseline(rates_df, thresholds), "minute_start")
        .filter(exceeds_baseline())
        .select(
            *rates_df.columns,
            "baseline_avg",
            "baseline_std",
            "threshold",
            *ANOMALOUS_TRAFFIC.rating(),
        )
    )


def traffic_spikes(
    log: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Return the minutes whose total volume exceeds ``spike_factor`` times the trailing mean.

    Empty minutes count as 0. Minutes at the start of the log without a full lookback window are
    skipped, as are minutes whose lookback window has no traffic. The unpartitioned window runs
    over only one row per minute.
    """
    lookback_minutes = thresholds.baseline_minutes
    time_window = Window.orderBy(unix_seconds("minute_start"))
    warmup_end = add_seconds(
        F.min("minute_start").over(time_window), lookback_minutes * MINUTE
    )
    trailing_sum = F.sum("records").over(
        time_window.rangeBetween(-lookback_minutes * MINUTE, -MINUTE)
    )
    baseline_avg = col("earlier") / lookback_minutes
    return (
        count_by(cleaning.rows_with_valid_time(log), [minute_start()], "records")
        .withColumn("earlier", when(col("minute_start") >= warmup_end, trailing_sum))
        .filter(
            col("records") * lookback_minutes > col("earlier") * thresholds.spike_factor
        )
        .select(
            "minute_start",
            "records",
            baseline_avg.alias("baseline_avg"),
            (col("records") / baseline_avg).alias("spike_ratio"),
        )
    )
