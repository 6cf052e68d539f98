"""Forecast which servers are likely to be attacked next, and when.

Time is bucketed into slots, and a server's state in a slot is the number of slots since it was last
attacked. The forecast N slots ahead is the historical attack rate N slots after that state, which
captures both ongoing and periodic attacks. Sparse estimates are smoothed with two-level shrinkage:
the per-server rate towards the pooled rate of all servers, and the pooled rate towards the overall
attack rate. A backtest measures whether this outperforms the overall rate alone.

Each task processes the slots of a few servers. Cross-server statistics are pre-aggregated to one
row per step, state and period, so their window functions only run over those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    timestamp_diff,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from floodgauge.functions.stats import most_frequent
from floodgauge.functions.times import (
    MINUTE,
    timestamp_sequence,
    period_start,
    add_seconds,
)
from floodgauge.functions.values import null_if_blank, all_not_null
from floodgauge.operators import cleaning
from floodgauge.session import materialise

# Attacks older than this many slots are treated the same as no previous attack.
_LOOKBACK_SLOTS = 24
# Weight, in pseudo-observations, of the broader estimate when a narrower one is shrunk towards it.
_PRIOR_WEIGHT = 5
_SCOPES = {
    "overall": ["step"],
    "pooled": ["step", "state"],
    "own": ["dest_ip", "step", "state"],
}
_SLOTS_PER_TASK = 100_000


def build_server_slots(
    log_df: DataFrame, slot_minutes: int = 10, min_records: int = 10
) -> DataFrame:
    """Return an ``attacked`` flag per server and ``slot``, from its first slot to the log's last.

    A server is under attack when most of its rows in the slot, and at least ``min_records``, are
    attacks. ``attack_type`` is then the most frequent type.
    """
    slot_seconds = slot_minutes * MINUTE
    attack_count = F.sum("attacks")
    observed_df = (
        cleaning.with_ts(log_df)
        .withColumns({name: null_if_blank(name) for name in ("dest_ip", "attack_type")})
        .filter(all_not_null("ts", "dest_ip"))
        .groupBy("dest_ip", period_start(slot_seconds).alias("slot"), "attack_type")
        .agg(count("*").alias("records"), count_if("is_attack").alias("attacks"))
        .groupBy("dest_ip", "slot")
        .agg(
            (
                (attack_count >= min_records) & (attack_count * 2 > F.sum("records"))
            ).alias("attacked"),
            most_frequent("attack_type", "attacks").alias("attack_type"),
        )
    )
    observed_df = materialise(observed_df, "server-slots")
    return _fill_missing_slots(observed_df, slot_seconds)


def forecast_attacks(
    slots_df: DataFrame, slot_minutes: int = 10, horizon: int = 6
) -> DataFrame:
    """Forecast each server's ``attack_probability`` for the next ``horizon`` slots.

    ``slots_df`` is the output of :func:`build_server_slots`. ``place`` ranks the servers within
    each slot by descending probability.
    """
    history_df = _history(slots_df, slot_minutes, horizon)
    is_latest = col("outcomes")[0].isNull()
    counts_df = history_df.groupBy("dest_ip", "state", "step").agg(
        count("outcome").alias("cases"),
        count_if("outcome").alias("hits"),
        F.max(when(is_latest, struct("slot", "last_attack"))).alias("now"),
    )
    counts_df = materialise(counts_df, "forecast-evidence")
    prior_counts_df = _sum_by(counts_df, ["step", "state"], ["hits", "cases"]).select(
        "step",
        "state",
        *[
            _scope_counts(Window.partitionBy(*_SCOPES[scope]), scope)
            for scope in ("overall", "pooled")
        ],
    )

    offset_seconds = (col("step") + 1) * slot_minutes * MINUTE
    rank_window = Window.partitionBy("step").orderBy(
        desc("attack_probability"), "dest_ip"
    )
    return (
        counts_df.filter(col("now").isNotNull())
        .withColumn("own", struct("hits", "cases"))
        .join(prior_counts_df, ["step", "state"])
        .withColumn("attack_probability", _smoothed_attack_rate(*_SCOPES))
        .select(
            "dest_ip",
            add_seconds("now.slot", offset_seconds).alias("window_start"),
            add_seconds("now.slot", offset_seconds + slot_minutes * MINUTE).alias(
                "window_end"
            ),
            "attack_probability",
            row_number().over(rank_window).cast("bigint").alias("place"),
            col("now.last_attack.slot").alias("last_attacked"),
            col("now.last_attack.attack_type").alias("last_attack_type"),
        )
    )


def back_test(
    slots_df: DataFrame,
    slot_minutes: int = 10,
    horizon: int = 6,
    period_minutes: int = 60,
) -> DataFrame:
    """Run a walk-forward backtest, forecasting each period from earlier periods only.

    ``brier_score`` is the mean squared error of the forecasts, and ``base_rate_brier_score`` that
    of a baseline that always predicts the historical attack rate. ``skill`` is the Brier skill
    score, the relative error reduction; a value at or below 0 means no improvement on the baseline.
    """
    period_seconds = period_minutes * MINUTE
    target_slot = add_seconds("slot", (col("step") + 1) * slot_minutes * MINUTE)
    # Avoid look-ahead bias: a forecast made before its period starts could not know all earlier
    # outcomes.
    is_scored = col("slot") >= col("period_start")
    group_keys = ["step", "state", "period_start"]

    def count_earlier_periods(scope: str) -> Column:
        window = Window.partitionBy(*_SCOPES[scope]).orderBy(
            unix_seconds("period_start")
        )
        return _scope_counts(window.rangeBetween(Window.unboundedPreceding, -1), scope)

    def brier_score(probability_col: str) -> Column:
        attacks = col("attacks")
        probability = col(probability_col)
        squared_errors = (
            attacks * (1 - probability) ** 2
            + (col("forecasts") - attacks) * probability**2
        )
        return F.sum(squared_errors) / F.sum("forecasts")

    server_counts_df = (
        _history(slots_df, slot_minutes, horizon)
        .filter(all_not_null("outcome"))
        .withColumn("due", target_slot)
        .withColumn("period_start", period_start(period_seconds, "due"))
        .groupBy("dest_ip", "state", "step", "period_start")
        .agg(
            count("*").alias("cases"),
            count_if("outcome").alias("hits"),
            count_if(is_scored).alias("forecasts"),
            count_if(is_scored & col("outcome")).alias("attacks"),
        )
        .select("*", count_earlier_periods("own"))
    )
    # Servers with the same historical counts get the same forecast, so they are scored together.
    counts_df = _sum_by(
        server_counts_df,
        [*group_keys, "own"],
        ["hits", "cases", "forecasts", "attacks"],
    )
    counts_df = materialise(counts_df, "back-test-evidence")
    prior_counts_df = _sum_by(counts_df, group_keys, ["hits", "cases"]).select(
        *group_keys, count_earlier_periods("overall"), count_earlier_periods("pooled")
    )
    return (
        counts_df.join(prior_counts_df, group_keys)
        .filter((col("overall.cases") > 0) & (col("forecasts") > 0))
        .withColumns(
            {
                "chance": _smoothed_attack_rate(*_SCOPES),
                "base_rate": _smoothed_attack_rate("overall"),
            }
        )
        .groupBy("period_start")
        .agg(
            F.sum("forecasts").alias("forecasts"),
            F.sum("attacks").alias("attacks"),
            brier_score("chance").alias("brier_score"),
            brier_score("base_rate").alias("base_rate_brier_score"),
        )
        .withColumn("skill", 1 - try_divide("brier_score", "base_rate_brier_score"))
    )


def overall_skill_score(scores_df: DataFrame) -> Column:
    """Return the Brier skill score over all periods of a :func:`back_test` as a scalar subquery."""
    score_cols = "brier_score", "base_rate_brier_score"
    total_errors = [F.sum(col("forecasts") * col(name)) for name in score_cols]
    return scores_df.agg(1 - try_divide(*total_errors)).scalar()


def _fill_missing_slots(observed_df: DataFrame, slot_seconds: int) -> DataFrame:
    """Fill the gaps after each server's observed slots with rows marked as not attacked.

    Repartitions explicitly because Spark would size the tasks by input rows, which may be far fewer
    than the exploded output rows.
    """
    start = unix_seconds("slot")
    end = F.max("last") + slot_seconds
    end_epoch_seconds, num_slots = (
        observed_df.groupBy("dest_ip")
        .agg(F.min(start).alias("first"), F.max(start).alias("last"))
        .agg(
            zeroifnull(end),
            zeroifnull(count("*") * (end - avg("first")) / slot_seconds),
        )
        .first()
    )
    parallelism = observed_df.sparkSession.sparkContext.defaultParallelism
    next_slot = lead("slot").over(Window.partitionBy("dest_ip").orderBy("slot"))
    fill_end = add_seconds(
        coalesce(next_slot, timestamp_seconds(lit(end_epoch_seconds))), -slot_seconds
    )
    is_observed = col("each") == col("slot")
    return (
        observed_df.repartition(
            max(parallelism, math.ceil(num_slots / _SLOTS_PER_TASK)), "dest_ip"
        )
        .withColumn("last", fill_end)
        .withColumn("each", explode(timestamp_sequence(slot_seconds, "slot", "last")))
        .select(
            "dest_ip",
            col("each").alias("slot"),
            (is_observed & col("attacked")).alias("attacked"),
            when(is_observed, col("attack_type")).alias("attack_type"),
        )
    )


def _history(slots_df: DataFrame, slot_minutes: int, horizon: int) -> DataFrame:
    """Return each server's ``state`` per slot, with the ``outcome`` at each ``step`` ahead."""
    server_window = Window.partitionBy("dest_ip").orderBy("slot")
    last_attack = F.max(when(col("attacked"), struct("slot", "attack_type"))).over(
        server_window
    )
    slots_since_attack = (
        timestamp_diff("MINUTE", "last_attack.slot", "slot") / slot_minutes
    )
    outcomes = array(
        *[lead("attacked", step + 1).over(server_window) for step in range(horizon)]
    )
    return (
        slots_df.withColumns({"last_attack": last_attack, "outcomes": outcomes})
        .withColumn(
            "state", least(slots_since_attack.cast("int"), lit(_LOOKBACK_SLOTS))
        )
        .select("*", posexplode("outcomes").alias("step", "outcome"))
    )


def _sum_by(df: DataFrame, keys: list[str], count_cols: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in count_cols])


def _scope_counts(window: WindowSpec, scope: str) -> Column:
    """Sum ``hits`` and ``cases`` over a window into a struct column named after ``scope``."""
    sums = [
        zeroifnull(F.sum(name).over(window)).alias(name) for name in ("hits", "cases")
    ]
    return struct(*sums).alias(scope)


def _smoothed_attack_rate(*scopes: str) -> Column:
    """Estimate the attack rate of the last scope, shrinking each scope towards the previous one."""
    estimate = lit(0.0)
    for scope in scopes:
        hits = col(scope)["hits"]
        cases = col(scope)["cases"]
        estimate = (hits + estimate * _PRIOR_WEIGHT) / (cases + _PRIOR_WEIGHT)
    return estimate
