"""Historical analysis of attack sources, techniques, timing and impact on server performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    median,
    row_number,
    stddev_samp,
    struct,
    when,
)

from floodgauge.functions.reshape import explode_rows, evaluate_once
from floodgauge.functions.stats import most_frequent, collect_sorted_set, total
from floodgauge.functions.times import (
    MINUTE,
    minute_start,
    add_seconds,
    seconds_between,
)
from floodgauge.functions.validity import is_valid_source
from floodgauge.functions.values import null_if_blank, all_not_null
from floodgauge.operators import cleaning
from floodgauge.operators.counting import count_by
from floodgauge.operators.percentiles import exact_percentiles, value_counts
from floodgauge.operators.ranking import top_n_rows
from floodgauge.operators.schedule import join_time_windows
from floodgauge.operators.timeline import sessionize
from floodgauge.session import materialise
from floodgauge.thresholds import DOCUMENTED_THRESHOLDS, Thresholds

SUMMARISED_COLUMNS = ("packet_size", "response_time_ms", "bytes_received", "ttl")


def attack_patterns(log: DataFrame) -> DataFrame:
    """Summarise each attack type: volume, source and target counts, peak, top source and target.

    A single grouping-sets aggregation counts records by source, by target and by minute. Each
    resulting row contributes to the metrics of its own grouping set.
    """
    records = cleaning.clean_records(log).select(
        when(col("is_attack"), col("attack_type")).alias("attack_type"),
        "source_ip",
        "dest_ip",
        minute_start(),
        "ts",
    )
    dimensions = ["source_ip", "dest_ip", "minute_start"]
    counts_df = records.groupingSets(
        [["attack_type", dimension] for dimension in dimensions],
        "attack_type",
        *dimensions,
    ).agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per_minute_count = when(col("minute_start").isNotNull(), col("n"))
    type_stats_df = counts_df.groupBy("attack_type").agg(
        F.sum(per_minute_count).alias("records"),
        F.count("source_ip").alias("sources"),
        F.count("dest_ip").alias("targets"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        most_frequent("minute_start", "n").alias("peak_minute"),
        F.max(per_minute_count).alias("peak_records"),
        most_frequent("source_ip", "n").alias("top_source"),
        most_frequent("dest_ip", "n").alias("top_target"),
    )
    percent = col("records") * 100 / F.sum("records").over(Window.partitionBy())
    return type_stats_df.select(
        "attack_type",
        "records",
        percent.alias("percent_of_traffic"),
        *type_stats_df.columns[2:],
    ).filter(col("attack_type").isNotNull())


def top_attackers(log: DataFrame, count: int = 100) -> DataFrame:
    """Return the sources with the most clean attack records, with attack statistics for each."""
    records = cleaning.clean_records(log.filter("is_attack")).select(
        "*", minute_start()
    )
    dimensions = ["dest_ip", "dest_port", "attack_type", "minute_start"]
    counts_df = records.groupingSets(
        [["source_ip", dimension] for dimension in dimensions], "source_ip", *dimensions
    ).agg(
        F.count("*").alias("n"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    is_minute_row = col("minute_start").isNotNull()
    source_stats_df = counts_df.groupBy("source_ip").agg(
        total(when(is_minute_row, col("n"))).alias("records"),
        total(when(is_minute_row, col("bytes_sent"))).alias("bytes_sent"),
        F.count("dest_ip").alias("targets"),
        F.count("dest_port").alias("ports"),
        collect_sorted_set("attack_type").alias("attack_types"),
        F.max(when(is_minute_row, col("n"))).alias("peak_per_minute"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    sort_order = [desc("records"), asc("source_ip")]
    return top_n_rows(source_stats_df, sort_order, count)


def top_attackers_by_type(log: DataFrame, count: int = 10) -> DataFrame:
    """Return the top sources of each attack type, with their share of that type's rows.

    The ranking is the only window function over the counts, so each task can apply the limit
    before the shuffle.
    """
    counts_df = (
        log.filter(
            col("is_attack")
            & null_if_blank("attack_type").isNotNull()
            & is_valid_source()
        )
        .groupBy("attack_type", "source_ip")
        .agg(F.count("*").alias("records"))
    )
    totals_df = counts_df.groupBy("attack_type").agg(F.sum("records").alias("of_type"))
    rank_window = Window.partitionBy("attack_type").orderBy(
        desc("records"), "source_ip"
    )
    return (
        counts_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .join(totals_df, "attack_type")
        .select(
            "attack_type",
            col("place").cast("bigint"),
            "source_ip",
            "records",
            (col("records") / col("of_type")).alias("share_of_type"),
        )
    )


def port_scanners(
    log: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Return sources that exceed the distinct port threshold over the whole log.

    Counting over the whole log also catches slow scans. ``longest_run`` is the length of the
    longest run of consecutive ports, which distinguishes a sequential scan from a flood on random
    ports.
    """
    valid_df = cleaning.rows_with_valid_time_and_source(
        log.filter(all_not_null("dest_port"))
    ).select("*", minute_start())
    port_keys = ["source_ip", "dest_port", "minute_start"]
    target_keys = ["source_ip", "dest_ip"]
    counts_df = materialise(
        valid_df.groupingSets([port_keys, target_keys], *port_keys, "dest_ip").count(),
        "port-counts",
    )
    port_minutes_df = counts_df.filter(all_not_null("dest_port"))
    # Gaps and islands: port minus rank is constant across consecutive ports. The rank is applied
    # after aggregating to one row per source and port.
    rank = row_number().over(Window.partitionBy("source_ip").orderBy("dest_port"))
    scanners_df = (
        port_minutes_df.groupBy("source_ip", "dest_port")
        .agg(F.sum("count").alias("records"))
        .withColumn("run", col("dest_port") - rank)
        .withColumn("in_run", F.count("*").over(Window.partitionBy("source_ip", "run")))
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("ports"),
            F.min("dest_port").alias("lowest_port"),
            F.max("dest_port").alias("highest_port"),
            F.sum("records").alias("records"),
            F.max("in_run").alias("longest_run"),
        )
        .filter(col("ports") > thresholds.ports)
    )
    targets_df = counts_df.groupBy("source_ip").agg(F.count("dest_ip").alias("targets"))
    peaks_df = (
        count_by(port_minutes_df, ["source_ip", "minute_start"], "ports")
        .groupBy("source_ip")
        .agg(F.max("ports").alias("peak_ports_per_minute"))
    )
    return (
        scanners_df.join(targets_df, "source_ip")
        .join(peaks_df, "source_ip")
        .select(
            *scanners_df.columns[:-1], "targets", "peak_ports_per_minute", "longest_run"
        )
    )


def discover_attack_windows(
    log: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Find runs of consecutive minutes whose volume exceeds ``spike_factor`` times the median.

    Labels are used only to describe the windows, never to detect them. The first aggregation
    reduces the log to one row per minute and attack type, regardless of its size.
    """
    counts_df = (
        cleaning.rows_with_valid_time(log)
        .groupBy(minute_start(), "attack_type")
        .agg(F.count("*").alias("records"), count_if("is_attack").alias("attacks"))
    )
    minutes_df = counts_df.groupBy("minute_start").agg(
        F.sum("records").alias("volume"),
        collect_list(struct("attack_type", "records", "attacks")).alias("types"),
    )
    spikes_df = (
        minutes_df.withColumn("normal", median("volume").over(Window.partitionBy()))
        .filter(col("volume") > col("normal") * thresholds.spike_factor)
        .withColumn("first_ts", col("minute_start"))
        .withColumn("last_ts", add_seconds("minute_start", MINUTE))
    )
    agg_exprs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("records").alias("records"),
        F.max("volume").alias("volume"),
        F.sum("attacks").alias("attacks"),
    ]
    return (
        sessionize(spikes_df, [], gap_seconds=0)
        .select("*", inline("types"))
        .groupBy("session_no", "attack_type")
        .agg(*agg_exprs)
        .groupBy("session_no")
        .agg(*agg_exprs, most_frequent("attack_type", "records").alias("leading_type"))
        .select(
            col("first_ts").alias("window_start"),
            col("last_ts").alias("window_end"),
            "records",
            col("volume").alias("peak_records"),
            (col("attacks") / col("records")).alias("attack_share"),
            "leading_type",
        )
    )


def stats_by_attack_type(
    log: DataFrame, columns: Sequence[str] = SUMMARISED_COLUMNS
) -> DataFrame:
    """Compute min, max, mean, stddev and exact percentiles of ``columns`` per attack type."""
    keys = ["attack_type", "column_name"]
    unpivoted_df = cleaning.clean_records(log).select(
        coalesce("attack_type", lit("none")).alias("attack_type"),
        explode_rows(
            {"column_name": name, "value": col(name).cast("double")} for name in columns
        ),
    )
    stats_df = unpivoted_df.groupBy(*keys).agg(
        F.count("value").alias("filled"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    percentiles_df = exact_percentiles(
        value_counts(unpivoted_df, keys), keys, {"p50": 0.5, "p95": 0.95}
    )
    return stats_df.join(percentiles_df, keys, "left")


def window_performance(
    log: DataFrame, schedule: DataFrame, lead_minutes: int = 10
) -> DataFrame:
    """Compute throughput, latency and error counts just before and during each scheduled attack."""
    keys = ["window_id", "phase"]
    start, end = col("starts_at"), col("ends_at")
    lead_start = add_seconds(start, -lead_minutes * MINUTE)
    phases_df = schedule.select(
        "window_id",
        explode_rows(
            [
                {"phase": "before", "starts_at": lead_start, "ends_at": start},
                {"phase": "during", "starts_at": start, "ends_at": end},
            ]
        ),
    )
    records = join_time_windows(cleaning.clean_records(log), phases_df).select(
        *keys, "status_code", evaluate_once(value=col("response_time_ms"))
    )
    load_df = records.groupBy(*keys).agg(
        F.count("*").alias("records"),
        count_if(col("value").isNull()).alias("unanswered_records"),
        count_if(col("status_code").between(500, 599)).alias("server_errors"),
        avg("value").alias("mean_ms"),
    )
    latency_df = exact_percentiles(
        value_counts(records, keys), keys, {"p50_ms": 0.5, "p99_ms": 0.99}
    )
    throughput = when(start < end, col("records") / seconds_between(start, end))
    return (
        phases_df.join(load_df.join(latency_df, keys, "left"), keys, "left")
        .fillna(0, ["records", "unanswered_records", "server_errors"])
        .select(
            *keys,
            "records",
            throughput.alias("records_per_second"),
            "unanswered_records",
            "server_errors",
            "mean_ms",
            "p50_ms",
            "p99_ms",
        )
    )
