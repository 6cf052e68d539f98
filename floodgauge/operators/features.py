"""Feature engineering for attack detection models. Each feature function takes clean records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log,
    percentile,
    try_divide,
    unix_seconds,
    when,
)

from floodgauge.functions.stats import (
    entropy_bits,
    combine_square_sums,
    most_frequent,
    sample_std,
    fraction_where,
    collect_sorted_set,
    split_square,
    total,
)
from floodgauge.functions.times import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    minute_start,
    seconds_between,
    window_start,
)
from floodgauge.functions.values import all_not_null
from floodgauge.operators.baseline import requests_per_minute
from floodgauge.operators.counting import count_by
from floodgauge.operators.running import trailing_sums

# Packet size bands in bytes, with inclusive bounds.
SIZE_BANDS = {
    "tiny": (0, 99),
    "small": (100, 499),
    "medium": (500, 1500),
    "big": (1501, 2000),
    "huge": (2001, 65535),
}
# Lower bounds of the registered and dynamic port ranges.
FIRST_REGISTERED_PORT = 1024
FIRST_DYNAMIC_PORT = 49152
FLAG_SHARES = {
    "syn_share": "SYN",
    "ack_share": "ACK",
    "psh_ack_share": "PSH,ACK",
    "fin_ack_share": "FIN,ACK",
}
DATASET_FEATURES = (
    "requests",
    "rate_change",
    "is_new_source",
    "distinct_ports",
    "port_entropy",
    "size_mean",
    "size_std",
    "udp_share",
    "syn_share",
)


def request_rates(records: DataFrame) -> DataFrame:
    """Compute trailing 1s, 1m and 1h request counts and inter-arrival time per source and ``ts``."""
    windows = {
        f"requests_{window_seconds}s": (lit(1), window_seconds)
        for window_seconds in (1, MINUTE, HOUR)
    }
    return trailing_sums(records, "source_ip", windows).select(
        "source_ip",
        "ts",
        *windows,
        seconds_between("previous_ts", "ts").alias("seconds_since_last"),
        col("previous_ts").isNull().alias("is_new_source"),
    )


def _size_sum_inputs() -> dict[str, Column]:
    """Return the expressions whose sums :func:`_size_mean_and_std` requires."""
    size = col("packet_size")
    non_null_indicator = size.isNotNull().cast("bigint")
    return {
        "sizes": non_null_indicator,
        "size_sum": size,
        **split_square("packet_size"),
    }


def _size_mean_and_std() -> list[Column]:
    return [
        try_divide("size_sum", "sizes").alias("size_mean"),
        sample_std("sizes", "size_sum", combine_square_sums()).alias("size_std"),
    ]


def rolling_packet_size(
    records: DataFrame, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute the rolling mean and standard deviation of packet size per source and timestamp."""
    sum_specs = {
        name: (expr, window_seconds) for name, expr in _size_sum_inputs().items()
    }
    return trailing_sums(records, "source_ip", sum_specs).select(
        "source_ip", "ts", "sizes", *_size_mean_and_std()
    )


def port_entropy(records: DataFrame) -> DataFrame:
    """Compute the entropy of destination ports per source and five-minute window."""
    return (
        records.filter(col("dest_port").isNotNull())
        .groupBy("source_ip", window_start(), "dest_port")
        .agg(F.count("*").alias("n"))
        .groupBy("source_ip", "window_start")
        .agg(
            F.sum("n").alias("requests"),
            F.count("*").alias("ports"),
            entropy_bits(col("n")).alias("port_entropy"),
            most_frequent("dest_port", "n").alias("top_port"),
        )
    )


def port_rarity(records: DataFrame) -> DataFrame:
    """Compute the rarity of (source port range, destination port) pairs per source and minute.

    A pair's rarity is its log inverse frequency: ln(total records / records with that pair).
    """
    source_port = col("source_port")
    port_range = when(source_port < FIRST_REGISTERED_PORT, 0).when(
        source_port < FIRST_DYNAMIC_PORT, 1
    )
    source_pair_counts = (
        records.filter(all_not_null("source_port", "dest_port"))
        .groupBy(
            "source_ip",
            minute_start(),
            "dest_port",
            port_range.otherwise(2).alias("range"),
        )
        .agg(F.count("*").alias("n"))
    )
    # This table is bounded at three ranges times the number of ports.
    pair_totals = source_pair_counts.groupBy("dest_port", "range").agg(
        F.sum("n").alias("of_pair")
    )
    rarity = log(F.sum("of_pair").over(Window.partitionBy()) / col("of_pair"))
    return (
        source_pair_counts.join(
            pair_totals.withColumn("rarity", rarity), ["dest_port", "range"]
        )
        .groupBy("source_ip", "minute_start")
        .agg(
            F.sum("n").alias("requests"),
            (F.sum(col("n") * col("rarity")) / F.sum("n")).alias("mean_rarity"),
            F.max("rarity").alias("max_rarity"),
        )
    )


def packet_size_distribution(records: DataFrame) -> DataFrame:
    """Compute packet counts by size band and the exact median size per source and minute.

    The median uses a frequency table of sizes; clean records have under 65,536 distinct sizes.
    """
    size, count = col("packet_size"), col("count")
    band_counts = {
        band: total(when(size.between(*bounds), count))
        for band, bounds in SIZE_BANDS.items()
    }
    return (
        count_by(records, ["source_ip", minute_start(), "packet_size"], "count")
        .groupBy("source_ip", "minute_start")
        .agg(
            F.sum(count).alias("packets"),
            *[packet_count.alias(band) for band, packet_count in band_counts.items()],
            percentile(size, 0.5, count).alias("median_size"),
        )
    )


def protocol_flag_ratios(records: DataFrame) -> DataFrame:
    """Compute protocol and TCP flag ratios and the distinct flag patterns per source and minute."""
    flags = col("flags")
    protocol = col("protocol")
    return records.groupBy("source_ip", minute_start()).agg(
        F.count("*").alias("requests"),
        fraction_where(protocol == "TCP").alias("tcp_share"),
        fraction_where(protocol == "UDP").alias("udp_share"),
        *[
            fraction_where(flags == value).alias(name)
            for name, value in FLAG_SHARES.items()
        ],
        fraction_where(flags.isNull()).alias("no_flag_share"),
        collect_sorted_set(flags).alias("flag_patterns"),
    )


def _lagged_requests(lag_minutes: int) -> Column:
    """Return the source's ``requests`` from ``lag_minutes`` clock minutes earlier, or 0 if none."""
    offset_seconds = -lag_minutes * MINUTE
    source_window = Window.partitionBy("source_ip").orderBy(
        unix_seconds("minute_start")
    )
    return coalesce(
        F.max("requests").over(
            source_window.rangeBetween(offset_seconds, offset_seconds)
        ),
        lit(0),
    )


def rate_acceleration(records: DataFrame) -> DataFrame:
    """Compute the first and second differences of each source's requests per minute."""
    current = col("requests")
    lag_1 = _lagged_requests(1)
    lag_2 = _lagged_requests(2)
    return requests_per_minute(records).withColumns(
        {"rate_change": current - lag_1, "acceleration": current - 2 * lag_1 + lag_2}
    )


def build_labelled_features(records: DataFrame) -> DataFrame:
    """Build the majority label and dataset features per source and minute from labelled records."""
    per_port = records.groupBy("source_ip", minute_start(), "dest_port").agg(
        F.count("*").alias("requests"),
        count_if("is_attack").alias("attacks"),
        count_if(col("protocol") == "UDP").alias("udp"),
        count_if(col("flags") == "SYN").alias("syn"),
        *[total(expr).alias(name) for name, expr in _size_sum_inputs().items()],
    )
    requests = col("requests")
    per_minute = per_port.groupBy("source_ip", "minute_start").agg(
        *[F.sum(name).alias(name) for name in per_port.columns[3:]],
        F.count("dest_port").alias("distinct_ports"),
        entropy_bits(when(col("dest_port").isNotNull(), requests)).alias(
            "port_entropy"
        ),
    )
    first_minute = F.min("minute_start").over(Window.partitionBy("source_ip"))
    return per_minute.select(
        "source_ip",
        "minute_start",
        (col("attacks") * 2 > requests).alias("attack_label"),
        "requests",
        (requests - _lagged_requests(1)).alias("rate_change"),
        (col("minute_start") == first_minute).alias("is_new_source"),
        "distinct_ports",
        "port_entropy",
        *_size_mean_and_std(),
        (col("udp") / requests).alias("udp_share"),
        (col("syn") / requests).alias("syn_share"),
    )
