"""Individual detection rules over the raw log, each returning alerts with supporting evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    lit,
    try_divide,
)

from floodgauge.functions import rules
from floodgauge.functions.times import MINUTE, minute_start, window_start
from floodgauge.functions.values import all_not_null
from floodgauge.operators import cleaning
from floodgauge.operators.running import (
    session_counts,
    trailing_distinct,
    trailing_sums,
)
from floodgauge.operators.schedule import with_known_window
from floodgauge.operators.timeline import filter_initial_window
from floodgauge.session import materialise
from floodgauge.thresholds import CODED_THRESHOLDS, DOCUMENTED_THRESHOLDS, Thresholds

WEB_PORTS = (80, 443, 8080, 8443)
# DNS and NTP, the services that answer a small request with a large response.
REFLECTOR_PORTS = (53, 123)
# TCP flags that only occur once a handshake has completed.
ESTABLISHED_FLAGS = ("ACK", "PSH,ACK", "FIN,ACK")


def detect_high_request_rate(
    log: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Find each timestamp at which a source exceeds the request threshold in the trailing minute."""
    rates = trailing_sums(
        cleaning.rows_with_valid_time_and_source(log),
        "source_ip",
        {"requests_60s": (lit(1), MINUTE)},
    )
    return rates.filter(col("requests_60s") > thresholds.requests).select(
        "source_ip",
        "ts",
        "requests_60s",
        col("rows_at_ts").alias("alerts"),
        *rules.HIGH_REQUEST_RATE.rating(),
    )


def detect_sustained_activity(
    log: DataFrame, thresholds: Thresholds = CODED_THRESHOLDS
) -> DataFrame:
    """Find each timestamp at which a source exceeds the request threshold within its session.

    A session ends after a minute of inactivity, which reproduces the live detector's counter in
    event time. Unlike the trailing window, this also catches slow but continuous senders.
    """
    counts = session_counts(
        cleaning.rows_with_valid_time_and_source(log),
        "source_ip",
        MINUTE,
        "session_requests",
    )
    return counts.filter(col("session_requests") > thresholds.requests).select(
        "source_ip",
        "ts",
        "session_requests",
        col("rows_at_ts").alias("alerts"),
        *rules.HIGH_REQUEST_RATE.rating(),
    )


def detect_port_scans(
    log: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Find each timestamp at which a source exceeds the port threshold in the trailing minute."""
    traffic = cleaning.rows_with_valid_time_and_source(log)
    scans = trailing_distinct(
        traffic, "source_ip", "dest_port", MINUTE, "ports_60s", thresholds.ports
    )
    return scans.select("source_ip", "ts", "ports_60s", *rules.PORT_SCAN.rating())


def detect_new_source_bursts(
    log: DataFrame, profiles: DataFrame, thresholds: Thresholds = DOCUMENTED_THRESHOLDS
) -> DataFrame:
    """Find sources with no stored profile that exceed the threshold in their first 60 seconds."""
    traffic = cleaning.rows_with_valid_time_and_source(log)
    threshold = thresholds.new_source_requests
    # Prefilter on total row count, which is an upper bound on a source's first-minute count.
    candidates = (
        traffic.groupBy("source_ip")
        .agg(F.min("ts").alias("first_ts"), count("*").alias("rows"))
        .filter(col("rows") > threshold)
        .join(profiles, "source_ip", "left_anti")
    )
    return (
        filter_initial_window(traffic, materialise(candidates, "new-sources"))
        .groupBy("source_ip", "first_ts")
        .agg(count("*").alias("requests"), countDistinct("dest_ip").alias("targets"))
        .filter(col("requests") > threshold)
        .select("*", *rules.NEW_IP_ATTACK.rating())
    )


def match_signatures(log: DataFrame) -> DataFrame:
    """Return one alert per row and matching signature, even if the timestamp or source is invalid."""
    record_columns = [
        "ts",
        "source_ip",
        "dest_ip",
        "protocol",
        "source_port",
        "dest_port",
        "packet_size",
    ]
    return (
        cleaning.normalised_rows(log)
        .select(*record_columns, inline(array(*rules.signature_alerts())))
        .filter(col("alert_type").isNotNull())
        .drop("metric")
    )


def match_known_windows(log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one alert per row that falls within a scheduled attack window."""
    return (
        with_known_window(cleaning.rows_with_valid_time(log), schedule)
        .filter(col("window_id").isNotNull())
        .select(
            "ts",
            "source_ip",
            "dest_ip",
            "window_id",
            col("known_alert_type").alias("alert_type"),
            *rules.KNOWN_WINDOW.rating(),
        )
    )


def detect_slowloris(
    log: DataFrame, threshold: int = 10, stall_timeout_ms: float = 30_000
) -> DataFrame:
    """Find sources with over ``threshold`` incomplete web requests to one server in five minutes."""
    response_time = col("response_time_ms")
    is_incomplete = col("status_code").isNull() & (
        response_time.isNull() | (response_time >= stall_timeout_ms)
    )
    return (
        cleaning.rows_with_valid_time_and_source(
            log.filter(col("dest_port").isin(*WEB_PORTS))
        )
        .filter(all_not_null("dest_ip", "http_method"))
        .groupBy("source_ip", "dest_ip", window_start())
        .agg(
            count("*").alias("web_requests"),
            count_if(is_incomplete).alias("incomplete_requests"),
        )
        .filter(col("incomplete_requests") > threshold)
        .withColumn(
            "incomplete_share", col("incomplete_requests") / col("web_requests")
        )
    )


def detect_high_syn_ratio(
    log: DataFrame, min_packets: int = 10, threshold: float = 0.8
) -> DataFrame:
    """Find sources and minutes where SYN / (SYN + established packets) exceeds ``threshold``."""
    syn_packets = col("syn_packets")
    completed_packets = col("completed_packets")
    return (
        cleaning.rows_with_valid_time_and_source(log.filter(col("protocol") == "TCP"))
        .groupBy("source_ip", minute_start())
        .agg(
            count_if(col("flags") == "SYN").alias("syn_packets"),
            count_if(col("flags").isin(*ESTABLISHED_FLAGS)).alias("completed_packets"),
        )
        .withColumn(
            "syn_share", try_divide(syn_packets, syn_packets + completed_packets)
        )
        .filter((syn_packets >= min_packets) & (col("syn_share") > threshold))
    )


def detect_http_floods(log: DataFrame, threshold: int = 20) -> DataFrame:
    """Find sources and minutes with over ``threshold`` web requests and at most one user agent.

    Null user agents are ignored. Comparing the minimum and maximum user agent avoids collecting
    the set of distinct values.
    """
    return (
        cleaning.rows_with_valid_time_and_source(
            log.filter(rules.signature_conditions()[rules.HTTP_FLOOD])
        )
        .groupBy("source_ip", minute_start())
        .agg(
            count("*").alias("requests"),
            count_if(col("user_agent").isNull()).alias("missing_agents"),
            F.min("user_agent").alias("user_agent"),
            F.max("user_agent").alias("greatest_agent"),
        )
        .filter(col("requests") > threshold)
        .filter(col("user_agent").eqNullSafe(col("greatest_agent")))
        .drop("greatest_agent")
    )


def detect_amplification(log: DataFrame, threshold: int = 10) -> DataFrame:
    """Find sources and minutes whose DNS and NTP received-to-sent byte ratio exceeds ``threshold``."""
    is_reflector_traffic = (col("protocol") == "UDP") & (
        col("source_port").isin(*REFLECTOR_PORTS)
        | col("dest_port").isin(*REFLECTOR_PORTS)
    )
    sent = col("bytes_sent")
    received = col("bytes_received")
    return (
        cleaning.rows_with_valid_time_and_source(
            log.filter(is_reflector_traffic & sent.isNotNull() & received.isNotNull())
        )
        .groupBy("source_ip", minute_start())
        .agg(
            count("*").alias("records"),
            F.sum(sent).alias("bytes_sent"),
            F.sum(received).alias("bytes_received"),
        )
        .filter((sent > 0) & (received > sent * threshold))
        .withColumn("amplification", received / sent)
    )
