"""Correlation of attack indicators across sources, rules and servers.

``log`` is the raw traffic log; ``alerts`` are typed alerts with one row per message.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    countDistinct,
    count_if,
    greatest,
    least,
    lit,
    product,
    size,
)

from floodgauge.functions import rules
from floodgauge.functions.stats import collect_sorted_set
from floodgauge.functions.times import minute_start, window_start
from floodgauge.functions.validity import has_valid_time_and_source
from floodgauge.functions.values import all_not_null
from floodgauge.operators import cleaning
from floodgauge.operators.components import connected_components
from floodgauge.operators.schedule import with_service
from floodgauge.session import materialise


def correlate_by_country(log: DataFrame, min_sources: int = 3) -> DataFrame:
    """Find countries and five-minute windows where multiple sources match an attack signature."""
    matches_signature = reduce(or_, rules.signature_conditions().values())
    return (
        cleaning.rows_with_valid_time_and_source(log)
        .filter(col("country").isNotNull())
        .groupBy(window_start(), "country", "source_ip")
        .agg(count_if(matches_signature).alias("matches"))
        .groupBy("window_start", "country")
        .agg(
            count_if(col("matches") > 0).alias("suspect_sources"),
            F.sum("matches").alias("suspect_records"),
            count("*").alias("all_sources"),
        )
        .filter(col("suspect_sources") >= min_sources)
    )


def correlate_by_alert_type(alerts: DataFrame, min_sources: int = 3) -> DataFrame:
    """Find alert types triggered by at least ``min_sources`` sources in a five-minute window."""
    return (
        alerts.filter(has_valid_time_and_source())
        .groupBy(window_start(), "alert_type")
        .agg(
            countDistinct("source_ip").alias("sources"),
            count("*").alias("alerts"),
            countDistinct("dest_ip").alias("targets"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(col("sources") >= min_sources)
    )


def correlate_by_target(
    log: DataFrame, services: DataFrame, min_sources: int = 5
) -> DataFrame:
    """Find server ports hit by at least ``min_sources`` sources in a minute, with their service."""
    key_columns = ["minute_start", "dest_ip", "dest_port"]
    target_counts = (
        cleaning.rows_with_valid_time_and_source(log)
        .filter(all_not_null("dest_ip", "dest_port"))
        .groupBy(minute_start(), "dest_ip", "dest_port")
        .agg(
            countDistinct("source_ip").alias("sources"),
            count("*").alias("records"),
            count_if(col("response_time_ms").isNull()).alias("unanswered_records"),
        )
        .filter(col("sources") >= min_sources)
    )
    return with_service(target_counts, services).select(
        *key_columns, "service", "sources", "records", "unanswered_records"
    )


def find_coordinated_groups(alerts: DataFrame) -> DataFrame:
    """Find likely botnets as connected components of sources that attack together.

    Sources are linked when they trigger the same alert type on the same server port in the same
    minute. Linking each source to the minimum source IP of that event yields the same components
    as linking all pairs. The group ID is the minimum source IP in the component.
    """
    event_keys = ["alert_type", "dest_ip", "dest_port", "minute_start"]
    participants = (
        alerts.filter(has_valid_time_and_source())
        .filter(all_not_null("dest_ip", "dest_port"))
        .select("source_ip", "alert_type", "dest_ip", "dest_port", minute_start())
        .distinct()
    )
    participants = materialise(participants, "occasions")
    hubs = materialise(
        participants.groupBy(*event_keys).agg(F.min("source_ip").alias("b")), "hubs"
    )
    edges = (
        participants.join(hubs, event_keys)
        .select(col("source_ip").alias("a"), "b")
        .distinct()
    )
    return connected_components(edges).toDF("source_ip", "group_id", "group_size")


def assign_alert_tiers(alerts: DataFrame) -> DataFrame:
    """Assign each parsed alert a response tier: IMMEDIATE, WARNING or INFO."""
    output_columns = [
        "message_id",
        "detected_at",
        "alert_type",
        "severity",
        "source_ip",
    ]
    return alerts.select(*output_columns, rules.response_tier().alias("tier"))


def combined_confidence(alerts: DataFrame) -> DataFrame:
    """Compute the probability that at least one triggered rule is correct, per source and minute.

    Each alert type counts once, at its maximum confidence, so repeated alerts do not inflate it.
    """
    false_positive_probability = 1 - least(greatest("confidence", lit(0.0)), lit(1.0))
    return (
        alerts.filter(has_valid_time_and_source())
        .groupBy("source_ip", minute_start(), "alert_type")
        .agg(count("*").alias("alerts"), F.max("confidence").alias("confidence"))
        .groupBy("source_ip", "minute_start")
        .agg(
            F.sum("alerts").alias("alerts"),
            collect_sorted_set("alert_type").alias("alert_types"),
            size(collect_set(rules.detection_layer())).cast("bigint").alias("layers"),
            (1 - product(false_positive_probability)).alias("combined_confidence"),
        )
    )
