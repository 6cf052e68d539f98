"""Attribution of attacks to threat actors.

An incident is a session of one attack type against one server, ended by an inactivity gap. Two
incidents are linked if their sources overlap sufficiently, or if both are distributed, start at
about the same time and have the same attack type and origin (one dominant country, or mixed).
Actors are the connected components of the resulting incident graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    countDistinct,
    desc,
    lit,
    when,
    xxhash64,
)

from floodgauge.functions.stats import most_frequent
from floodgauge.functions.times import (
    FIVE_MINUTES,
    MINUTE,
    period_start,
    format_timestamp,
)
from floodgauge.functions.values import all_not_null
from floodgauge.operators import cleaning
from floodgauge.operators.components import connected_components
from floodgauge.operators.timeline import sessionize
from floodgauge.session import materialise

# Smaller incidents, such as single-source scans, start at the same time by chance too often.
_MIN_DISTRIBUTED_SOURCES = 5


def attribute_attacks(
    log: DataFrame,
    alerts: DataFrame,
    gap_minutes: int = 10,
    min_overlap: float = 0.1,
    min_origin_share: float = 0.8,
) -> DataFrame:
    """Return one row per incident with its ``actor_id``, the ID of that actor's first incident.

    ``alerted_share`` is the fraction of an incident's sources that also appear in ``alerts`` from
    another site. It distinguishes a known botnet from spoofed or previously unseen addresses.
    """
    incident_sources_df = materialise(
        _count_incident_source_rows(log, gap_minutes * MINUTE), "participation"
    )
    incidents_df = materialise(
        _summarize_incidents(incident_sources_df, alerts), "incidents"
    )
    edges_df = (
        incidents_df.selectExpr("incident_id AS a", "incident_id AS b")
        .unionByName(_link_by_shared_sources(incident_sources_df, min_overlap))
        .unionByName(_link_by_start_time(incidents_df, min_origin_share))
    )
    actors_df = connected_components(edges_df).toDF(
        "incident_id", "actor_id", "actor_incidents"
    )
    return incidents_df.join(actors_df, "incident_id")


def _count_incident_source_rows(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize attack rows into incidents and count them by time bucket, source and country."""
    session_keys = ["attack_type", "dest_ip"]
    activity_df = (
        cleaning.rows_with_valid_time_and_source(log.filter("is_attack"))
        .filter(all_not_null(*session_keys))
        .groupBy(
            *session_keys,
            period_start(gap_seconds).alias("period"),
            "source_ip",
            "country",
        )
        .agg(
            count("*").alias("records"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    spans_df = activity_df.groupBy(*session_keys, "period").agg(
        F.min("first").alias("first_ts"), F.max("last").alias("last_ts")
    )
    incident_start = F.min("first_ts").over(
        Window.partitionBy(*session_keys, "session_no")
    )
    periods_df = sessionize(spans_df, session_keys, gap_seconds).select(
        *session_keys,
        "period",
        concat_ws("/", format_timestamp(incident_start), *session_keys).alias(
            "incident_id"
        ),
    )
    return activity_df.join(periods_df, [*session_keys, "period"]).drop("period")


def _summarize_incidents(
    incident_sources_df: DataFrame, alerts: DataFrame
) -> DataFrame:
    alerted_df = (
        alerts.select("source_ip").distinct().withColumn("alerted_ip", col("source_ip"))
    )
    stats_df = (
        incident_sources_df.join(alerted_df, "source_ip", "left")
        .groupBy("incident_id", "attack_type", "dest_ip")
        .agg(
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
            F.sum("records").alias("records"),
            countDistinct("source_ip").alias("sources"),
            (countDistinct("alerted_ip") / countDistinct("source_ip")).alias(
                "alerted_share"
            ),
        )
    )
    geolocated_sources = when(col("country").isNotNull(), col("sources"))
    origin_df = (
        incident_sources_df.groupBy("incident_id", "country")
        .agg(countDistinct("source_ip").alias("sources"))
        .groupBy("incident_id")
        .agg(
            most_frequent("country", "sources").alias("origin"),
            (F.max(geolocated_sources) / F.sum(geolocated_sources)).alias(
                "origin_share"
            ),
        )
    )
    return stats_df.join(origin_df, "incident_id")


def _link_by_shared_sources(
    incident_sources_df: DataFrame, min_overlap: float
) -> DataFrame:
    """Return edges connecting incidents that share ``min_overlap`` of the larger one's sources.

    Incidents with identical source sets are deduplicated by a 128-bit hash before comparison.
    Incidents small enough to match on one shared source are linked to the first such incident for
    each source instead of pairwise.
    """
    members_df = materialise(
        incident_sources_df.select("incident_id", "source_ip").distinct(), "members"
    )
    set_hashes = [bit_xor(xxhash64(lit(seed), "source_ip")) for seed in range(2)]
    source_sets_df = (
        members_df.groupBy("incident_id")
        .agg(count("*").alias("sources"), array(*set_hashes).alias("digest"))
        .withColumn("needed", col("sources") * min_overlap)
        .filter("sources >= needed")
    )
    source_sets_df = materialise(source_sets_df, "source-sets")
    canonical_df = source_sets_df.groupBy("digest", "needed").agg(
        F.min("incident_id").alias("a")
    )
    duplicate_edges_df = source_sets_df.join(canonical_df, ["digest", "needed"]).select(
        "a", col("incident_id").alias("b")
    )
    postings_df = members_df.toDF("a", "source_ip").join(
        canonical_df.drop("digest"), "a"
    )
    postings_df = materialise(postings_df, "postings")
    small_incidents_df = postings_df.filter("needed <= 1")
    hubs_df = small_incidents_df.groupBy("source_ip").agg(F.min("a").alias("b"))
    return duplicate_edges_df.union(
        small_incidents_df.join(hubs_df, "source_ip").select("a", "b")
    ).union(_find_overlapping_pairs(postings_df))


def _find_overlapping_pairs(postings_df: DataFrame) -> DataFrame:
    """Return incident pairs whose overlap meets the larger one's ``needed``, where that exceeds 1.

    Uses prefix filtering: in both incidents of a matching pair, at least ``needed`` sources are at
    least as frequent as the rarest shared source. Only sources that satisfy this bound are joined,
    so a single high-frequency source generates no candidate pairs.
    """
    source_frequency_df = postings_df.groupBy("source_ip").agg(
        count("*").alias("incidents")
    )
    postings_with_frequency_df = postings_df.join(source_frequency_df, "source_ip")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("a").orderBy(desc("incidents"))
    )
    max_frequency_df = (
        postings_with_frequency_df.groupBy("a", "needed", "incidents")
        .count()
        .withColumn("as_busy", cumulative_count)
        .filter("as_busy >= needed")
        .groupBy("a")
        .agg(F.max("incidents").alias("most"))
    )
    rare_sources_df = postings_with_frequency_df.join(max_frequency_df, "a").filter(
        "incidents BETWEEN 2 AND most"
    )
    rare_sources_df = materialise(
        rare_sources_df.select("source_ip", "a", "needed"), "rare-sources"
    )
    candidates_df = (
        rare_sources_df.filter("needed > 1")
        .join(rare_sources_df.toDF("source_ip", "b", "needed_b"), "source_ip")
        .filter("needed > needed_b OR needed = needed_b AND a < b")
        .select("a", "b", "needed")
        .distinct()
    )
    members_df = postings_df.select("a", "source_ip")
    return (
        candidates_df.join(members_df.toDF("b", "source_ip"), "b")
        .join(members_df, ["a", "source_ip"], "left_semi")
        .groupBy("a", "b", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select("a", "b")
    )


def _link_by_start_time(incidents_df: DataFrame, min_origin_share: float) -> DataFrame:
    """Link distributed incidents of the same attack type and origin that start minutes apart."""
    origin = when(col("origin_share") >= min_origin_share, col("origin")).otherwise(
        "mixed"
    )
    starts_df = incidents_df.filter(
        col("sources") >= _MIN_DISTRIBUTED_SOURCES
    ).withColumns({"origin": origin, "last_ts": col("first_ts")})
    session_keys = ["attack_type", "origin"]
    first_incident_id = F.min("incident_id").over(
        Window.partitionBy(*session_keys, "session_no")
    )
    return (
        sessionize(starts_df, session_keys, FIVE_MINUTES)
        .select("incident_id", first_incident_id)
        .toDF("a", "b")
    )
