"""Queries for batch attack detection, alert correlation and rule evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs.detection import detect_in_log
from floodgauge.operators import baseline, cleaning, correlation, detection, evaluation
from floodgauge.operators.schedule import schedule_from_plan
from floodgauge.plans.folder import DataFolder
from floodgauge.session import work_folder


def batch_detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four detection layers and return one alert per source, minute and rule."""
    inputs = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "batch-detect-alerts")
    return detect_in_log(spark, inputs.log_path, inputs.schedule_path, output_dir)


def high_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp at which a source exceeds 100 requests in the trailing minute."""
    return detection.detect_high_request_rate(DataFolder(spark, data_dir).log())


def session_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp at which a source exceeds 5 requests in a session (one-minute gap)."""
    return detection.detect_sustained_activity(DataFolder(spark, data_dir).log())


def port_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp at which a source exceeds 10 distinct ports in the trailing minute."""
    return detection.detect_port_scans(DataFolder(spark, data_dir).log())


def new_ip_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect previously unseen sources that send over 50 requests in their first minute."""
    inputs = DataFolder(spark, data_dir)
    return detection.detect_new_source_bursts(inputs.log(), inputs.profiles())


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute rolling baseline and threshold for requests per source and minute."""
    valid_df = cleaning.rows_with_valid_time_and_source(
        DataFolder(spark, data_dir).log()
    )
    return baseline.rolling_baseline(baseline.requests_per_minute(valid_df))


def anomalous_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources whose rate is over two standard deviations above the recent baseline."""
    return baseline.anomalous_sources(DataFolder(spark, data_dir).log())


def traffic_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes whose volume is over ten times that of the preceding minutes."""
    return baseline.traffic_spikes(DataFolder(spark, data_dir).log())


def pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that match the SYN flood, HTTP flood or amplification signature."""
    return detection.match_signatures(DataFolder(spark, data_dir).log())


def known_attack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that fall within a scheduled attack window."""
    inputs = DataFolder(spark, data_dir)
    return detection.match_known_windows(inputs.log(), inputs.schedule())


def exercise_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records in the standard exercise's attack windows, relative to the log's start."""
    log = DataFolder(spark, data_dir).log()
    return detection.match_known_windows(
        log, schedule_from_plan(cleaning.rows_with_valid_time(log))
    )


def slowloris_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that hold many incomplete HTTP connections to one server."""
    return detection.detect_slowloris(DataFolder(spark, data_dir).log())


def syn_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that open many TCP connections but complete few."""
    return detection.detect_high_syn_ratio(DataFolder(spark, data_dir).log())


def http_flood_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that send many HTTP requests with a single or missing user agent."""
    return detection.detect_http_floods(DataFolder(spark, data_dir).log())


def amplification_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect DNS and NTP traffic with a response-to-request ratio above ten."""
    return detection.detect_amplification(DataFolder(spark, data_dir).log())


def spatial_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries with several concurrently active suspicious sources."""
    return correlation.correlate_by_country(DataFolder(spark, data_dir).log())


def behavioral_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert types triggered by several sources concurrently."""
    return correlation.correlate_by_alert_type(DataFolder(spark, data_dir).alerts())


def infrastructure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server ports targeted by many sources within one minute."""
    inputs = DataFolder(spark, data_dir)
    return correlation.correlate_by_target(inputs.log(), inputs.services())


def coordinated_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely botnets: sources linked directly or transitively by coordinated attacks."""
    return correlation.find_coordinated_groups(DataFolder(spark, data_dir).alerts())


def alert_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a response tier to each alert."""
    return correlation.assign_alert_tiers(DataFolder(spark, data_dir).alerts())


def combined_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all triggered rules into one confidence score per source and minute."""
    return correlation.combined_confidence(DataFolder(spark, data_dir).alerts())


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true positives, false positives, false negatives, precision and recall per rule."""
    inputs = DataFolder(spark, data_dir)
    return evaluation.evaluate_rules(inputs.log(), inputs.schedule())


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each rule takes to detect each scheduled attack."""
    inputs = DataFolder(spark, data_dir)
    return evaluation.measure_detection_delay(inputs.log(), inputs.schedule())


def attack_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of signature-predicted versus labelled attack types."""
    return evaluation.attack_type_confusion_matrix(DataFolder(spark, data_dir).log())


def rate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives for each request threshold from 1 to 200."""
    return evaluation.sweep_request_threshold(DataFolder(spark, data_dir).log())
