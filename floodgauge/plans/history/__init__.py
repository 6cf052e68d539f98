"""Queries for historical analysis of the traffic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs.reporting import report_attack_patterns
from floodgauge.operators import attacks, attribution, estimates, forecast, traffic
from floodgauge.plans.folder import DataFolder
from floodgauge.session import work_folder


def attack_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, reach, peak, top source and top target of each attack type."""
    output_dir = work_folder(spark, "attack-pattern-report")
    return report_attack_patterns(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    )


def top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 attacking sources by volume, with their attack characteristics."""
    return attacks.top_attackers(DataFolder(spark, data_dir).log())


def top_attackers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by volume for each attack type."""
    return attacks.top_attackers_by_type(DataFolder(spark, data_dir).log())


def port_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that contacted many ports across the whole log, regardless of scan rate."""
    return attacks.port_scanners(DataFolder(spark, data_dir).log())


def attack_window_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer attack windows from traffic volume alone."""
    return attacks.discover_attack_windows(DataFolder(spark, data_dir).log())


def stats_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize packet size, response time, bytes received and TTL by attack type."""
    return attacks.stats_by_attack_type(DataFolder(spark, data_dir).log())


def attack_window_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput, response times and errors before and during each scheduled attack."""
    inputs = DataFolder(spark, data_dir)
    return attacks.window_performance(inputs.log(), inputs.schedule())


def volume_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per minute, with one column per flood type."""
    return traffic.volume_by_attack_type(DataFolder(spark, data_dir).log())


def traffic_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the whole log into normal traffic and the individual attack types."""
    summary = traffic.summarize_traffic_classes(DataFolder(spark, data_dir).log())
    return summary.withColumnRenamed("percent_of_slice", "percent_of_log")


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the protocol distributions of attack traffic and normal traffic."""
    return traffic.protocol_mix(DataFolder(spark, data_dir).log())


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and attacks by country of origin."""
    return traffic.traffic_by_country(DataFolder(spark, data_dir).log())


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by minute, hour and day, plus a grand total."""
    return traffic.rollup_by_period(DataFolder(spark, data_dir).log())


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per server and minute, with deltas and a moving average."""
    return traffic.server_trends(DataFolder(spark, data_dir).log())


def source_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's traffic using a one-hour inactivity gap."""
    return traffic.sessionize_sources(DataFolder(spark, data_dir).log())


def approx_unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct source counts per server."""
    return estimates.estimate_unique_sources(DataFolder(spark, data_dir).log())


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per service and five-minute window."""
    inputs = DataFolder(spark, data_dir)
    return estimates.estimate_response_percentiles(inputs.log(), inputs.services())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that send at least one percent of an hour's traffic."""
    return estimates.find_heavy_hitters(DataFolder(spark, data_dir).log())


def attack_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast attack probability per server and ten-minute slot for the hour after the log ends."""
    slots = forecast.build_server_slots(DataFolder(spark, data_dir).log())
    skill_score = forecast.overall_skill_score(forecast.back_test(slots))
    return forecast.forecast_attacks(slots).withColumn("back_test_skill", skill_score)


def attack_forecast_back_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly forecasts on the archive, reporting daily skill relative to the base rate."""
    hourly_kwargs = {"slot_minutes": 60}
    slots = forecast.build_server_slots(
        DataFolder(spark, data_dir).archive(), **hourly_kwargs, min_records=2
    )
    return forecast.back_test(slots, **hourly_kwargs, period_minutes=24 * 60)


def attack_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each attack incident to a threat actor."""
    inputs = DataFolder(spark, data_dir)
    return attribution.attribute_attacks(inputs.log(), inputs.alerts())
