"""Named queries for cleaning the raw inputs and reporting on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.jobs import cleaning
from floodgauge.operators import quality
from floodgauge.plans.folder import DataFolder
from floodgauge.session import work_folder
from floodgauge.sources.table import read_table


def traffic_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the log and return the records it writes."""
    output_dir = work_folder(spark, "traffic-clean")
    cleaning.clean_log(spark, DataFolder(spark, data_dir).log_path, output_dir)
    return read_table(spark, f"{output_dir}/clean")


def traffic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows, each with all of its rejection reasons."""
    output_dir = work_folder(spark, "traffic-quarantine")
    return cleaning.quarantine_log(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    ).select(
        "event_time",
        "source_ip",
        "dest_ip",
        "packet_size",
        "response_time_ms",
        "reasons",
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each data quality issue and the rows left after cleaning."""
    output_dir = work_folder(spark, "data-quality-report")
    return cleaning.assess_quality(
        spark, DataFolder(spark, data_dir).log_path, output_dir
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column of the log."""
    return quality.count_missing_values(DataFolder(spark, data_dir).log())


def source_ip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and row count of each distinct source IP."""
    return quality.classify_source_ips(DataFolder(spark, data_dir).log())


def timestamp_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing timestamps, each distinct malformed value, and the range of valid ones."""
    return quality.classify_timestamps(DataFolder(spark, data_dir).log())


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, even if packet size or response time was later corrupted."""
    return quality.find_duplicate_records(DataFolder(spark, data_dir).log())


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in sizes, times and volumes using the interquartile range (IQR) rule."""
    return quality.count_iqr_outliers(DataFolder(spark, data_dir).log())


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column of the log."""
    return quality.profile_numeric_columns(DataFolder(spark, data_dir).log())


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each cleaning step on row counts and summary metrics."""
    return quality.measure_cleaning_impact(DataFolder(spark, data_dir).log())


def csv_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parse status of all lines in each CSV file to detect corrupt exports."""
    return quality.summarize_csv_lines(DataFolder(spark, data_dir).csv_lines())
