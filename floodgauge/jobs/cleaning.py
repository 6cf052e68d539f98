"""Jobs that clean the traffic log and report on its data quality."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floodgauge.operators import cleaning, quality
from floodgauge.sources.inputs import read_log
from floodgauge.sources.table import publish

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row counts for a cleaning run, where ``rows_read = kept + rejected + duplicates``."""

    rows_read: int
    kept: int
    rejected: int
    duplicates: int


def clean_log(spark: SparkSession, log_path: str, output_dir: str) -> CleaningReport:
    """Write the log's clean records to ``clean`` and its rejected rows to ``quarantine``."""
    log_df = read_log(spark, log_path)
    clean_count = publish(cleaning.clean_records(log_df), f"{output_dir}/clean").count()
    rejected_count = publish(
        cleaning.rejected_rows(log_df), f"{output_dir}/quarantine"
    ).count()
    total_count = log_df.count()
    report = CleaningReport(
        total_count,
        clean_count,
        rejected_count,
        duplicates=total_count - clean_count - rejected_count,
    )
    logger.info("%s", report)
    return report


def quarantine_log(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Write only the ``quarantine`` table: the raw rejected rows with their reject reasons."""
    return publish(
        cleaning.rejected_rows(read_log(spark, log_path)), f"{output_dir}/quarantine"
    )


def assess_quality(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Write ``quality_report`` with row counts per data quality issue and after cleaning."""
    report_df = quality.build_quality_report(read_log(spark, log_path))
    return publish(report_df, f"{output_dir}/quality_report")
