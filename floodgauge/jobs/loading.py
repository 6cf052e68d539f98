"""Job that loads sensor CSV files into the traffic store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_seconds, when

from floodgauge.functions.times import hour_start
from floodgauge.functions.validity import is_valid_record, reject_reasons
from floodgauge.operators.cleaning import with_ts
from floodgauge.schemas import CLEAN_RECORD
from floodgauge.session import cached, ensure_min_partitions
from floodgauge.sources import csv_files
from floodgauge.sources.table import Table
from floodgauge.sources.traffic_store import (
    partition_start,
    to_store_layout,
    open_traffic_store,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of data lines read and rejected."""

    data_lines: int
    rejected: int


def load_csv(spark: SparkSession, csv_path: str, store_dir: str) -> LoadReport:
    """Append valid CSV records to the store and invalid lines to ``rejected_lines``.

    The load is idempotent: rows already in the store are skipped, so files can be reloaded safely.
    """
    return load_lines(csv_files.read_lines(spark, csv_path), store_dir)


def load_lines(lines_df: DataFrame, store_dir: str) -> LoadReport:
    """Like :func:`load_csv`, but for a DataFrame of ``file_name`` and ``line_text`` rows."""
    store = open_traffic_store(lines_df.sparkSession, store_dir)
    quarantine = Table(lines_df.sparkSession, f"{store_dir}/rejected_lines")
    line_kind = col("line_kind")
    typed_df = (
        csv_files.parse_lines(ensure_min_partitions(lines_df))
        .filter(line_kind.isin("well_formed", "malformed"))
        .select("file_name", "line_text", line_kind, *csv_files.cast_fields())
    )
    reasons = when(line_kind == "malformed", lit(["malformed_line"])).otherwise(
        reject_reasons("timestamp")
    )
    rejection = when(
        ~is_valid_record(), struct("file_name", "line_text", reasons.alias("reasons"))
    )
    is_valid = col("rejection").isNull()
    hour = when(is_valid, unix_seconds(hour_start()))

    validated_df = with_ts(typed_df, "timestamp").select(
        *CLEAN_RECORD, rejection.alias("rejection")
    )
    with cached(validated_df):
        line_count, rejected_count, min_hour, max_hour = validated_df.agg(
            count("*"), count("rejection"), F.min(hour), F.max(hour)
        ).first()
        records_df = validated_df.filter(is_valid).select(*CLEAN_RECORD).distinct()
        partition_filter = partition_start().between(lit(min_hour), lit(max_hour))
        store.append(
            to_store_layout(_exclude_existing_rows(store, records_df, partition_filter))
        )
        quarantine.append(
            _exclude_existing_rows(
                quarantine, validated_df.filter(~is_valid).select("rejection.*")
            )
        )
    report = LoadReport(line_count, rejected_count)
    logger.info("%s", report)
    return report


def _exclude_existing_rows(
    table: Table, df: DataFrame, predicate: Column | None = None
) -> DataFrame:
    if not table.exists():
        return df
    existing_df = table.read(predicate)
    return df.join(
        existing_df, [df[c].eqNullSafe(existing_df[c]) for c in df.columns], "left_anti"
    )
