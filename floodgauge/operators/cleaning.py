"""Cleaning stages that turn the raw log into progressively stricter input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floodgauge.functions.reshape import evaluate_once
from floodgauge.functions.times import parse_timestamp
from floodgauge.functions.validity import (
    is_valid_record,
    is_valid_source,
    reject_reasons,
)
from floodgauge.functions.values import blanks_as_null
from floodgauge.schemas import RECORD_FIELDS, TRAFFIC_LOG


def with_ts(log: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Add the parsed timestamp column ``ts``, which is null for invalid timestamps."""
    return log.select("*", evaluate_once(ts=parse_timestamp(time_column)))


def _normalise(df: DataFrame) -> DataFrame:
    return df.select("ts", *blanks_as_null(RECORD_FIELDS))


def normalised_rows(log: DataFrame) -> DataFrame:
    """Return all rows, replacing the timestamp string with ``ts`` and blank values with null."""
    return _normalise(with_ts(log))


def rows_with_valid_time(log: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp, keeping duplicates since the sensor saw them as traffic."""
    return _normalise(with_ts(log).filter(col("ts").isNotNull()))


def rows_with_valid_time_and_source(log: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp and source IP, including duplicates."""
    return rows_with_valid_time(log.filter(is_valid_source()))


def valid_rows(log: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp and source IP and no outliers, including duplicates."""
    return _normalise(with_ts(log).filter(is_valid_record()))


def clean_records(log: DataFrame) -> DataFrame:
    """Return the valid rows, deduplicated.

    Deduplication runs after normalisation, so rows that differ only in timestamp format, or in an
    empty versus a null field, count as duplicates.
    """
    return valid_rows(log).distinct()


def labelled_records(log: DataFrame) -> DataFrame:
    """Return the clean records with a non-null ``is_attack`` label."""
    return clean_records(log.filter(col("is_attack").isNotNull()))


def typed_attack_records(log: DataFrame) -> DataFrame:
    """Return the clean attack records with a non-null ``attack_type``."""
    return clean_records(log.filter("is_attack")).filter(col("attack_type").isNotNull())


def rejected_rows(log: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, each with all its rejection ``reasons``."""
    return (
        with_ts(log)
        .filter(~is_valid_record())
        .select(*TRAFFIC_LOG, reject_reasons().alias("reasons"))
    )
