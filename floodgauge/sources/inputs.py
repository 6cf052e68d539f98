"""Batch and streaming readers that enforce the declared input schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floodgauge.schemas import (
    ATTACK_SCHEDULE,
    CLEAN_RECORD,
    SOURCE_PROFILES,
    TRAFFIC_LOG,
    Schema,
    to_ddl,
)
from floodgauge.session import set_utc_timezone
from floodgauge.sources import csv_files
from floodgauge.sources.files import HadoopFileSystem, require_input_exists
from floodgauge.sources.table import Table
from floodgauge.sources.traffic_store import as_log, between, open_traffic_store

# A path to Parquet files, or a streaming DataFrame from any source.
StreamSource = str | DataFrame

# Stored types that the Parquet reader converts losslessly to the declared type.
_COMPATIBLE_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "timestamp_ntz": "timestamp",
    "array<int>": "array<bigint>",
}
_NO_FILES_ERROR_CLASSES = ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def check_schema(df: DataFrame, schema: Schema, input_name: str) -> None:
    """Raise :class:`SchemaMismatchError` listing any mismatches. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, expected_type in schema.items():
        actual_type = actual_types.get(column, "missing")
        if _COMPATIBLE_TYPES.get(actual_type, actual_type) != expected_type:
            errors.append(f"{column} should be {expected_type} but is {actual_type}")
    if errors:
        raise SchemaMismatchError(f"{input_name}: {'; '.join(errors)}")


def read_input(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files or a job-managed table after validating against ``schema``."""
    set_utc_timezone(spark)
    require_input_exists(spark, path)
    table = Table(spark, path)
    if table.exists():
        df = table.read()
        check_schema(df, schema, path)
        return df.select(*schema)
    check_schema(spark.read.parquet(path), schema, path)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def read_log(
    spark: SparkSession, path: str, needed: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read the raw traffic log from Parquet, sensor CSV files, a traffic store or a record table.

    ``needed`` is an optional (start, end) time range. It only filters traffic stores and record
    tables, whose timestamps are already parsed.
    """
    if path.endswith((".csv", ".csv.gz")) or HadoopFileSystem(spark, path).exists(
        f"{path}/*.csv*"
    ):
        return csv_files.to_traffic_log(csv_files.read_lines(spark, path))
    if table := _find_managed_table(spark, path):
        records = table.read()
        check_schema(records, CLEAN_RECORD, path)
        return as_log(between(records, *needed) if needed else records)
    return read_input(spark, path, TRAFFIC_LOG)


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read the scheduled attack windows."""
    return read_input(spark, path, ATTACK_SCHEDULE)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored statistics of known sources."""
    return read_input(spark, path, SOURCE_PROFILES)


def stream_input(
    spark: SparkSession,
    source: StreamSource,
    schema: Schema,
    rate_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``source`` as a streaming DataFrame validated against ``schema``.

    For a path, existing files are read first and then new ones as they arrive, subject to the file
    source options in ``rate_limits``. For a job-managed table, only completed commits are read.
    """
    set_utc_timezone(spark)
    if isinstance(source, DataFrame):
        if not source.isStreaming:
            raise ValueError(
                "a DataFrame that stands for a stream must come from readStream"
            )
        check_schema(source, schema, "the stream")
        return source.select(
            *[col(name).cast(dtype).alias(name) for name, dtype in schema.items()]
        )
    require_input_exists(spark, source)
    pattern = _stream_glob_pattern(spark, source)
    try:
        table = _find_managed_table(spark, source)
        existing_df = (
            table.read()
            if table
            else spark.read.parquet(pattern, recursiveFileLookup=True)
        )
        check_schema(existing_df, schema, source)
    except AnalysisException as exc:
        if exc.getCondition() not in _NO_FILES_ERROR_CLASSES:
            raise
    reader = spark.readStream.schema(to_ddl(schema)).options(**rate_limits or {})
    # By default Spark ignores files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(
        pattern, recursiveFileLookup=True
    )


def _find_managed_table(spark: SparkSession, path: str) -> Table | None:
    candidates = open_traffic_store(spark, path), Table(spark, path)
    return next((table for table in candidates if table.exists()), None)


def _stream_glob_pattern(spark: SparkSession, path: str) -> str:
    """Return a path for Spark's file source, which takes a directory or glob but not one file."""
    if HadoopFileSystem(spark, path).is_file(path):
        parent_dir, separator, name = path.rpartition("/")
        return f"{parent_dir}{separator}{{{name}}}"
    if incomplete_commits := Table(spark, path).unfinished():
        commit_numbers = [
            name.removeprefix("commit=").partition("-")[0]
            for name in incomplete_commits
        ]
        return (
            f"{path}/commit={{{','.join(_globs_excluding_numbers(commit_numbers))}}}*"
        )
    return path


def _globs_excluding_numbers(numbers: list[str]) -> Iterator[str]:
    """Yield glob prefixes that match every number of the same length except ``numbers``."""
    if leading_digits := sorted({number[0] for number in numbers if number}):
        yield f"[^{''.join(leading_digits)}]"
    for digit in leading_digits:
        suffixes = [number[1:] for number in numbers if number[0] == digit]
        yield from (digit + pattern for pattern in _globs_excluding_numbers(suffixes))
