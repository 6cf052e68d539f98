"""Data quality checks for the raw log and CSV exports: missing, corrupt, duplicate, outlier data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    get,
    inline,
    lag,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from floodgauge.functions.hashing import content_digest
from floodgauge.functions.reshape import explode_rows
from floodgauge.functions.stats import total
from floodgauge.functions.validity import (
    UNSPECIFIED_ADDRESS,
    reject_conditions,
    is_outlier,
    is_valid_record,
    is_valid_source,
)
from floodgauge.functions.values import blanks_as_null, finite_or_null, null_if_blank
from floodgauge.operators import cleaning
from floodgauge.operators.percentiles import exact_percentiles, value_counts
from floodgauge.schemas import CLEAN_RECORD, RECORD_FIELDS, TRAFFIC_LOG
from floodgauge.session import materialise
from floodgauge.sources import csv_files

NUMERIC_COLUMNS = tuple(
    name for name, dtype in TRAFFIC_LOG.items() if dtype in ("bigint", "double")
)
MEASURED_COLUMNS = ("packet_size", "response_time_ms", "bytes_sent", "bytes_received")
CLEANING_STAGES = ("raw", "valid_time", "valid_source", "no_outliers", "no_duplicates")


def build_quality_report(log_df: DataFrame) -> DataFrame:
    """Count the rows that fail each check, the duplicates, and the rows left after cleaning.

    The log is scanned once, and rows are compared by 128-bit digests to avoid shuffling full
    records. Identical raw rows are also identical after cleaning, so one grouping gives both the
    duplicate count and the clean count.
    """
    checks = {**reject_conditions(), "rejected": ~is_valid_record()}
    flags = struct(*[condition.alias(name) for name, condition in checks.items()])
    counts_df = (
        cleaning.with_ts(log_df)
        .withColumns({"as_stored": content_digest(TRAFFIC_LOG), "found": flags})
        .select("as_stored", "found.*", "ts", *blanks_as_null(RECORD_FIELDS))
        .withColumn("cleaned", when(~col("rejected"), content_digest(CLEAN_RECORD)))
        .groupBy("as_stored", "cleaned", *checks)
        .count()
        .agg(
            total("count").alias("rows"),
            *[total(when(col(name), col("count"))).alias(name) for name in checks],
            total(col("count") - 1).alias("duplicate"),
            countDistinct("cleaned").alias("clean"),
        )
    )
    return counts_df.unpivot("rows", None, "finding", "records").select(
        "finding",
        "records",
        try_divide(col("records") * 100, "rows").alias("percent_of_rows"),
    )


def count_missing_values(log_df: DataFrame) -> DataFrame:
    """Count the null values and the non-null blank values in each column."""
    counts_df = log_df.agg(
        count("*").alias("total_rows"),
        *[count(name).alias(f"{name}_stored") for name in TRAFFIC_LOG],
        *[
            count(null_if_blank(name, dtype)).alias(f"{name}_filled")
            for name, dtype in TRAFFIC_LOG.items()
        ],
    )
    column_counts = explode_rows(
        {
            "column_name": name,
            "stored": col(f"{name}_stored"),
            "filled": col(f"{name}_filled"),
        }
        for name in TRAFFIC_LOG
    )
    total_rows = col("total_rows")
    non_null_rows = col("stored")
    non_blank_rows = col("filled")
    return counts_df.select("total_rows", column_counts).select(
        "column_name",
        "total_rows",
        (total_rows - non_null_rows).alias("null_rows"),
        (non_null_rows - non_blank_rows).alias("blank_rows"),
        try_divide((total_rows - non_blank_rows) * 100, total_rows).alias(
            "missing_percent"
        ),
    )


def classify_source_ips(log_df: DataFrame) -> DataFrame:
    """Classify each source IP as missing, unspecified, valid or malformed, with its row counts."""
    status = (
        when(col("source_ip").isNull(), "missing")
        .when(col("source_ip") == UNSPECIFIED_ADDRESS, "unspecified")
        .when(is_valid_source(), "valid")
        .otherwise("malformed")
    )
    return (
        log_df.groupBy(null_if_blank("source_ip").alias("source_ip"))
        .agg(count("*").alias("records"), count_if("is_attack").alias("attack_records"))
        .select("source_ip", status.alias("verdict"), "records", "attack_records")
    )


def classify_timestamps(log_df: DataFrame) -> DataFrame:
    """Count the rows with a missing timestamp, a valid one, and each distinct corrupt value."""
    conditions = reject_conditions()
    is_corrupt = conditions["corrupt_timestamp"]
    status = when(conditions["missing_timestamp"], "missing").when(
        is_corrupt, "corrupt"
    )
    return (
        cleaning.with_ts(log_df)
        .groupBy(
            status.otherwise("valid").alias("verdict"),
            when(is_corrupt, col("event_time")).alias("corrupt_text"),
        )
        .agg(
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_duplicate_records(log_df: DataFrame) -> DataFrame:
    """Find duplicate records, ignoring differences in packet size and response time.

    Nearly all rows are unique, so a first pass counts record hashes and only rows with a duplicate
    hash are compared in full.
    """
    non_key_cols = ("packet_size", "response_time_ms")
    key_cols = [name for name in TRAFFIC_LOG if name not in non_key_cols]
    hashed_df = log_df.withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes_df = materialise(
        hashed_df.groupBy("_hash").count().filter(col("count") > 1), "repeats"
    )
    return (
        hashed_df.join(duplicate_hashes_df, "_hash", "left_semi")
        .groupBy(*key_cols)
        .agg(
            count("*").alias("copies"),
            countDistinct(struct(*non_key_cols)).alias("variants"),
        )
        .filter(col("copies") > 1)
        .select(
            "event_time",
            "source_ip",
            "dest_ip",
            "source_port",
            "dest_port",
            "copies",
            "variants",
        )
    )


def _finite_value_counts(log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = log_df.select(
        explode_rows(
            {"column_name": name, "value": finite_or_null(name)} for name in columns
        )
    )
    return value_counts(values_df, ["column_name"])


def profile_numeric_columns(
    log_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, distinct count, min, max, mean, stddev and exact median per numeric column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
        )
        for name in columns
    ]
    values_df = log_df.select(*[finite_or_null(name).alias(name) for name in columns])
    stats_df = values_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    counts_df = _finite_value_counts(log_df, columns)
    distinct_counts_df = counts_df.groupBy("column_name").agg(
        count_if(col("occurrences") > 0).alias("distinct_values")
    )
    medians_df = exact_percentiles(counts_df, ["column_name"], {"median_value": 0.5})
    return stats_df.join(
        distinct_counts_df.join(medians_df, "column_name"), "column_name", "left"
    ).select(
        "column_name",
        "filled",
        coalesce("distinct_values", lit(0)).alias("distinct_values"),
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
        "median_value",
    )


def count_iqr_outliers(
    log_df: DataFrame,
    columns: Sequence[str] = MEASURED_COLUMNS,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Count values more than ``iqr_multiplier`` interquartile ranges outside the exact quartiles."""
    counts_df = _finite_value_counts(log_df, columns)
    margin = (col("q3") - col("q1")) * iqr_multiplier
    fences_df = exact_percentiles(
        counts_df, ["column_name"], {"q1": 0.25, "q3": 0.75}
    ).withColumns({"low_fence": col("q1") - margin, "high_fence": col("q3") + margin})
    value = col("value")
    occurrences = col("occurrences")
    # The fences have only one row per column, so they are safe to broadcast.
    outliers_df = (
        counts_df.join(broadcast(fences_df), "column_name")
        .groupBy(*fences_df.columns)
        .agg(
            total(occurrences).alias("filled"),
            total(when(value < col("low_fence"), occurrences)).alias("low_outliers"),
            total(when(value > col("high_fence"), occurrences)).alias("high_outliers"),
        )
    )
    column_names_df = log_df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return (
        column_names_df.join(outliers_df, "column_name", "left")
        .fillna(0, ["filled", "low_outliers", "high_outliers"])
        .select(
            "column_name",
            "filled",
            *fences_df.columns[1:],
            "low_outliers",
            "high_outliers",
        )
    )


def measure_cleaning_impact(log_df: DataFrame) -> DataFrame:
    """Compute row counts and summary metrics after each of the :data:`CLEANING_STAGES`."""
    last_stage = (
        when(col("ts").isNull(), 0).when(~is_valid_source(), 1).when(is_outlier(), 2)
    ).otherwise(3)
    normalised_df = cleaning.normalised_rows(log_df).withColumns(
        {"first": lit(0), "last": last_stage}
    )
    deduplicated_df = cleaning.clean_records(log_df).withColumns(
        {"first": lit(4), "last": lit(4)}
    )
    # Pre-aggregate per source before exploding the rows into every stage they pass.
    per_source_df = (
        normalised_df.unionByName(deduplicated_df)
        .groupBy("source_ip", "first", "last")
        .agg(
            count("*").alias("records"),
            count_if("is_attack").alias("attack_records"),
            F.sum(col("packet_size").cast("double")).alias("size_sum"),
            count("packet_size").alias("sizes"),
            F.sum("response_time_ms").alias("response_sum"),
            count("response_time_ms").alias("responses"),
        )
    )
    metrics_df = (
        per_source_df.withColumn("stage_no", explode(sequence("first", "last")))
        .groupBy("stage_no")
        .agg(
            F.sum("records").alias("records"),
            F.sum("attack_records").alias("attack_records"),
            countDistinct("source_ip").alias("sources"),
            try_divide(F.sum("size_sum"), F.sum("sizes")).alias("mean_packet_size"),
            try_divide(F.sum("response_sum"), F.sum("responses")).alias(
                "mean_response_ms"
            ),
        )
    )
    stages_df = log_df.sparkSession.range(len(CLEANING_STAGES)).select(
        col("id").alias("stage_no"),
        get(lit(list(CLEANING_STAGES)), col("id").cast("int")).alias("stage_name"),
    )
    previous_count = coalesce(
        lag("records").over(Window.orderBy("stage_no")), "records"
    )
    return (
        stages_df.join(metrics_df, "stage_no", "left")
        .fillna(0, ["records", "attack_records", "sources"])
        .select(
            "stage_no",
            "stage_name",
            "records",
            (previous_count - col("records")).alias("removed"),
            "attack_records",
            "sources",
            "mean_packet_size",
            "mean_response_ms",
        )
    )


def summarize_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by kind, and its well-formed lines with an unparseable value."""
    return (
        csv_files.parse_lines(lines_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *[
                count_if(col("line_kind") == kind).alias(f"{kind}_lines")
                for kind in csv_files.LINE_KINDS
            ],
            count_if(csv_files.has_unparseable_value()).alias("unreadable_value_lines"),
        )
    )
