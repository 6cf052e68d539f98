"""Reading and writing sensor CSV files.

Files are read line by line and parsed with ``from_csv`` so that every line can be classified.
Spark's CSV source would accept a line with an unclosed quote and treat a repeated header as data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit, regexp_replace, when

from floodgauge.functions.reshape import evaluate_once
from floodgauge.functions.values import format_boolean, cast_from_text, null_if_blank
from floodgauge.schemas import WIRE_RECORD, to_ddl
from floodgauge.session import set_utc_timezone
from floodgauge.sources.files import require_input_exists, require_output_absent

HEADER = ",".join(WIRE_RECORD)
LINE_KINDS = ("header", "empty", "malformed", "well_formed")

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WELL_FORMED_PATTERN = rf'^[^,"]*+(?:,[^,"]*+){{{len(WIRE_RECORD) - 1}}}\z'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob as one ``file_name``, ``line_text`` row per line."""
    set_utc_timezone(spark)
    require_input_exists(spark, path)
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def classify_line() -> Column:
    """Classify a line as one of :data:`LINE_KINDS`.

    A well-formed line has the expected number of fields and no unclosed quotes.
    """
    line = col("line_text")
    unquoted = when(line.contains('"'), regexp_replace(line, '"[^"]*+"', "")).otherwise(
        line
    )
    return (
        when(line == HEADER, "header")
        .when(line == "", "empty")
        .when(unquoted.rlike(_WELL_FORMED_PATTERN), "well_formed")
        .otherwise("malformed")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` and ``written``, a struct of a well-formed line's raw string fields."""
    fields = from_csv(
        "line_text", to_ddl(dict.fromkeys(WIRE_RECORD, "string")), _CSV_OPTIONS
    )
    return lines.select("*", evaluate_once(line_kind=classify_line())).select(
        "*", evaluate_once(written=when(col("line_kind") == "well_formed", fields))
    )


def parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with their fields parsed into ``written``."""
    return parse_lines(lines).filter(col("line_kind") == "well_formed")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, such as truncated or concatenated records."""
    return lines.filter(classify_line() == "malformed")


def cast_fields(field_names: Iterable[str] = tuple(WIRE_RECORD)) -> list[Column]:
    """Cast ``written`` fields to their declared types; blank or unparseable values become null."""
    return [
        cast_from_text(f"written.{name}", WIRE_RECORD[name]).alias(name)
        for name in field_names
    ]


def has_unparseable_value() -> Column:
    """Return whether any non-blank numeric or boolean field in ``written`` fails to cast."""
    any_unparseable = lit(False)
    for name, dtype in WIRE_RECORD.items():
        if dtype != "string":
            field = f"written.{name}"
            any_unparseable |= (
                cast_from_text(field, dtype).isNull() & null_if_blank(field).isNotNull()
            )
    return any_unparseable


def to_traffic_log(lines: DataFrame) -> DataFrame:
    """Convert well-formed lines to the raw log schema, so any log analysis can run on CSV files."""
    records = parse_well_formed_lines(lines).select(*cast_fields())
    return records.withColumnRenamed("timestamp", "event_time")


def write_log(log_df: DataFrame, path: str) -> None:
    """Write raw log rows as sensor CSV files with a header. Fails if ``path`` exists.

    The format has one record per line, so line breaks inside a value become spaces.
    """
    require_output_absent(log_df.sparkSession, path)
    string_cols = [name for name, dtype in log_df.dtypes if dtype == "string"]
    single_line_cols = {
        name: expr(rf"replace(replace({name}, '\n', ' '), '\r', ' ')")
        for name in string_cols
    }
    (
        log_df.withColumns(single_line_cols)
        .withColumnRenamed("event_time", "timestamp")
        .withColumn("is_attack", format_boolean("is_attack"))
        .select(*WIRE_RECORD)
        .write.options(header="true", emptyValue="", **_CSV_OPTIONS)
        .csv(path)
    )
