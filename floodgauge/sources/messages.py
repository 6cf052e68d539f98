"""Traffic messages: an envelope of five string fields plus a payload containing the full record.

A payload is either a JSON object or a JSON string with one text line per field (name, two or more
spaces, value). Decoding uses only column expressions, so it works on both batch and streaming
DataFrames and a malformed message never fails a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from floodgauge.functions.json_text import (
    unwrap_json_document,
    member_to_text_sql,
    build_object_schema,
    parse_json_document,
)
from floodgauge.functions.reshape import evaluate_once
from floodgauge.functions.times import parse_timestamp
from floodgauge.functions.values import cast_from_text, null_if_blank
from floodgauge.schemas import WIRE_RECORD
from floodgauge.session import ensure_min_partitions
from floodgauge.sources import csv_files

# The payload fields that the detection rules need.
DETECTOR_FIELDS = (
    "source_port",
    "dest_port",
    "packet_size",
    "flags",
    "response_time_ms",
    "http_method",
)

# Sentinel for missing values in the envelope.
_NULL_MARKER = "nan"


def parse_envelope(messages: DataFrame) -> DataFrame:
    """Parse the envelope: add ``ts``, convert blanks to null and cast ``is_attack`` to boolean."""
    return messages.select(
        "*", evaluate_once(ts=parse_timestamp("event_time"))
    ).withColumns(
        {
            "source_ip": null_if_blank("source_ip"),
            "dest_ip": null_if_blank("dest_ip"),
            "protocol": null_if_blank("protocol"),
            "is_attack": cast_from_text("is_attack", "boolean"),
        }
    )


def decode_payload(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``payload_form`` and the requested payload fields as typed columns.

    A field is null if it, or the whole payload, is missing, blank or unparseable. A payload field
    overwrites any envelope column of the same name.
    """
    is_string = col("payload").rlike(r'^\s*"')
    field_types = {name: WIRE_RECORD[name] for name in fields}
    parsed_json = evaluate_once(
        _object=when(
            ~is_string, parse_json_document("payload", build_object_schema(field_types))
        ),
        _string=when(is_string, parse_json_document("payload", "string")),
    )
    is_object = unwrap_json_document("_object").isNotNull()
    object_fields = [
        expr(member_to_text_sql(f"_object.document.{name}", field_types[name])).alias(
            name
        )
        for name in fields
    ]
    text_payload = concat(lit("\n"), unwrap_json_document("_string"))
    is_text = col("_printed").isNotNull()
    payload_form = (
        when(is_text, "printed").when(is_object, "object").otherwise("unreadable")
    )
    text_fields = struct(*[_extract_text_field(name).alias(name) for name in fields])
    raw_values = when(is_text, text_fields).when(is_object, struct(*object_fields))
    return (
        messages.select("*", parsed_json)
        .select("*", evaluate_once(_printed=text_payload))
        .select("*", evaluate_once(payload_form=payload_form, _texts=raw_values))
        .withColumns(
            {
                name: cast_from_text(f"_texts.{name}", field_types[name])
                for name in fields
            }
        )
        .drop("_object", "_string", "_printed", "_texts")
    )


def _extract_text_field(name: str) -> Column:
    """Extract a field's value. The text starts with a newline, so a missing field yields ''."""
    return expr(
        rf"ltrim(substring_index(substring_index(_printed, '\n{name}  ', -1), '\n', 1))"
    )


def is_payload_parseable() -> Column:
    """Return whether :func:`decode_payload` could parse the payload."""
    return col("payload_form") != "unreadable"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Parse the envelope and deduplicate redelivered messages by ``message_id``."""
    return parse_envelope(messages).dropDuplicates(["message_id"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into typed, deduplicated detector records, keeping unparseable ones."""
    return (
        decode_payload(parse_envelope(ensure_min_partitions(messages)), DETECTOR_FIELDS)
        .select(
            "message_id",
            "payload_form",
            "ts",
            "source_ip",
            "dest_ip",
            "protocol",
            coalesce("is_attack", lit(False)).alias("is_attack"),
            *DETECTOR_FIELDS,
        )
        .distinct()
    )


def envelope_columns(send_time: str) -> list[Column]:
    """Build the envelope and payload columns for a well-formed CSV line.

    A missing timestamp defaults to ``send_time`` in the envelope and is flagged by ``time_filled``.
    It stays null in the payload so that consumers can still reject the record.
    """
    raw_timestamp = null_if_blank("written.timestamp")
    payload = to_json(struct(*csv_files.cast_fields()), {"ignoreNullFields": "false"})
    return [
        coalesce(raw_timestamp, lit(send_time)).alias("event_time"),
        raw_timestamp.isNull().alias("time_filled"),
        *[
            coalesce(null_if_blank(f"written.{name}"), lit(_NULL_MARKER)).alias(name)
            for name in ("source_ip", "dest_ip", "protocol", "is_attack")
        ],
        payload.alias("payload"),
    ]
