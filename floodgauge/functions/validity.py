"""Validation rules for traffic records, shared by batch cleaning and streaming ingestion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, isnan, when

from floodgauge.functions.values import null_if_blank

UNSPECIFIED_ADDRESS = "0.0.0.0"

# Valid IPv4 packet size range, and the response time threshold that indicates a sensor fault.
MIN_PACKET_SIZE = 20
MAX_PACKET_SIZE = 65535
RESPONSE_TIME_LIMIT_MS = 1_000_000

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_valid_source() -> Column:
    """Return whether ``source_ip`` is a dotted IPv4 address other than 0.0.0.0. Never null."""
    source_ip = col("source_ip")
    return (
        source_ip.isNotNull()
        & source_ip.rlike(_IPV4)
        & (source_ip != UNSPECIFIED_ADDRESS)
    )


def valid_source_or_null() -> Column:
    """Return ``source_ip`` if it is valid, otherwise null."""
    return when(is_valid_source(), col("source_ip"))


def is_packet_size_outlier() -> Column:
    """Return whether ``packet_size`` is out of range. Nulls are not outliers."""
    packet_size = col("packet_size")
    return packet_size.isNotNull() & ~packet_size.between(
        MIN_PACKET_SIZE, MAX_PACKET_SIZE
    )


def is_response_time_outlier() -> Column:
    """Return whether ``response_time_ms`` is out of range. Nulls and NaNs are not outliers."""
    response_ms = col("response_time_ms")
    return (
        response_ms.isNotNull()
        & ~isnan(response_ms)
        & ((response_ms < 0) | (response_ms >= RESPONSE_TIME_LIMIT_MS))
    )


def is_outlier() -> Column:
    """Return whether the record's packet size or response time is out of range."""
    return is_packet_size_outlier() | is_response_time_outlier()


def reject_conditions(time_col: str = "event_time") -> dict[str, Column]:
    """Map each reject reason to its condition, in reporting order. Requires a parsed ``ts``."""
    is_time_missing = null_if_blank(time_col).isNull()
    is_source_missing = null_if_blank("source_ip").isNull()
    return {
        "missing_timestamp": is_time_missing,
        "corrupt_timestamp": ~is_time_missing & col("ts").isNull(),
        "missing_source_ip": is_source_missing,
        "malformed_source_ip": ~is_source_missing & ~is_valid_source(),
        "packet_size_outlier": is_packet_size_outlier(),
        "response_time_outlier": is_response_time_outlier(),
    }


def reject_reasons(time_col: str = "event_time") -> Column:
    """Return the names of all matching :func:`reject_conditions`; empty for a valid record."""
    reasons = [
        when(condition, reason)
        for reason, condition in reject_conditions(time_col).items()
    ]
    return array_compact(array(*reasons))


def has_valid_time_and_source() -> Column:
    """Return whether a row has both a valid ``ts`` and a valid source IP."""
    return col("ts").isNotNull() & is_valid_source()


def is_valid_record() -> Column:
    """Return whether a record with a parsed ``ts`` matches no :func:`reject_conditions`."""
    return has_valid_time_and_source() & ~is_outlier()
