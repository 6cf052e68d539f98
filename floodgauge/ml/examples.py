"""Feature engineering and the train/test split.

To avoid leakage, no feature uses the labels, ``session_id`` (which is missing for attacks and only
for attacks), IP addresses or the time of day. The holdout is split by source, so models are
evaluated on sources not seen in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    expr,
    lit,
    log1p,
    substring_index,
)

from floodgauge.functions.times import minute_start
from floodgauge.operators import cleaning
from floodgauge.operators.evaluation import majority_label

# A source is held out if the last octet of its IP address is divisible by this value.
HOLDOUT_MODULUS = 5

_INDICATOR_FEATURES = {
    "is_udp": "protocol = 'UDP'",
    "is_syn": "flags = 'SYN'",
    "is_web": "http_method IS NOT NULL",
    "is_unanswered": "response_time_ms IS NULL",
    "is_unfinished": "http_method IS NOT NULL AND status_code IS NULL",
    "is_server_error": "status_code >= 500",
    "from_system_port": "source_port < 1024",
    "to_system_port": "dest_port < 1024",
}
_LOG_SCALED_FIELDS = (
    "packet_size",
    "response_time_ms",
    "bytes_received",
    "packets_received",
    "ttl",
)

# Input columns required to compute the features.
FEATURE_FIELDS = (
    "protocol",
    "flags",
    "http_method",
    "status_code",
    "source_port",
    "dest_port",
    *_LOG_SCALED_FIELDS,
)
RECORD_FEATURES = (
    *_INDICATOR_FEATURES,
    *[f"log_{name}" for name in _LOG_SCALED_FIELDS],
)
MINUTE_FEATURES = (*RECORD_FEATURES, "log_requests", "log_port_span")


def with_record_features(records: DataFrame) -> DataFrame:
    """Add :data:`RECORD_FEATURES` to a batch or streaming DataFrame. They are never null or NaN.

    Numeric fields are log-scaled and rounded to the nearest 0.5 to bound the number of distinct
    examples.
    """
    indicator_exprs = {
        name: f"double(coalesce({condition}, false))"
        for name, condition in _INDICATOR_FEATURES.items()
    }
    log_scaled_exprs = {
        f"log_{name}": f"rint(2 * log1p(greatest({name}, 0))) / 2"
        for name in _LOG_SCALED_FIELDS
    }
    return records.withColumns(
        {name: expr(sql) for name, sql in (indicator_exprs | log_scaled_exprs).items()}
    )


def build_minute_examples(log: DataFrame) -> DataFrame:
    """Aggregate labelled records to ``attack_label`` and :data:`MINUTE_FEATURES` per source-minute."""
    port_span = coalesce(F.max("dest_port") - F.min("dest_port"), lit(0))
    return (
        with_record_features(cleaning.labelled_records(log))
        .groupBy("source_ip", minute_start())
        .agg(
            majority_label(),
            *[avg(name).alias(name) for name in RECORD_FEATURES],
            F.log(count("*")).alias("log_requests"),
            log1p(port_span).alias("log_port_span"),
        )
    )


def is_held_out() -> Column:
    """Return whether a valid ``source_ip`` belongs to the holdout set."""
    return substring_index("source_ip", ".", -1).try_cast("int") % HOLDOUT_MODULUS == 0
