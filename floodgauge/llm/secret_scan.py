"""Detect credentials in text using known patterns and randomness tests.

Every long token that matches a key encoding is tested with :mod:`floodgauge.llm.randomness`.
Rejecting the null hypothesis of randomness marks a token as benign, so a false discovery is a key
that goes unreported. The Benjamini-Hochberg procedure bounds the expected fraction of keys among
the tokens marked benign. It runs over the whole corpus, separately for each length band: the tests
gain power with length, and the small p-values of long tokens must not relax the cutoff for short
ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    floor,
    get,
    lit,
    log2,
)
from pyspark.sql.pandas.types import from_arrow_type

from floodgauge.llm.documents import text_or_empty
from floodgauge.llm.randomness import combined_p_value, infer_encoding
from floodgauge.llm.runtime import ship_package, materialize
from floodgauge.session import ensure_min_partitions

# Maps each kind to its regex and the minimum length of the last group, which captures the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
RANDOM_KIND = "random"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
    }
)
# Binning p-values bounds the histogram size. Rounding up errs on the side of reporting a key.
_P_VALUE_BINS = 10_000
_LENGTH_BANDS = 64
# Match runs of base64 and base64url characters, respectively.
_TOKEN_PART_PATTERNS = re.compile("[A-Za-z0-9+/]+"), re.compile("[A-Za-z0-9_-]+")


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_token_length: int = 12
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row of ``docs``.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Spans are sorted
    by start, then by kind in :data:`PATTERNS` order, and different kinds may overlap. A pattern
    span covers the full match and is always reported. Tokens outside those spans that appear
    random are reported with kind ``random``, their ``encoding`` and their ``p_value``. Null and
    empty texts have no spans, and duplicate rows are reported and counted separately.

    A token that mixes ``/`` or ``+`` with ``-`` or ``_`` matches no encoding. Either pair may be
    part of a key, so the token is split on each pair in turn, and the reported parts may overlap.
    """
    if not 0 < false_discovery_rate < 1 or min_token_length < 8:
        raise ValueError(
            "the rate must lie between 0 and 1, and tokens need 8 symbols or more"
        )
    ship_package(docs.sparkSession)
    token_pattern = re.compile(rf"(?<![\w+/-])[\w+/-]{{{min_token_length},}}", re.ASCII)

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        spans = [
            _find_spans(text.as_py(), token_pattern, min_token_length) for text in texts
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    texts_df = ensure_min_partitions(docs.select("doc_id", "text"))
    spans_df = materialize(
        texts_df.select("doc_id", find_spans_udf(text_or_empty()).alias("spans")),
        "secrets",
    )
    cutoffs = array(*map(lit, _compute_p_value_cutoffs(spans_df, false_discovery_rate)))

    def should_report(span: Column) -> Column:
        return (span["kind"] != RANDOM_KIND) | (
            _p_value_bin(span) > get(cutoffs, _length_band(span))
        )

    return spans_df.select("doc_id", F.filter("spans", should_report).alias("spans"))


def _find_spans(text: str, token_pattern: re.Pattern, min_length: int) -> list[tuple]:
    spans = [
        (kind, *match.span(), None, None)
        for kind, (pattern, min_secret_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_secret_length
    ]
    matched_mask = bytearray(len(text))
    for _, start, end, *_ in spans:
        matched_mask[start:end] = b"\1" * (end - start)
    for match in _iter_candidate_tokens(text, token_pattern, min_length):
        if matched_mask.find(0, *match.span()) >= 0 and (
            encoding := infer_encoding(match[0])
        ):
            spans.append(
                (
                    RANDOM_KIND,
                    *match.span(),
                    encoding,
                    combined_p_value(match[0], encoding),
                )
            )
    return sorted(spans, key=lambda span: span[1])


def _iter_candidate_tokens(
    text: str, token_pattern: re.Pattern, min_length: int
) -> Iterator[re.Match]:
    """Yield tokens that match an encoding, and the base64 or base64url parts of other tokens."""
    for token in token_pattern.finditer(text):
        if infer_encoding(token[0]):
            yield token
        elif not token[0].isalnum():
            parts = (
                part
                for pattern in _TOKEN_PART_PATTERNS
                for part in pattern.finditer(text, *token.span())
            )
            yield from {
                part.span(): part for part in parts if len(part[0]) >= min_length
            }.values()


def _length_band(span: Column) -> Column:
    """Bucket the span length on a log scale, with two bands per doubling."""
    return floor(2 * log2(span["end"] - span["start"])).cast("int")


def _p_value_bin(span: Column) -> Column:
    return ceil(span["p_value"] * _P_VALUE_BINS)


def _compute_p_value_cutoffs(
    spans_df: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return the highest p-value bin marked benign in each length band, or -1 if there is none."""
    span = col("span")
    band_window = Window.partitionBy("band")
    rank = F.sum("count").over(band_window.orderBy("step"))
    cutoffs_df = (
        spans_df.select(explode("spans").alias("span"))
        .where(span["kind"] == RANDOM_KIND)
        .groupBy(_length_band(span).alias("band"), _p_value_bin(span).alias("step"))
        .count()
        .withColumn(
            "allowed",
            false_discovery_rate
            * _P_VALUE_BINS
            * rank
            / F.sum("count").over(band_window),
        )
        .where(col("step") <= col("allowed"))
        .groupBy("band")
        .agg(F.max("step"))
    )
    cutoff_by_band = dict(cutoffs_df.collect())
    return [cutoff_by_band.get(band, -1) for band in range(_LENGTH_BANDS)]
