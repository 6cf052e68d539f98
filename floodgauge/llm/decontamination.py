"""Benchmark decontamination: find documents that quote a benchmark, even partly or with edits.

Case, punctuation and whitespace are ignored. A short passage starts at every word of a benchmark
item, so a quote is found wherever in the item it begins. Long passages, which overlap by half,
tolerate more clustered edits. A document is contaminated if it contains any passage within the
maximum edit distance. The search never shuffles the corpus: it scans it once per block of passages.
"""

from __future__ import annotations

import functools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from floodgauge.llm.arrays import SEPARATOR, normalize_texts, text_batch_slices
from floodgauge.llm.documents import document_key, text_or_empty, unique_column_name
from floodgauge.llm.qgrams import PassageIndex
from floodgauge.llm.runtime import ship_package, materialize
from floodgauge.session import ensure_min_partitions

_MATCH_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, item_id bigint, edits bigint"
)
_TEXT_BATCH_BYTES = 1 << 19
_SPACE = chr(SEPARATOR)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for matching documents against benchmark items.

    An item is split into passages of ``passage_chars``; a shorter item is a single passage. Items
    under ``min_item_chars`` must match exactly, on word boundaries. A longer passage may differ by
    ``error_rate`` edits per character. ``q`` is the q-gram length, and ``block_passages`` is the
    number of passages that are indexed and broadcast together, at about 2 kB each.

    A short passage also starts at each word of an item and spans ``quote_words`` words or
    ``quote_chars`` characters, whichever is shorter.

    An item that is shorter than a q-gram even when padded with a space on each side, such as "yes",
    would match any text by chance. Such items are skipped, and their count is logged as a warning.
    """

    passage_chars: int = 100
    min_item_chars: int = 30
    error_rate: float = 0.1
    q: int = 8
    block_passages: int = 40_000
    quote_chars: int = 56
    quote_words: int = 13

    def __post_init__(self) -> None:
        if not 1 < self.q <= self.min_item_chars <= self.passage_chars:
            raise ValueError("expected 1 < q <= min_item_chars <= passage_chars")
        if self.quote_chars < self.min_item_chars or 2 * self.quote_words <= self.q:
            raise ValueError(
                "expected min_item_chars <= quote_chars and q < 2 * quote_words"
            )
        if not 0 <= self.error_rate < 1 / self.q:
            raise ValueError("the error rate must be below 1 / q")


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per input row with its matches in ``benchmark_df`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``contaminated``, ``item_ids`` (sorted ascending) and
    ``fewest_edits``, the minimum edit distance of any matched passage, or null for a clean
    document. Null and empty texts on either side never match. An item with a null id still marks a
    document as contaminated but is omitted from ``item_ids``.
    """
    leaks_df = (
        _find_passage_matches(docs_df, benchmark_df, config)
        .groupBy("document")
        .agg(
            collect_set("item_id").alias("items"), F.min("edits").alias("fewest_edits")
        )
    )
    return (
        docs_df.select(document_key().alias("document"))
        .join(leaks_df, "document", "left")
        .select(
            "document.doc_id",
            col("fewest_edits").isNotNull().alias("contaminated"),
            coalesce(sort_array("items"), array()).alias("item_ids"),
            "fewest_edits",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that :func:`find_leaks` reports clean, keeping duplicates."""
    join_key = unique_column_name(docs_df, "document")
    contaminated_df = _find_passage_matches(docs_df, benchmark_df, config).select(
        col("document").alias(join_key)
    )
    return (
        docs_df.withColumn(join_key, document_key())
        .join(contaminated_df.distinct(), join_key, "left_anti")
        .drop(join_key)
    )


def split_into_passages(item: str, config: SearchConfig) -> list[str]:
    """Split a benchmark item into passages, normalized the same way as the documents."""
    normalized = normalize_texts([item])[0][:-1].tobytes().decode("utf-32-le")
    if len(normalized) < config.min_item_chars:
        padded = f"{_SPACE}{normalized}{_SPACE}"
        return [padded] if normalized and len(padded) >= config.q else []
    last_start = max(len(normalized) - config.passage_chars, 0)
    starts = [*range(0, last_start, config.passage_chars // 2), last_start]
    long_passages = [
        normalized[start : start + config.passage_chars] for start in starts
    ]
    return [*long_passages, *_iter_minimal_quotes(normalized, config)]


def _iter_minimal_quotes(normalized: str, config: SearchConfig) -> Iterator[str]:
    words = normalized.split(_SPACE)
    for start in range(len(words)):
        quote = _SPACE.join(words[start : start + config.quote_words])
        if start + config.quote_words <= len(words) or len(quote) >= config.quote_chars:
            yield quote[: config.quote_chars]


def _find_passage_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return one row per passage matched in a document: ``document``, ``item_id`` and ``edits``."""
    spark = docs_df.sparkSession
    ship_package(spark)

    @arrow_udf("array<string>")
    def split_items(items: pa.Array) -> pa.Array:
        passages = [split_into_passages(item.as_py(), config) for item in items]
        return pa.array(passages, pa.list_(pa.string()))

    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), split_items(text_or_empty())
    )
    items_df = materialize(items_df.toDF("item_id", "passages"), "items")
    if num_skipped := items_df.filter(size("passages") == 0).count():
        _log.warning(
            "benchmark items that are empty or too short to seek: %d", num_skipped
        )
    passages_df = items_df.select("item_id", explode("passages").alias("passage"))
    passages_df = materialize(passages_df.distinct(), "passages")
    num_blocks = math.ceil(passages_df.count() / config.block_passages)
    block_col = pmod(xxhash64("item_id", "passage"), lit(num_blocks))
    texts_df = ensure_min_partitions(
        docs_df.select(document_key().alias("document"), text_or_empty().alias("text"))
    )
    match_dfs = [
        _search_passage_block(texts_df, passage_block, config)
        for block_id in range(num_blocks)
        if len(passage_block := passages_df.filter(block_col == block_id).toArrow())
    ]
    return (
        functools.reduce(DataFrame.union, match_dfs)
        if match_dfs
        else spark.createDataFrame([], _MATCH_SCHEMA)
    )


def _search_passage_block(
    texts_df: DataFrame, passages: pa.Table, config: SearchConfig
) -> DataFrame:
    index = PassageIndex(
        passages["passage"].to_pylist(),
        config.q,
        config.error_rate,
        config.min_item_chars,
    )
    broadcast_block = texts_df.sparkSession.sparkContext.broadcast(
        (index, passages["item_id"].combine_chunks())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage_index, item_ids = broadcast_block.value
        for batch in batches:
            match_arrays = [np.empty((0, 3), np.int64)]
            for text_slice in text_batch_slices(batch["text"], _TEXT_BATCH_BYTES):
                matches = passage_index.search(
                    *normalize_texts(batch["text"][text_slice].to_pylist())
                )
                match_arrays.append(matches + (text_slice.start, 0, 0))
            row_indices, passage_indices, edits = np.concatenate(match_arrays).T
            columns = [
                batch["document"].take(row_indices),
                item_ids.take(passage_indices),
                edits,
            ]
            yield pa.record_batch(columns, ["document", "item_id", "edits"])

    try:
        return materialize(
            texts_df.mapInArrow(search_partition, _MATCH_SCHEMA), "leaks"
        )
    finally:
        broadcast_block.unpersist()
