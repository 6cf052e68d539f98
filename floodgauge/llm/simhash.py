"""Near-duplicate detection with SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, then some
segment differs in at most one bit. Such segments are equal, or become equal once the differing bit
is a wildcard, so an equi-join finds every matching pair (Zhang et al., "HmSearch", 2013). The
segments are about twice as long as exact matching would allow, which keeps false candidates rare.

The joins avoid hot keys: exact duplicates collapse into one fingerprint, a wildcard variant matches
only two segment values, and fingerprints that share a segment value are compared in tiles of
bounded size, keeping only a spanning forest of the resulting edges.

Tables that grow with the corpus use sort-merge joins. Spark estimates their size from Parquet
files and ignores the rows added by an explode, so it would otherwise build in-memory tables a
hundred times larger than its broadcast threshold.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    xxhash64,
)

from floodgauge.llm.arrays import batch_slices, ranges
from floodgauge.llm.documents import document_key, text_or_empty, unique_column_name
from floodgauge.llm.runtime import ship_package, limit_broadcast_size, materialize
from floodgauge.operators.components import connected_components
from floodgauge.session import ensure_min_partitions

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20


def compute_simhash(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer, or zero if it has no words.

    The text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one
    shingle is treated as a single shingle. A bit is set if it is set in the XXH64 hashes of more
    than half the shingles.
    """
    words = text.encode().lower().split()
    shingle_length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_length))))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int(np.packbits(votes > 0).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. The component id is the smallest id in the connected component, and is null
    only if all its ids are null. Texts without words have fingerprint zero, which is matched like
    any other.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return members_df.join(
        materialize(component_ids_df, "simhash-names").hint("merge"), "group"
    ).select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first document of each near-duplicate group, also deduplicating identical rows."""
    members_df = _assign_groups(docs, shingle_words, max_distance)
    key_column = unique_column_name(docs, "document")
    first_keys_df = members_df.groupBy("group").agg(F.min("document").alias(key_column))
    retained_df = docs.withColumn(key_column, document_key()).join(
        first_keys_df.hint("merge"), key_column, "left_semi"
    )
    return retained_df.dropDuplicates([key_column]).drop(key_column)


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) between near-duplicate ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63 bits")
    ship_package(fingerprints_df.sparkSession)
    num_segments = max_distance // 2 + 1
    tiles_df = materialize(
        _build_tiles(fingerprints_df, num_segments, tile_size), "simhash-tiles"
    )
    left_df = tiles_df.toDF("segment", "low", "left_tile", "tiles", "left").drop(
        "tiles"
    )
    right_df = tiles_df.toDF("segment", "high", "right_tile", "tiles", "right").drop(
        "tiles"
    )
    candidates_df = (
        _find_candidate_tile_pairs(tiles_df, width=math.ceil(64 / num_segments))
        .join(left_df.hint("merge"), ["segment", "low", "left_tile"])
        .join(right_df.hint("merge"), ["segment", "high", "right_tile"])
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = _list_lengths(batch["left"]) * _list_lengths(batch["right"])
            for chunk in batch_slices(pair_counts, _PAIR_BATCH_SIZE):
                edges = _find_pairs_within_distance(
                    batch["left"][chunk], batch["right"][chunk], max_distance
                )
                yield pa.record_batch(list(_spanning_forest(*edges)), ["a", "b"])

    return candidates_df.select("left", "right").mapInArrow(
        verify_candidates, "a bigint, b bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``group``.

    A group is identified by the smallest fingerprint in its connected component.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(docs.sparkSession)

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints_df = ensure_min_partitions(docs.select("doc_id", "text")).select(
        document_key().alias("document"),
        simhash_udf(text_or_empty()).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "simhash")
    with limit_broadcast_size(docs.sparkSession):
        components_df = connected_components(
            link_fingerprints(fingerprints_df, max_distance)
        )
        members_df = fingerprints_df.join(
            components_df, col("fingerprint") == col("node"), "left"
        ).select(
            "document", "fingerprint", coalesce("least", "fingerprint").alias("group")
        )
        return materialize(members_df, "simhash-members")


def _build_tiles(
    fingerprints_df: DataFrame, num_segments: int, tile_size: int
) -> DataFrame:
    """Group distinct fingerprints by ``segment`` and ``value``, salting hot keys into ``tiles``."""
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    segment_values = [
        shiftrightunsigned(shiftleft("fingerprint", start), 64 - (end - start))
        for start, end in itertools.pairwise(bounds)
    ]
    distinct_df = fingerprints_df.select("fingerprint").dropna().distinct()
    segments_df = distinct_df.select(
        "fingerprint", posexplode(array(*segment_values)).alias("segment", "value")
    )
    hot_keys_df = (
        segments_df.groupBy("segment", "value")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    tile = pmod(xxhash64("fingerprint"), "tiles")
    return (
        segments_df.join(
            materialize(hot_keys_df, "simhash-crowded"), ["segment", "value"], "left"
        )
        .fillna({"tiles": 1})
        .groupBy("segment", "value", tile.alias("tile"), "tiles")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_candidate_tile_pairs(tiles_df: DataFrame, width: int) -> DataFrame:
    """Return tile pairs whose segment values ``low`` and ``high`` differ in at most one bit."""
    wildcards = array(*(shiftleft(lit(1).cast("bigint"), bit) for bit in range(width)))
    variants_df = tiles_df.select(
        "segment", "value", "tile", explode(wildcards).alias("wildcard")
    )
    is_bit_set = col("value").bitwiseAND(col("wildcard")) != 0
    # A variant is encoded as its wildcard position and the segment value with that bit set.
    signature = [
        "segment",
        "wildcard",
        col("value").bitwiseOR(col("wildcard")).alias("high"),
    ]
    one_bit_pairs_df = (
        variants_df.filter(~is_bit_set)
        .select(*signature, col("tile").alias("left_tile"))
        .hint("merge")
        .join(
            variants_df.filter(is_bit_set).select(
                *signature, col("tile").alias("right_tile")
            ),
            ["segment", "wildcard", "high"],
        )
        .withColumn("low", col("high").bitwiseXOR(col("wildcard")))
        .drop("wildcard")
    )
    exact_pairs_df = tiles_df.filter((size("members") > 1) | (col("tiles") > 1)).select(
        "segment",
        col("value").alias("low"),
        col("value").alias("high"),
        col("tile").alias("left_tile"),
        explode(sequence("tile", col("tiles") - 1)).alias("right_tile"),
    )
    return one_bit_pairs_df.unionByName(exact_pairs_df)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def _find_pairs_within_distance(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cross join each tile pair and return unequal fingerprints within ``max_distance`` bits."""
    right_counts = np.repeat(_list_lengths(right), _list_lengths(left))
    right_offsets = np.repeat(
        np.cumsum(_list_lengths(right)) - _list_lengths(right), _list_lengths(left)
    )
    a = np.repeat(left.flatten().to_numpy(), right_counts)
    b = right.flatten().to_numpy()[ranges(right_offsets, right_counts)]
    is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a != b)
    return a[is_match], b[is_match]


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]
