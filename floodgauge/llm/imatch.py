"""I-Match document fingerprints, implemented with built-in Spark functions.

Only terms with mid-range inverse document frequency (IDF) are used: common terms are uninformative,
and rare terms are often noise. A hash of a document's sorted distinct terms from that lexicon is
invariant to reordering and to changes in all other words. Hashes over random subsets of the lexicon
are also invariant to changes in the terms that they exclude (Kolcz, Chowdhury and Alspector,
"Improved robustness of signature-based near-replica detection via lexicon randomization", 2004).

Here each subset is smaller than the previous one by a constant factor. Hashes of large subsets match
only for near-duplicates, while those of small subsets also match after heavy editing, so the number
of matching hashes estimates the similarity of two documents.

A large cluster of duplicates or near-duplicates makes its own terms common. A document that consists
mostly of common terms therefore uses those too, as a secondary lexicon.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    shiftleft,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from floodgauge.llm.documents import document_key, text_or_empty
from floodgauge.llm.runtime import materialize
from floodgauge.session import ensure_min_partitions

NUM_SUBSETS = 32
SUBSET_SHRINK_FACTOR = 0.8

# A lexicon row is two 64-bit integers, so this many rows take about 50 MB as a hash table.
_MAX_BROADCAST_TERMS = 1_000_000
_SUBSET_BATCH_SIZE = 8
_MAJORITY_FRACTION = 2 / 3


@dataclass(frozen=True)
class Lexicon:
    """The terms used to compute fingerprints.

    Each row of ``terms`` has a ``term`` hash and its ``code``: the upper 32 bits of that hash,
    followed by a bitmask of the subsets that contain the term. ``common`` has the same schema and
    holds the terms that are too frequent for ``terms``. ``size`` is the total row count of both.
    """

    terms: DataFrame
    common: DataFrame
    size: int


def build_lexicon(
    docs_df: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0, seed: int = 0
) -> Lexicon:
    """Build a lexicon of terms with ``min_idf <= ln(total rows / rows with the term) <= max_idf``.

    Terms are lower-case runs of letters and digits. ``max_idf`` requires a term to occur in a fixed
    fraction of the documents, so the lexicon size stays bounded as the corpus grows.
    """
    idf = log(lit(docs_df.count()) / col("count"))
    sampling_hashes = [
        pmod(xxhash64("term", lit(seed), lit(subset_id)), lit(1 << 32))
        for subset_id in range(NUM_SUBSETS)
    ]
    membership_bits = [
        shiftleft(
            (sampling_hash < SUBSET_SHRINK_FACTOR**subset_id * (1 << 32)).cast(
                "bigint"
            ),
            subset_id,
        )
        for subset_id, sampling_hash in enumerate(sampling_hashes)
    ]
    code = functools.reduce(
        Column.bitwiseOR, membership_bits, col("term").bitwiseAND(-1 << NUM_SUBSETS)
    )
    terms_df = (
        ensure_min_partitions(docs_df.select("text"))
        .select(explode(_term_hashes()).alias("term"))
        .groupBy("term")
        .count()
        .filter(idf <= max_idf)
        .select("term", code.alias("code"), (idf < min_idf).alias("common"))
    )
    terms_df = materialize(terms_df, "lexicon")
    mid_idf_df = terms_df.filter("NOT common")
    common_df = terms_df.filter("common")
    return Lexicon(
        mid_idf_df.drop("common"), common_df.drop("common"), terms_df.count()
    )


def compute_fingerprints(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``fingerprint``, one hash per subset.

    A hash is null if the document has no terms in that subset. The first subset is the whole
    lexicon; a document with no lexicon terms, such as an empty one, falls back to its text hash
    there, so it matches only exact duplicates. Duplicate rows produce a single row. Common terms
    are included if they make up over two thirds of a document's distinct terms.
    """
    lexicon_df = lexicon.terms.unionByName(
        lexicon.common.toDF("term", "common_code"), allowMissingColumns=True
    )
    mid_idf_codes = collect_list("code")
    common_codes = collect_list("common_code")
    is_mostly_common = F.size(common_codes) > count("term") * _MAJORITY_FRACTION
    selected_codes = when(
        is_mostly_common, concat(mid_idf_codes, common_codes)
    ).otherwise(mid_idf_codes)
    should_broadcast = lexicon.size <= _MAX_BROADCAST_TERMS
    codes_df = (
        ensure_min_partitions(docs_df.select("doc_id", "text"))
        .select(document_key().alias("document"), "text")
        .select("document.*", posexplode_outer(_term_hashes()).alias("place", "term"))
        .join(broadcast(lexicon_df) if should_broadcast else lexicon_df, "term", "left")
        .groupBy("text_hash", "doc_id")
        .agg(sort_array(selected_codes).alias("codes"))
    )
    subsets = concat(*map(_subset_codes, range(0, NUM_SUBSETS, _SUBSET_BATCH_SIZE)))

    def hash_subset(codes: Column, subset_id: Column) -> Column:
        fallback_hash = when(subset_id == 0, col("text_hash"))
        return when(F.size(codes) > 0, xxhash64(codes)).otherwise(fallback_hash)

    return codes_df.select(
        "doc_id", transform(subsets, hash_subset).alias("fingerprint")
    )


def estimate_jaccard_similarity(a: Column, b: Column) -> Column:
    """Estimate the Jaccard similarity J, from 0 to 1, of two fingerprints' lexicon terms.

    Summed over geometrically shrinking subsets, the probability that a subset contains a shared
    term and no unshared term is ``log(1 - J) / log(SUBSET_SHRINK_FACTOR)``, regardless of document
    length.
    """
    num_matches = F.size(
        F.filter(zip_with(a, b, lambda x, y: x == y), lambda is_match: is_match)
    )
    return when(a == b, 1.0).otherwise(
        1 - F.pow(lit(SUBSET_SHRINK_FACTOR), num_matches)
    )


def _subset_codes(first: int) -> Column:
    """Return the ``codes`` in each subset of the batch that starts at subset ``first``.

    Codes that are in none of the batch's subsets are filtered out once, up front.
    """
    subset_masks = [
        1 << subset_id for subset_id in range(first, first + _SUBSET_BATCH_SIZE)
    ]

    def filter_by_mask(codes: Column, mask: int) -> Column:
        return F.filter(codes, lambda code: code.bitwiseAND(mask) > 0)

    batch_codes = array(filter_by_mask(col("codes"), sum(subset_masks)))
    return transform(
        batch_codes,
        lambda codes: array(*(filter_by_mask(codes, mask) for mask in subset_masks)),
    )[0]


def _term_hashes() -> Column:
    """Return the hashes of a document's distinct terms."""
    words = split(lower(text_or_empty()), r"[^\p{L}\p{N}]+")
    hashes = array_distinct(transform(words, lambda word: xxhash64(word)))
    return array_remove(hashes, xxhash64(lit("")))
