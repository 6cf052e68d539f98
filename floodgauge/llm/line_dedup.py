"""Near-duplicate line removal using only built-in Spark functions.

This is an exact Jaccard similarity self-join on the lines' word sets (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008):

1. Count the lines containing each word, and sort each line's words by ascending frequency.
2. Deduplicate lines with identical word sets, keeping the first occurrence.
3. Generate candidates by prefix filtering: similar sets must share a word in their prefixes. The
   join applies length and positional filters, and a bitmap bound on the number of differing words
   (Sandes, Teodoro and Melo, "Bitmap filter", 2020). For frequent words, the first two filters are
   also encoded in the join key, so lines of very different lengths are never compared. None of
   these filters introduces false negatives.
4. Verify the remaining candidates against their actual words.

One earlier match is enough to drop a line, so the pairs in a large cluster are never enumerated.
A semi-join first selects the lines that have any candidate. These are compared with their
candidates in random batches of increasing size, stopping at the first match.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from floodgauge.functions.reshape import evaluate_once
from floodgauge.llm.documents import document_key, text_or_empty, unique_column_name
from floodgauge.llm.runtime import materialize
from floodgauge.session import settings, ensure_min_partitions

# Words are counted per hash bucket to bound the size of the lookup table sent to every task. Any
# fixed word order gives exact results, so bucket collisions only add candidates.
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_LEVELS_PER_DOUBLING = 3
# A token packs a word's frequency level into the top byte, followed by this many hash bits.
_HASH_BITS = 56
_MAX_FREQUENCY_LEVEL = 127
# Minimum token value for a word that occurs in at least 256 lines.
_COMMON_FROM = 8 * _LEVELS_PER_DOUBLING << _HASH_BITS
_BANDS_PER_DOUBLING = 3
_UNROLLED_TOKENS = 128
_FIRST_BATCH, _BATCH_GROWTH = 4, 32
# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_TOLERANCE = 1e-12


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, drop_emptied: bool = False
) -> DataFrame:
    """Remove lines from ``text`` that are near-duplicates of an earlier line in the corpus.

    Lines are split on line feeds and ordered by document, then by position. Words are split on
    spaces, tabs and carriage returns, and compared case-insensitively. Two lines match if the
    Jaccard similarity of their word sets is at least ``threshold``, even if the earlier line is
    itself removed.

    Blank lines are always kept, so null, empty and blank texts are unchanged. If ``drop_emptied``
    is set, documents that lose all their words are dropped. Duplicate rows are treated as one
    document and get the same text. ``n_chars`` is recomputed if present, and all other columns
    are passed through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    key_col, kept_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "kept", "lines")
    )
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    kept_by_doc = _find_lines_to_keep(texts, threshold - _TOLERANCE).toDF(
        key_col, kept_col
    )
    joined = (
        docs.withColumn(key_col, document_key())
        .join(kept_by_doc.hint("shuffle_hash"), key_col, "left")
        .withColumn(lines_col, split("text", "\n"))
    )
    if drop_emptied:
        joined = joined.filter(col(kept_col).isNotNull() | _is_blank(text_or_empty()))
    blank_indices = array_compact(
        transform(lines_col, lambda line, i: when(_is_blank(line), i))
    )
    kept_indices = sort_array(concat(coalesce(kept_col, array()), blank_indices))
    deduped_text = array_join(
        transform(kept_indices, lambda i: get(lines_col, i)), "\n"
    )
    text = when(F.size(kept_col) == F.size(lines_col), col("text")).otherwise(
        deduped_text
    )
    result = joined.withColumn("text", text).drop(key_col, kept_col, lines_col)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", length("text").cast("bigint"))
    return result


def _find_lines_to_keep(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each ``document`` with the indices of its non-blank lines that have no earlier match."""
    # Rereading the hashes is cheaper than splitting the text again. Lost blocks are recomputed.
    lines = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        word_counts = _count_words(lines)
        word_sets = materialize(
            _build_word_sets(lines, word_counts, threshold), "line-sets"
        )
    finally:
        lines.unpersist(blocking=True)
    candidates = materialize(
        _find_candidate_postings(word_sets, _crowded_from(word_counts), threshold),
        "line-suspects",
    )
    candidate_lines = word_sets.join(
        candidates.select("line").hint("shuffle_hash"), "line", "left_semi"
    )
    texts = materialize(_fetch_line_texts(docs, candidate_lines), "line-texts")
    postings = _assign_batches(candidates).join(
        texts.drop("text").hint("shuffle_hash"), "line"
    )
    postings = materialize(postings, "line-postings")

    duplicates = word_sets.select("line", "origin").limit(0)
    for batch in range(postings.agg(F.max("batch") + 1).first()[0] or 0):
        probes = postings.join(duplicates.hint("shuffle_hash"), "line", "left_anti")
        matches = _find_duplicate_lines(
            probes, postings.filter(col("batch") == batch), texts, threshold
        )
        duplicates = duplicates.union(materialize(matches, "line-matches"))

    first_occurrences = word_sets.select(
        "origin.document", col("origin.number").alias("first")
    )
    duplicates = duplicates.select(
        "origin.document", col("origin.number").alias("matched")
    )
    return (
        first_occurrences.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("document")
        .agg(array_except(collect_list("first"), collect_list("matched")))
    )


def _is_blank(text: Column) -> Column:
    return ~text.rlike(r"[^ \t\r\n]")


def _normalize_text(text: Column) -> Column:
    """Lowercase and replace tabs and carriage returns with spaces, as a plain split is fastest."""
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    space_delimited = regexp_replace(text, r"[\t\r]", " ")
    return lower(when(has_tab_or_cr, space_delimited).otherwise(text))


def _words(line: Column) -> Column:
    """Split a line into words, keeping duplicates. Consecutive spaces yield empty strings."""
    return split(_normalize_text(line), " ")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with its ``document``, line ``number`` and distinct word ``hashes``."""
    hashes = array_distinct(transform(_words(col("line")), lambda word: xxhash64(word)))
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("number", "line"))
        .select(
            "document",
            "number",
            array_remove(hashes, xxhash64(lit(""))).alias("hashes"),
        )
    )


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(_NUM_BUCKETS - 1)


def _count_words(lines: DataFrame) -> DataFrame:
    words = lines.select(explode("hashes").alias("hash"))
    counts = words.groupBy(_bucket(col("hash")).alias("bucket")).count()
    hash_map_conf = {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_BUCKET_BITS)
    }
    with settings(lines.sparkSession, hash_map_conf):
        return materialize(counts, "word-counts")


def _frequency_levels(word_counts: DataFrame) -> Column:
    """Return an array of each bucket's frequency level, shifted into the top byte of a token."""
    level = least(
        floor(_LEVELS_PER_DOUBLING * log2("count")), lit(_MAX_FREQUENCY_LEVEL)
    )
    buckets = word_counts.sparkSession.range(_NUM_BUCKETS).toDF("bucket")
    entry = shiftleft("bucket", 8).bitwiseOR(level)
    entries = buckets.join(word_counts, "bucket", "left").agg(
        collect_list(entry).alias("entries")
    )
    levels = transform(
        sort_array("entries"), lambda entry: shiftleft(entry, _HASH_BITS)
    )
    return entries.select(levels).scalar()


def _crowded_from(word_counts: DataFrame) -> int:
    """Return the smallest token that may be a hot key, with too many postings to join in one task."""
    total_words = word_counts.agg(F.sum("count")).first()[0] or 0
    max_postings = max(4096, 16 * total_words / _NUM_BUCKETS)
    return int(_LEVELS_PER_DOUBLING * math.log2(max_postings)) << _HASH_BITS


def _build_word_sets(
    lines: DataFrame, word_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct word set with a ``line`` ID, its first ``origin`` and filter columns."""

    def to_token(word_hash: Column) -> Column:
        # Spark sorts arrays of non-nullable elements without boxing, hence the coalesce.
        level = col("levels")[_bucket(word_hash)]
        hash_bits = shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        return coalesce(level.bitwiseOR(hash_bits), lit(0))

    tokens = sort_array(transform("hashes", to_token))
    size = F.size("tokens")
    profile = struct(
        struct("document", "number").alias("origin"),
        size.alias("size"),
        F.slice("tokens", 1, (size - ceil(threshold * size) + 1).cast("int")).alias(
            "prefix"
        ),
    )
    return (
        lines.withColumn("levels", _frequency_levels(word_counts))
        .select("document", "number", tokens.alias("tokens"))
        .select(
            xxhash64("tokens").alias("digest"),
            _token_bitmap(odd_only=False).alias("all_bits"),
            _token_bitmap(odd_only=True).alias("high_bits"),
            profile.alias("profile"),
        )
        .groupBy("digest", "all_bits", "high_bits")
        .agg(F.min("profile").alias("first"))
        .filter(col("first.size") > 0)
        .withColumn("low_bits", col("all_bits").bitwiseXOR(col("high_bits")))
        .select(
            monotonically_increasing_id().alias("line"),
            "first.*",
            "low_bits",
            "high_bits",
        )
    )


def _token_bitmap(odd_only: bool) -> Column:
    """Build a 64-bit XOR bitmap in which each token flips one bit.

    The bitmaps of the odd and even tokens together form a 128-bit signature. Spark interprets
    lambdas but generates code for plain expressions, so the loop is unrolled for the first tokens.
    """
    bit_sql = f"shiftleft({'{0} & 1' if odd_only else '1L'}, hash({{0}}))".format

    def build_xor_sql(start: int, end: int) -> str:
        if end - start == 1:
            return bit_sql(f"get(tokens, {start})")
        mid = (start + end) // 2
        return f"({build_xor_sql(start, mid)} ^ if(size(tokens) > {mid}, {build_xor_sql(mid, end)}, 0L))"

    tail_sql = f"slice(tokens, {_UNROLLED_TOKENS + 1}, size(tokens))"
    tail_sql = f"aggregate({tail_sql}, 0L, (bits, token) -> bits ^ {bit_sql('token')})"
    return expr(f"{build_xor_sql(0, _UNROLLED_TOKENS)} ^ {tail_sql}")


def _is_candidate_pair(threshold: float) -> Column:
    """Check whether postings ``a`` and ``b`` could be the rarest shared word of two similar sets."""
    size_a = col("a.size").cast("double")
    size_b = col("b.size").cast("double")
    min_overlap = (size_a + size_b) * (threshold / (1 + threshold))
    length_filter = (size_a >= size_b * threshold) & (size_b >= size_a * threshold)
    position_filter = (col("a.remaining") >= min_overlap) & (
        col("b.remaining") >= min_overlap
    )
    low_distance, high_distance = (
        bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))).cast("double")
        for name in ("low_bits", "high_bits")
    )
    bitmap_filter = low_distance + high_distance <= size_a + size_b - 2 * min_overlap
    return (
        (col("a.token") == col("b.token"))
        & bitmap_filter
        & length_filter
        & position_filter
    )


def _overlap_bands(threshold: float) -> Column:
    """Return the log-scale bands that cover a posting's possible required overlaps.

    A pair's required overlap is at least ``threshold`` times the size of either set, and cannot
    exceed the tokens remaining in either. Both postings therefore include the band of that overlap.
    Rare words have too few postings to be worth splitting, so they get a single band.
    """
    min_band, max_band = (
        floor(_BANDS_PER_DOUBLING * log2(overlap))
        for overlap in (ceil(threshold * col("size")), col("remaining"))
    )
    single_band = array(lit(0).cast("bigint"))
    return when(col("token") < _COMMON_FROM, single_band).otherwise(
        sequence(min_band, max_band)
    )


def _find_candidate_postings(
    word_sets: DataFrame, min_hot_token: int, threshold: float
) -> DataFrame:
    """Return the prefix postings that may match another set. Hot keys pass through unfiltered."""
    postings = (
        word_sets.select("*", posexplode("prefix").alias("position", "token"))
        .withColumn("remaining", col("size") - col("position"))
        .withColumn("band", explode(_overlap_bands(threshold)))
        .withColumn("token", col("token").bitwiseXOR(col("band")))
        .drop("origin", "prefix", "position", "band")
    )
    rare = postings.filter(col("token") < min_hot_token)
    join_condition = _is_candidate_pair(threshold) & (col("a.line") != col("b.line"))
    candidates = rare.alias("a").join(
        rare.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return candidates.union(postings.filter(col("token") >= min_hot_token))


def _fetch_line_texts(docs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``origin`` and the ``text`` at that position."""
    lines_by_doc = candidate_lines.groupBy("origin.document").agg(
        collect_list(struct("line", "origin")).alias("wanted")
    )

    def with_text(line: Column) -> Column:
        return line.withField("text", get("lines", line["origin"]["number"]))

    return (
        docs.select(document_key().alias("document"), "text")
        .join(lines_by_doc.hint("shuffle_hash"), "document")
        .select("wanted", evaluate_once(lines=split("text", "\n")))
        .select(inline(transform("wanted", with_text)))
        .distinct()
    )


def _assign_batches(postings: DataFrame) -> DataFrame:
    """Assign each token's postings pseudorandomly to batches of geometrically increasing size."""
    posting_counts = materialize(postings.groupBy("token").count(), "posting-counts")
    rank = col("count") * (pmod(xxhash64("line"), lit(1 << 40)) / (1 << 40))
    batch = ceil(log(float(_BATCH_GROWTH), greatest(rank / _FIRST_BATCH, lit(1))))
    with_counts = postings.join(posting_counts.hint("shuffle_hash"), "token")
    return with_counts.withColumn("batch", batch).drop("count")


def _find_duplicate_lines(
    probes: DataFrame, candidates: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``line`` and ``origin`` of ``probes`` matching an earlier line in ``candidates``."""
    is_later = col("a.origin") > col("b.origin")
    min_overlap = (col("a.size") + col("b.size")) * (threshold / (1 + threshold))
    pairs = (
        probes.alias("a")
        .join(candidates.alias("b"), _is_candidate_pair(threshold) & is_later)
        .select("a.line", "a.origin", col("b.line").alias("earlier"), min_overlap)
        .distinct()
    )
    later_texts, earlier_texts = (
        texts.select("line", "text").alias(side) for side in "ab"
    )
    shared_words = array_remove(
        array_intersect(_words(col("a.text")), _words(col("b.text"))), ""
    )
    return (
        pairs.toDF("later", "origin", "earlier", "needed")
        .join(later_texts, col("later") == col("a.line"))
        .join(earlier_texts, col("earlier") == col("b.line"))
        .filter(F.size(shared_words) >= col("needed"))
        .select("a.line", "origin")
        .distinct()
    )
