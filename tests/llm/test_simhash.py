"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floodgauge.llm import simhash
from tests.compare import rows
from tests.llm.corpora import (
    make_docs_df,
    sort_nulls_first,
    edge_case_docs,
    generate_text,
)
from tests.metrics import broadcast_rows


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return _to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def _connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def _pairs_within_distance(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_groups_near_duplicates_and_keeps_first_doc_per_group(spark):
    base_words = generate_text(1, 400).split()
    variants = [
        " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
        for n in range(0, 400, 20)
    ]
    texts = [
        *variants,
        "Two\x0bWords",
        "two words",
        "Ä b c",
        "ä b c",
        "a b c d",
        generate_text(2, 400),
    ]
    docs = [*enumerate(texts), *edge_case_docs()]
    fingerprints = {doc: _reference_fingerprint(doc[1]) for doc in docs}
    groups = _connected_components(
        fingerprints.values(), _pairs_within_distance(fingerprints.values(), 3)
    )
    members = {
        doc: sort_nulls_first(
            d for d in docs if fingerprints[d] in groups[fingerprints[doc]]
        )
        for doc in docs
    }
    assert 1 < len({fingerprints[doc] for doc in members[docs[0]]})

    docs_df = make_docs_df(spark, docs)
    expected = [(doc[0], fingerprints[doc], members[doc][0][0]) for doc in docs]
    assert rows(simhash.near_duplicate_groups(docs_df)) == sort_nulls_first(expected)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        {group[0] for group in members.values()}
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_link_fingerprints_matches_brute_force_components(spark, distance):
    rng, fingerprints = random.Random(distance), [0, 1 << 63, 2**64 - 1]
    for flippable_bits in [range(64)] * 12 + [range(32), range(40, 64), range(28, 36)]:
        cluster = [rng.getrandbits(64)]
        for _ in range(30):
            flipped_bits = rng.sample(flippable_bits, rng.randint(1, distance + 2))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints += cluster
    fingerprints = list(map(_to_signed_int64, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [[value] for value in [*fingerprints, None]], "fingerprint bigint"
    )
    edges = rows(
        simhash.link_fingerprints(fingerprints_df.coalesce(2), distance, tile_size=4)
    )
    assert _connected_components(fingerprints, edges) == _connected_components(
        fingerprints, _pairs_within_distance(fingerprints, distance)
    )


def _unrelated_docs(spark, num_docs: int):
    return spark.range(num_docs).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )


def test_drop_near_duplicates_avoids_corpus_sized_broadcasts(spark):
    with broadcast_rows(spark) as broadcast_sizes:
        assert (
            simhash.drop_near_duplicates(_unrelated_docs(spark, 2000)).count() == 2000
        )
    assert max(broadcast_sizes, default=0) < 100


def test_near_duplicate_groups_avoids_corpus_sized_broadcasts(spark):
    with broadcast_rows(spark) as broadcast_sizes:
        groups_df = simhash.near_duplicate_groups(_unrelated_docs(spark, 2000))
        assert rows(groups_df, "doc_id", "component_id") == [
            (n, n) for n in range(2000)
        ]
    assert max(broadcast_sizes, default=0) < 100
