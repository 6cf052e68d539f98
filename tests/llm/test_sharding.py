"""Tests that the shard lookup table is balanced and stable, and rows go to their assigned shard."""

from collections import Counter

import pytest
import xxhash

from floodgauge.llm import sharding
from tests.compare import rows
from tests.llm.corpora import make_docs_df, sort_nulls_first, edge_case_docs


def test_slots_are_assigned_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert sharding.compute_slot_owners([2, 0, 1], table_size=7) == [
        1,
        0,
        1,
        0,
        2,
        2,
        0,
    ]


def test_slots_are_balanced_and_shard_removal_remaps_few_other_slots():
    before = sharding.compute_slot_owners(range(50))
    after = sharding.compute_slot_owners([shard for shard in range(50) if shard != 7])
    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        sharding.compute_slot_owners(shards, size)


def test_every_row_is_written_to_its_assigned_shard(spark, tmp_path):
    docs = [(n, f"text {n}") for n in range(50)] + edge_case_docs()
    docs_df = make_docs_df(spark, docs).selectExpr(
        "'old' AS shard", "*", "'old' AS slot"
    )
    written_df = sharding.write_shards(
        docs_df, f"{tmp_path}/out", [3, 5, 8], table_size=101
    )

    slot_owners = sharding.compute_slot_owners([3, 5, 8], 101)
    expected = []
    for doc_id, text in docs:
        digest = xxhash.xxh64_digest(
            (doc_id or 0).to_bytes(8, "little", signed=True), 42
        )
        slot = (
            42 if doc_id is None else int.from_bytes(digest, "big", signed=True)
        ) % 101
        expected.append((doc_id, text, "x", slot, slot_owners[slot]))
    assert rows(
        written_df, "doc_id", "text", "a.b", "slot", "shard"
    ) == sort_nulls_first(expected)
    assert {partition_dir.name for partition_dir in tmp_path.glob("out/*=*")} == {
        "shard=3",
        "shard=5",
        "shard=8",
    }
