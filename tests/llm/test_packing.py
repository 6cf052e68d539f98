"""Test that packing matches a reference best-fit decreasing algorithm and preserves all tokens."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from floodgauge.llm import packing, tokens
from floodgauge.llm.corpus import resolve_tokenizer_path
from tests.compare import records, rows
from tests.llm.corpora import (
    make_docs_df,
    sort_nulls_first,
    edge_case_docs,
    generate_text,
)


def _reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@pytest.mark.parametrize("seed", range(30))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 51), rng.randint(1, 20)), k=300)
    sequence_lengths = Counter()
    for slots in packing.plan_slots(Counter(lengths), capacity=50):
        for slot_idx in range(slots.end_rank - slots.first_rank):
            sequence_id, position = divmod(slot_idx, slots.per_sequence)
            sequence_id += slots.first_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.first_offset + position * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert sorted(sequence_lengths.values()) == _reference_best_fit(lengths, 50)
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_plan_size_does_not_grow_with_corpus():
    assert (
        len(packing.plan_slots({length: 10**12 // length for length in range(1, 2049)}))
        < 20_000
    )
    with pytest.raises(ValueError, match="1 to 2048"):
        packing.plan_slots({2049: 1})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 5000)
    tokenizer_json = Path(resolve_tokenizer_path()).with_name(name).read_text("utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"   \n\t\x1c\x85\xa0\u2003\u3000a7.é😀“",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    for max_fragments in (30, 30, 0, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(300)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[7:]
        ]
        assert encoder.encode(pa.array(texts)[7:]).to_pylist() == expected


def test_packed_sequences_preserve_all_document_tokens(spark):
    capacity = 64
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    docs = [(n, generate_text(n, n % 25)) for n in range(100)] + edge_case_docs()
    docs += [(100 + n, " a" * count) for n, count in enumerate([62, 63, 64, 127])]
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece, start, end - start, token_bytes))

    pieces_df = packing.tokenize_and_split(
        make_docs_df(spark, docs), resolve_tokenizer_path(), capacity
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "1 AS rank", "2 AS row", "3 AS offset"), capacity
    )
    assert rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_nulls_first(expected)
    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    sequence_lengths = sorted(len(ids) // 4 for ids in sequences.values())
    assert sequence_lengths == _reference_best_fit(
        [piece[3] for piece in expected], capacity
    )
    assembled = records(packing.assemble_sequences(packed_df))
    assert {row["sequence_id"]: row["ids"] for row in assembled} == sequences


def test_worker_releases_memory_after_tokenization(spark):
    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    docs_df = make_docs_df(spark, [(1, "one")])
    with patch.object(type(docs_df), "mapInArrow") as mock_map_in_arrow:
        packing.tokenize_and_split(docs_df, resolve_tokenizer_path())
    tokenize_batches = mock_map_in_arrow.call_args.args[0]
    batch = pa.record_batch(
        {"doc_id": range(400), "text": [generate_text(1, 4000)] * 400}
    )
    assert sum(map(len, tokenize_batches(iter([batch])))) >= 400
    rss_before_release = get_rss_mb()
    pa.default_memory_pool().release_unused()
    assert rss_before_release - get_rss_mb() < 8
