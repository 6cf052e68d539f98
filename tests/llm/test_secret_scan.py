"""Tests for pattern- and randomness-based secret detection. All keys and passwords are fake."""

import random

import pytest

from floodgauge.llm import randomness
from floodgauge.llm.randomness import ALPHABETS
from floodgauge.llm.secret_scan import scan_secrets
from tests.compare import records
from tests.llm.corpora import make_docs_df, edge_case_docs


def _random_key(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def _scan_secrets(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    result = records(
        scan_secrets(make_docs_df(spark, enumerate(texts)), **options).orderBy("doc_id")
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in row["spans"]]
        for text, row in zip(texts, result, strict=True)
    ]


def test_patterns_match_at_minimum_length(spark):
    hex_digits = "0123456789abcdef"
    expected = {
        "😀 API_Key\" : 'aaaaaaaaaaaa'": [("assign", "API_Key\" : 'aaaaaaaaaaaa")],
        "password=aaaaaaaaaaa": [],
        "token=secret :aaaaaaaaaaaa": [],
        "to\u212aen=aaaaaaaaaaaa token\t=aaaaaaaaaaaa": [],
        f"AKIA{'A' * 13} AKIA{'A' * 14}": [("access", f"AKIA{'A' * 14}")],
        f"{hex_digits[1:]} secret={hex_digits}": [
            ("assign", f"secret={hex_digits}"),
            ("hex", hex_digits),
        ],
    }
    assert _scan_secrets(spark, list(expected)) == list(expected.values())


def test_flags_random_keys_but_not_long_identifiers(spark):
    encodings = ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [_random_key(n, encodings[n % 6], 24 + n % 40) for n in range(300)]
    identifiers = [
        "getAccountBalanceForCustomer2",
        "AbstractSingletonProxyFactoryBean",
        "docs/reference/configuration/index",
        "a-rather-long-article-title-2024",
        "ABCDEFGHIJKLMNOPqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "Donaudampfschifffahrtsgesellschaft",
        "12345678901234567890123",
    ]
    doc_spans = _scan_secrets(
        spark, [f"é see {token}." for token in keys + identifiers * 20]
    )
    assert sum(
        ("random", key) in spans for key, spans in zip(keys, doc_spans)
    ) >= 0.97 * len(keys)
    assert {span for spans in doc_spans[len(keys) :] for span in spans} == {
        ("hex", identifiers[-1])
    }


def test_candidates_are_filtered_by_benjamini_hochberg_per_length_bucket(spark):
    fdr, tokens, expected_secrets = 0.2, [], set()
    for length, num_biased in ((24, 5), (48, 150)):
        bucket = [_random_key(n, "base62", length) for n in range(60)]
        bucket += [
            _random_key(n, "base62", length - 12) + "x" * 12 for n in range(num_biased)
        ]
        ranked = sorted(
            (randomness.combined_p_value(t, randomness.infer_encoding(t)), t)
            for t in bucket
        )
        significant_ranks = [
            rank
            for rank, (p, _) in enumerate(ranked, 1)
            if p <= fdr * rank / len(bucket)
        ]
        expected_secrets |= {token for _, token in ranked[max(significant_ranks) :]}
        tokens += bucket
    doc_spans = _scan_secrets(spark, tokens, false_discovery_rate=fdr)
    assert {token for spans in doc_spans for _, token in spans} == expected_secrets


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
@pytest.mark.parametrize("length", [20, 40, 200])
def test_combined_p_value_rarely_rejects_random_keys(encoding, length):
    p_values = [
        randomness.combined_p_value(_random_key(n, encoding, length), encoding)
        for n in range(2000)
    ]
    assert 0.01 < sum(p <= 0.05 for p in p_values) / len(p_values) < 0.06


def test_each_randomness_test_detects_its_target_pattern():
    ascending = list(range(16)) * 4
    assert randomness.symbol_uniformity_p_value(ascending, 16) > 0.99
    assert randomness.symbol_uniformity_p_value([1, 9] * 16, 16) < 1e-6
    assert randomness.runs_p_value(ascending, 16) < 1e-6
    assert randomness.serial_correlation_p_value(ascending, 16) < 1e-6


def test_edge_case_docs_each_return_one_row_without_spans(spark):
    result = records(scan_secrets(make_docs_df(spark, edge_case_docs())))
    assert [row["spans"] for row in result] == [[]] * len(edge_case_docs())


def test_detects_short_keys_and_keys_embedded_in_paths(spark):
    short_keys = [
        _random_key(1, "base32", 16),
        _random_key(2, "base62", 16),
        _random_key(3, "base62", 12),
    ]
    dash_key, slash_key = (
        _random_key(4, "base62", 10) + sep + _random_key(5, "base62", 10)
        for sep in "-/"
    )
    texts = [
        *short_keys,
        f"https://a.example/files/{dash_key}/view",
        f"old_backup-{slash_key}-copy",
    ]
    doc_spans = _scan_secrets(
        spark, [*texts, "docs/getting-started/first_steps", "555-010-0199"]
    )
    assert all(
        ("random", key) in spans
        for key, spans in zip([*short_keys, dash_key, slash_key], doc_spans)
    )
    assert doc_spans[len(texts) :] == [[], []]
