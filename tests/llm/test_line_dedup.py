"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest

from floodgauge.llm import line_dedup
from floodgauge.llm.line_dedup import dedup_lines
from tests.compare import rows
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_nulls_first,
    edge_case_docs,
    generate_text,
)


def _reference_dedup(docs: list[Doc], threshold: Fraction) -> list[Doc]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in text.split("\n"):
            words = frozenset(re.findall("[^ \t\r]+", line.lower()))
            similarities = (
                Fraction(len(words & other), len(words | other)) for other in seen
            )
            if not words or not any(
                similarity >= threshold for similarity in similarities
            ):
                retained_lines.append(line)
            seen.add(words)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def _generate_near_duplicate_lines(seed: int) -> list[Doc]:
    """Generate clusters of lines by small word edits, so many pairs fall at the threshold."""
    rng, lines = random.Random(seed), ["", " \t", "\r"]
    vocabulary = generate_text(seed, 600).split()
    for length, num_variants in [
        (1, 10),
        (4, 40),
        (5, 40),
        (9, 200),
        (20, 60),
        (45, 40),
        (250, 20),
    ]:
        cluster = [rng.sample(vocabulary, length)]
        for _ in range(num_variants):
            words = rng.choice(cluster)
            words = rng.sample(
                words, max(len(words) - rng.randint(0, 1 + length // 7), 1)
            )
            cluster.append(
                words + rng.sample(vocabulary, rng.randint(0, 1 + length // 7))
            )
        lines += [rng.choice([" ", "\t", "  "]).join(words) for words in cluster]
    lines += [line.replace("a", "A") + "\r" for line in lines[::20]]
    rng.shuffle(lines)
    return [(i - 30, "\n".join(lines[i::70])) for i in range(70)]


@pytest.mark.parametrize(
    "threshold, all_crowded", [("4/5", False), ("4/5", True), ("1/2", False)]
)
def test_removes_exactly_the_later_near_duplicates(
    spark, monkeypatch, threshold, all_crowded
):
    if all_crowded:
        monkeypatch.setattr(line_dedup, "_crowded_from", lambda counts: 0)
    docs = _generate_near_duplicate_lines(seed=all_crowded)
    threshold = Fraction(threshold)
    actual = rows(
        dedup_lines(make_docs_df(spark, docs), float(threshold)), "doc_id", "text"
    )
    assert actual == _reference_dedup(docs, threshold)


@pytest.mark.parametrize("threshold", ["4/5", "1/2"])
def test_splitting_common_words_by_overlap_preserves_all_matches(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(line_dedup, "_COMMON_FROM", 0)
    docs = _generate_near_duplicate_lines(seed=2)
    threshold = Fraction(threshold)
    actual = rows(
        dedup_lines(make_docs_df(spark, docs), float(threshold)), "doc_id", "text"
    )
    assert actual == _reference_dedup(docs, threshold)


def test_keeps_edge_case_documents_and_drops_emptied_documents(spark):
    long_line = edge_case_docs()[3][1]
    docs_with_duplicates = [
        (9100, f"{long_line} more\n\nnew line\nLine new"),
        (9101, "\nnew  line"),
    ]
    docs_df = make_docs_df(spark, edge_case_docs() + docs_with_duplicates).selectExpr(
        "*", "-1L AS n_chars"
    )
    result_df = dedup_lines(docs_df, drop_emptied=True)

    expected_docs = [*edge_case_docs(), (9100, "\nnew line")]
    expected = [
        (doc_id, text, None if text is None else len(text), "x")
        for doc_id, text in expected_docs
    ]
    assert result_df.columns == docs_df.columns
    assert rows(result_df, "doc_id", "text", "n_chars", "_kept") == sort_nulls_first(
        expected
    )
