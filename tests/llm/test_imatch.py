"""Test that I-Match fingerprints depend on exactly the terms in their lexicon subsets."""

import itertools
import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, col

from floodgauge.llm import imatch
from tests.compare import records, rows
from tests.llm.corpora import make_docs_df, edge_case_docs, generate_text


def _term_hashes(text: str) -> set[int]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {xxhash.xxh64_intdigest(word.encode(), 42) for word in words}


def test_hashes_match_iff_subset_terms_match(spark, monkeypatch):
    texts = [f"the {generate_text(n, 40)}" for n in range(40)]
    texts += [
        ", ".join(reversed(texts[0].split()[1:])) + " Unique",
        texts[1] + " " + texts[2][:30],
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    lexicon = imatch.build_lexicon(docs_df, min_idf=1.0, max_idf=3.2)

    doc_freqs = Counter(term for text in texts for term in _term_hashes(text))
    expected_terms = {
        term for term, n in doc_freqs.items() if 1.0 <= math.log(len(texts) / n) <= 3.2
    }
    subset_masks = {term % 2**64: mask for term, mask in rows(lexicon.terms)}
    assert subset_masks.keys() == expected_terms
    fingerprints = dict(rows(imatch.compute_fingerprints(docs_df, lexicon)))
    assert fingerprints[0] == fingerprints[40]
    doc_terms = [_term_hashes(text) & expected_terms for text in texts]
    for subset in range(imatch.NUM_SUBSETS):
        subset_terms = [
            {term for term in terms if subset_masks[term] >> subset & 1}
            for terms in doc_terms
        ]
        for a, b in itertools.combinations(range(len(texts)), 2):
            assert (fingerprints[a][subset] == fingerprints[b][subset]) == (
                subset_terms[a] == subset_terms[b]
            )

    monkeypatch.setattr(imatch, "_MAX_BROADCAST_TERMS", 0)
    assert dict(rows(imatch.compute_fingerprints(docs_df, lexicon))) == fingerprints


def test_estimate_approximates_jaccard_similarity(spark):
    shifts = [0, 20, 100, 200]
    docs_df = make_docs_df(
        spark,
        [
            (
                10 * n + variant,
                " ".join(f"w{n}x{word}" for word in range(shift, shift + 200)),
            )
            for n in range(60)
            for variant, shift in enumerate(shifts)
        ],
    )
    fingerprints_df = imatch.compute_fingerprints(
        docs_df, imatch.build_lexicon(docs_df)
    )
    pairs_df = fingerprints_df.withColumn(
        "first", col("doc_id") - col("doc_id") % 10
    ).join(fingerprints_df.toDF("first", "original"), "first")
    similarity = imatch.estimate_jaccard_similarity(col("fingerprint"), col("original"))
    means = [
        mean
        for _, mean in rows(pairs_df.groupBy(col("doc_id") % 10).agg(avg(similarity)))
    ]
    assert means == pytest.approx(
        [(200 - shift) / (200 + shift) for shift in shifts], abs=0.1
    )
    assert (means[0], means[-1]) == (1.0, 0.0)


def test_documents_without_lexicon_terms_match_only_exact_duplicates(spark):
    docs_df = make_docs_df(spark, edge_case_docs())
    actual = records(
        imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df))
    )
    fingerprints = {row["doc_id"]: row["fingerprint"] for row in actual}
    assert len(actual) == len(set(edge_case_docs()))
    assert fingerprints[9001] == fingerprints[9002] != fingerprints[9003]


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_near_duplicates_are_similar_when_cluster_is_one_third_of_corpus(spark, ending):
    text = generate_text(100, 200)
    other_texts = [generate_text(n, 60) for n in range(40)]
    docs_df = make_docs_df(
        spark, enumerate([*(text + ending.format(n) for n in range(20)), *other_texts])
    )
    variants = [text, f"x{text}", text[:-250] + other_texts[0][:250], other_texts[1]]
    fingerprints_df = imatch.compute_fingerprints(
        make_docs_df(spark, enumerate(variants)), imatch.build_lexicon(docs_df)
    )
    pairs_df = fingerprints_df.crossJoin(
        fingerprints_df.filter("doc_id = 0").toDF("first", "original")
    )
    similarity = imatch.estimate_jaccard_similarity(col("fingerprint"), col("original"))
    _, typo_score, edited_score, unrelated_score = dict(
        rows(pairs_df.select("doc_id", similarity))
    ).values()
    assert typo_score > 0.9 and edited_score > 0.3 and unrelated_score == 0
