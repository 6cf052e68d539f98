"""Test that the q-gram filter has no false negatives. All benchmark items are synthetic."""

import random

import pytest

from floodgauge.llm import qgrams
from floodgauge.llm.arrays import normalize_texts
from floodgauge.llm.decontamination import SearchConfig, drop_contaminated, find_leaks
from tests.compare import rows
from tests.llm.corpora import (
    make_docs_df,
    sort_nulls_first,
    edge_case_docs,
    generate_text,
)


def _substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def _apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    edit_ops = rng.choice([[(1, "")], [(0, "x")], [(1, "x"), (1, ""), (0, "x")]])
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize("seed", range(4))
def test_search_matches_brute_force_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    monkeypatch.setattr(qgrams, "_BANDS_AT_ONCE", 50)
    rng = random.Random(seed)

    def random_text(*lengths: int) -> str:
        return "".join(rng.choices("abé", k=rng.choice(lengths)))

    passages = [
        random_text(12),
        random_text(25),
        random_text(40),
        random_text(40),
        "a" * 30,
    ]
    texts = ["", "a" * 90, passages[2][:20], passages[2][20:]]
    for _ in range(60):
        edited_passage = _apply_random_edits(
            rng.choice(passages), rng.randrange(9), rng
        )
        texts.append(random_text(0, 20) + edited_passage + random_text(0, 20))
    expected = [
        [text_idx, passage_idx, distance]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (distance := _substring_edit_distance(passage, text))
        <= len(passage) * 15 // 100
    ]
    index = qgrams.PassageIndex(passages, q=4, error_rate=0.15)
    assert index.search(*normalize_texts(texts)).tolist() == expected
    assert index.search(*normalize_texts(["", "?"])).tolist() == []


def test_detects_modified_quotes_and_keeps_clean_documents(spark):
    long_item = generate_text(1, 70)
    short_item = generate_text(2, 9)
    null_id_item = generate_text(3, 20)
    items = [
        (1, long_item),
        (2, short_item),
        (2, short_item),
        (None, null_id_item),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    item_ids_by_quote = {
        long_item.upper().replace("SS", "ß").replace(" ", ",\n "): [1],
        long_item[120:275]: [1],
        long_item[:70]: [1],
        _apply_random_edits(long_item, 15, random.Random(1)): [1],
        f"{short_item} {long_item}": [1, 2],
        null_id_item: [],
    }
    contaminated_docs = [
        (n, f"{generate_text(n + 10, 50)} {quote}")
        for n, quote in enumerate(item_ids_by_quote)
    ]
    clean_docs = [
        (50, long_item[:35]),
        (51, " ".join(reversed(long_item.split()))),
        *edge_case_docs(),
    ]
    docs_df = make_docs_df(spark, contaminated_docs + clean_docs)
    benchmark_df = make_docs_df(spark, items, "item_id")

    expected = [
        (n, True, item_ids) for n, item_ids in enumerate(item_ids_by_quote.values())
    ]
    expected += [(doc_id, False, []) for doc_id, _ in clean_docs]
    leaks_df = find_leaks(docs_df, benchmark_df, SearchConfig(block_passages=4))
    assert rows(leaks_df, "doc_id", "contaminated", "item_ids") == sort_nulls_first(
        expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and rows(
        clean_df, "doc_id", "text"
    ) == sort_nulls_first(clean_docs)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(expected)


def test_detects_short_quote_at_every_offset(spark):
    items = [
        generate_text(4, 60),
        " ".join(word[:2] for word in generate_text(5, 40).split()),
    ]
    quotes = [
        (" ".join(words[start : start + 13]), item_id)
        for item_id, words in enumerate(map(str.split, items))
        for start in range(len(words) - 12)
    ]
    quotes += [
        (items[0][start : start + 100], 0) for start in range(len(items[0]) - 99)
    ]
    texts = [
        f"{generate_text(6, 9)} {quote} {generate_text(7, 9)}" for quote, _ in quotes
    ]
    leaks_df = find_leaks(
        make_docs_df(spark, enumerate(texts)),
        make_docs_df(spark, enumerate(items), "item_id"),
    )
    expected = [(n, [item_id], 0) for n, (_, item_id) in enumerate(quotes)]
    assert rows(leaks_df, "doc_id", "item_ids", "fewest_edits") == expected


def test_detects_item_with_middle_line_removed(spark):
    first = generate_text(8, 14)
    middle = generate_text(9, 8)
    last = generate_text(10, 8)
    benchmark_df = make_docs_df(spark, [(1, f"{first}\n{middle}\n{last}")], "item_id")
    docs_df = make_docs_df(spark, [(1, f"{first}\n{last}"), (2, generate_text(11, 30))])
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(2,)]


def test_short_items_require_exact_whole_word_match(spark, caplog):
    items = [(1, "Who wrote Zorbel?"), (2, "Why so?"), (3, "Yes"), (4, "?")]
    expected = {
        "who wrote zorbel": [1],
        "And WHO wrote\nZorbel, then? Why so": [1, 2],
        "Why so, again?": [2],
        "who wrote zorbels": [],
        "anywho wrote zorbel": [],
        "who wrote zorbal": [],
        "yes, who wrote": [],
        "zorbel": [],
    }
    leaks_df = find_leaks(
        make_docs_df(spark, enumerate(expected)), make_docs_df(spark, items, "item_id")
    )
    assert rows(leaks_df, "doc_id", "item_ids") == list(enumerate(expected.values()))
    assert "too short to seek: 2" in caplog.text
