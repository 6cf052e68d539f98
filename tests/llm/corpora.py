"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Caller column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "document",
    "_document",
    "_kept",
    "line",
    "fingerprint",
    "group",
    "spans",
    "a.b",
]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzß" for vowel in "aeiouéä"
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def edge_case_docs() -> list[Doc]:
    """Return null, empty, blank and long texts, duplicate rows, and null, shared or extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (9004, generate_text(9004, 60_000)),
        (9005, generate_text(9005, 30)),
        (9005, generate_text(9005, 30)),
        (9006, generate_text(9006, 30)),
        (9006, generate_text(9007, 30)),
        (None, generate_text(9008, 30)),
        (-(2**63), "😀 İstanbul\u00a0ΣΟΦΟΣ \x00 e\u0301"),
        (2**63 - 1, "one"),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of the documents that also includes :data:`COLLIDING_COLUMNS`."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "x")
    rows = [{id_column: doc_id, "text": text, **extra_columns} for doc_id, text in docs]
    schema = pa.schema(
        {id_column: pa.int64()}
        | dict.fromkeys(["text", *COLLIDING_COLUMNS], pa.string())
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of :func:`tests.compare.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
