"""Tests for the named corpus queries and the corpus pipeline. All injected texts are synthetic."""

import hashlib
import inspect
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from floodgauge.llm import corpus, packing, queries
from tests.compare import assert_same_rows, records, rows, run_sql
from tests.llm.corpora import edge_case_docs, generate_text

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(function.__annotations__.values()) == ["SparkSession", "str", "DataFrame"]
    and not function.__name__.startswith("_")
]


def _write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in corpus.SCHEMAS.items():
        arrow_types = {"bigint": pa.int64(), "string": pa.string()}
        schema = pa.schema(
            {column: arrow_types[type_name] for column, type_name in columns.items()}
        )
        table_rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(table_rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert rows(query(spark, _write_corpus(tmp_path))) == []


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries.URL_VERDICTS_SQL, sample_dir)
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)


def test_secret_spans_returns_span_list_and_digest(spark, tmp_path):
    corpus_dir = _write_corpus(tmp_path, documents=[(1, "é token=0123456789abcdef")])
    span_list = "assign:2:24,hex:8:24"
    digest = hashlib.sha256(span_list.encode()).hexdigest()
    assert rows(queries.secret_spans(spark, corpus_dir)) == [
        (1, 1, 0, 1, digest, span_list)
    ]


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(
        rows(pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "toxic")
    )
    scored = records(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored
    )
    held_out_rows = [
        row for row in scored if row["held_out"] and row["doc_id"] in labels
    ]
    error_count = sum(
        row["predicted"] != labels[row["doc_id"]] for row in held_out_rows
    )
    assert error_count <= 0.6 * sum(labels[row["doc_id"]] for row in held_out_rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(99) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    docs, labels = (
        [(doc_id, value) for doc_id in held_out_ids] for value in ("blockhead", 1)
    )
    corpus_dir = _write_corpus(tmp_path, documents=docs, labels=labels)
    assert len(queries.train_toxicity_model(spark, corpus_dir).weights) == 0


def test_each_pipeline_stage_removes_its_target_content(spark, tmp_path):
    benchmark_text = generate_text(500, 30)
    long_text = generate_text(501, 300)
    docs = [(n, generate_text(n, 12) + " blockhead" * 3 * (n % 2)) for n in range(80)]
    docs += [
        (100, long_text),
        (101, long_text[:700] + long_text[700:].replace(" ", "\n", 1)),
        (102, f"{generate_text(502, 20)} {benchmark_text}"),
        (103, f"{docs[0][1]}\nthe"),
        (104, docs[2][1]),
        *edge_case_docs(),
    ]
    labels = [(n, n % 2) for n in range(80)]
    corpus_dir = _write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )
    first_pieces = rows(
        corpus_pipeline.run(spark, corpus_dir).filter("piece = 0"), "doc_id", "length"
    )

    edge_case_ids = [9001, 9004, 9005, 9006, 9006, 2**63 - 1]
    expected = [None, -(2**63), *range(0, 80, 2), 100, 103, *edge_case_ids]
    assert [doc_id for doc_id, _ in first_pieces] == expected
    assert (103, 2) in first_pieces


def test_final_pipeline_stage_outputs_token_ids(spark, tmp_path):
    corpus_dir = _write_corpus(
        tmp_path, documents=[(1, generate_text(1, 2000)), (2, generate_text(2, 20))]
    )
    docs_df = corpus.read_corpus_table(spark, corpus_dir, "documents")
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    pieces = rows(
        packing.tokenize_and_split(docs_df, corpus.resolve_tokenizer_path()),
        "doc_id",
        "piece",
        "ids",
    )
    expected = [(*piece, zlib.crc32(piece[-1])) for piece in pieces]
    assert rows(packed_df, "doc_id", "piece", "ids", "ids_crc32") == expected
