"""Corpus directory layout: each table is stored as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from floodgauge.sources.inputs import check_schema

# Required columns for each table. Extra columns are passed through.
SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "toxic": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the corpus directory and validate its schema."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    check_schema(df, SCHEMAS[name], path)
    return df


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout, whose labels must not be trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")
