"""Document column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return the key that identifies and orders documents: a struct of ``doc_id`` and a text hash.

    The struct is never null, so a plain equi-join on it also matches documents with a null id.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def to_hex64(value: Column) -> Column:
    """Format a 64-bit value as 16 lower-case hexadecimal digits."""
    return lower(lpad(F.hex(value), 16, "0"))
