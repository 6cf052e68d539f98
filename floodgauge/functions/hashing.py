"""Deterministic row hashes that are stable across partitioning, row order and task retries."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftrightunsigned, struct

_DOUBLE_BITS = 53


def content_hash(col_names: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns, including a null indicator for each."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in col_names)
    return expr(f"xxhash64({int(seed)}L, {hash_args})")


def content_digest(col_names: Collection[str]) -> Column:
    """Return a 128-bit digest of the columns. Collisions are unlikely even at a trillion rows."""
    return struct(
        content_hash(col_names, seed=1), content_hash(reversed(list(col_names)), seed=2)
    )


def deterministic_uniform(col_names: Iterable[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the given columns and ``seed``."""
    top_bits = shiftrightunsigned(content_hash(col_names, seed), 64 - _DOUBLE_BITS)
    return top_bits / float(2**_DOUBLE_BITS)
