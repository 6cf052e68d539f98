"""Grouped counts that can be reused within a query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from floodgauge.functions.values import all_not_null


def count_by(
    df: DataFrame, keys: Sequence[Column | str], count_column: str
) -> DataFrame:
    """Count rows by ``keys``, dropping null keys so that all consumers share one scan and shuffle.

    Spark reuses a shuffle only across identical subplans. Joins push not-null filters down into
    their inputs; applying those filters up front keeps the subplans identical.
    """
    counts = df.groupBy(*keys).agg(count("*").alias(count_column))
    return counts.filter(all_not_null(*counts.columns[:-1]))
