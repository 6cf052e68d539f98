"""Inspection and maintenance of the tables that the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodgauge.sources.table import Table, read_table


def show_table(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Return the current rows of a table that match a SQL predicate."""
    return read_table(spark, path).filter(where)


def compact_table(spark: SparkSession, path: str) -> list[str]:
    """Compact a table into a single commit and return the superseded directories.

    Run this only while the job that writes to the table is stopped.
    """
    table = Table.open(spark, path)
    table.compact()
    return table.superseded()
