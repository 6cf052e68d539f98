"""Registry of all named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from floodgauge.plans import (
    dashboard,
    detection,
    history,
    ingest,
    learning,
    live,
    quality,
)
from floodgauge.sources.table import publish

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (quality, ingest, detection, history, dashboard, live, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query) and query.__module__ == module.__name__
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on ``data_dir`` and write the result as a table if ``output`` is given."""
    result = QUERIES[query](spark, data_dir)
    return publish(result, output) if output else result
