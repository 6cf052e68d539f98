"""Split a message backlog into chunks in arrival order, regardless of input file boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds

from floodgauge.functions.periods import TimeRanges
from floodgauge.functions.times import MINUTE
from floodgauge.session import materialise
from floodgauge.streaming.runner import MicroBatch


class BacklogChunk(NamedTuple):
    """The messages in the ``arrivals`` time range. ``waiting`` is the remaining backlog size."""

    rows: DataFrame
    label: str
    arrivals: TimeRanges
    waiting: int


def split_backlog(batch: MicroBatch, max_messages: int) -> Iterator[BacklogChunk]:
    """Split a batch into chunks of about ``max_messages``, on whole seconds of arrival time.

    Boundaries are computed from exact counts, so they are deterministic on replay. An oversized
    batch is sorted and materialised once, so that each chunk reads only its own range.
    """
    if batch.size <= max_messages:
        yield BacklogChunk(batch.rows, batch.label, batch.arrivals, waiting=0)
        return
    messages = batch.rows.withColumn("second", unix_seconds("received_at"))
    backlog = materialise(messages.orderBy("second"), "backlog")
    chunk_bounds = (
        backlog.groupBy("second")
        .count()
        .withColumn("done", F.sum("count").over(Window.orderBy("second")))
        .groupBy(expr(f"(done - count) div {max_messages}").alias("number"))
        .agg(F.min("second"), F.max("second"), F.max("done"))
    )
    for chunk_no, min_second, max_second, cumulative_count in sorted(
        chunk_bounds.collect()
    ):
        chunk_df = backlog.filter(col("second").between(min_second, max_second)).drop(
            "second"
        )
        arrivals = TimeRanges(((min_second - min_second % MINUTE, max_second + 1),))
        yield BacklogChunk(
            chunk_df,
            f"{batch.label}_{chunk_no}",
            arrivals,
            batch.size - cumulative_count,
        )
