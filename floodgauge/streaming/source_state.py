"""The live detector's per-source counters, advanced a micro-batch at a time.

Grouped state (``applyInPandasWithState``) would pull all of a flooding source's messages into one
Python process and sort them there. Here the work is split by source and slice of arrivals:

1. each slice is reduced to a summary of bounded size;
2. :mod:`floodgauge.streaming.expiry` steps through a source's summaries in order;
3. each slice gives its messages their counters, starting from what step 2 found.

Messages need ``message_id``, ``source_ip``, ``dest_port`` and ``at``, their arrival in
microseconds. They count in the order of ``at``, then ``message_id``, and pass through
:func:`with_slices` first.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    first,
    flatten,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodgauge.functions.times import MICROS
from floodgauge.functions.values import present
from floodgauge.streaming import expiry

_SLICE = ["source_ip", "slice_no"]
_ORDER = ["at", "message_id"]
_STEPS = from_arrow_schema(expiry.STEP_SCHEMA)
# A source's second is crowded if it holds this many messages of a sample of the batch.
_SAMPLE_SIZE = 512
_CROWDED = 4
_SLICES_PER_SECOND = _SAMPLE_SIZE + 1


def with_slices(messages: DataFrame) -> DataFrame:
    """Add ``slice_no``, which rises with the order of the messages and lies in one clock second.

    Copies of one record may all arrive at the same instant. A crowded second is therefore cut at
    each of its sampled messages, so that no slice holds more than a small part of the batch.
    """
    second = expr(f"(at - pmod(at, {MICROS})) div {MICROS}")
    sample = (
        messages.where(present("source_ip"))
        .select("source_ip", second.alias("second"), *_ORDER)
        .orderBy(xxhash64("message_id"))
        .take(_SAMPLE_SIZE)
    )
    sampled = Counter((row.source_ip, row.second) for row in sample)
    cuts = [row for row in sample if sampled[row.source_ip, row.second] >= _CROWDED]
    part = lit(0)
    if cuts:
        points = ", ".join(f"array({cut.at}L, {cut.message_id}L)" for cut in cuts)
        passed = expr(
            f"size(filter(array({points}), cut -> cut < array(at, message_id)))"
        )
        part = when(second.isin({cut.second for cut in cuts}), passed).otherwise(0)
    return messages.withColumn("slice_no", second * _SLICES_PER_SECOND + part)


def slice_second() -> Column:
    """The start of the clock second in which the messages of ``slice_no`` arrived."""
    first_slice = f"slice_no - pmod(slice_no, {_SLICES_PER_SECOND})"
    return expr(f"timestamp_seconds(({first_slice}) div {_SLICES_PER_SECOND})")


def _same_port() -> WindowSpec:
    return Window.partitionBy(*_SLICE, "dest_port").orderBy(*_ORDER)


def advance(state: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Apply ``messages`` to their senders' ``state``, giving rows of ``expiry.STEP_SCHEMA``."""
    entries = _STEPS["state"].dataType
    summaries = _summaries(messages).withColumn("state", lit(None).cast(entries))
    if state is not None:
        stored = state.select("source_ip", struct(*entries.names).alias("state"))
        summaries = summaries.unionByName(stored, allowMissingColumns=True)
    return (
        summaries.select(*expiry.Summary._fields)
        .repartition("source_ip")
        .sortWithinPartitions("source_ip", asc_nulls_first("slice_no"))
        .mapInArrow(expiry.step_sources, _STEPS)
    )


def _summaries(messages: DataFrame) -> DataFrame:
    whole_slice = _same_port().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous = when(col("dest_port").isNull(), expiry.FAR_AHEAD).otherwise(
        lag("at", default=expiry.LONG_AGO).over(_same_port())
    )
    is_first = col("previous") == expiry.LONG_AGO
    first_sighting = when(is_first, struct("dest_port", "at", "last"))
    return (
        messages.where(present("source_ip"))
        .repartition(*_SLICE)
        .withColumns({"previous": previous, "last": F.max("at").over(whole_slice)})
        .groupBy(*_SLICE, "at")
        .agg(
            count("*").alias("requests"),
            F.min("previous").alias("stalest"),
            collect_list(first_sighting).alias("by_port"),
        )
        .groupBy(*_SLICE)
        .agg(
            F.sum("requests").alias("requests"),
            collect_list(struct("at", "stalest")).alias("by_instant"),
            flatten(collect_list("by_port")).alias("by_port"),
        )
        .selectExpr(
            *_SLICE,
            "requests",
            "by_instant.at AS instants",
            "by_instant.stalest",
            "by_port.dest_port AS ports",
            "by_port.at AS firsts",
            "by_port.last AS lasts",
        )
    )


def with_counters(messages: DataFrame, steps: DataFrame) -> DataFrame:
    """Add each message's ``request_count`` and ``port_count``; null for one without a source.

    Any columns that have been added to ``steps`` are handed on to the messages of each slice too.
    """
    added = steps.drop(*_STEPS.names).columns
    start = ["requests_before", "ports_before", "ports_expire", *added]
    # A slice opens with rows from long ago that say what it starts from. Each port that the set
    # already holds has such a row, which stands for its earlier sighting.
    openings = steps.where(present("slice_no")).select(
        *_SLICE,
        *start,
        explode_outer("known_ports").alias("dest_port"),
        lit(expiry.LONG_AGO).alias("at"),
    )
    expired = col("at") > col("ports_expire")
    previous = col("previous")
    is_new_port = col("dest_port").isNotNull() & (
        previous.isNull() | (expired & (previous <= col("ports_expire")))
    )
    so_far = (
        Window.partitionBy(*_SLICE)
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    held = when(expired, 0).otherwise(col("ports_before"))
    counted = (
        messages.where(present("source_ip"))
        .unionByName(openings, allowMissingColumns=True)
        .repartition(*_SLICE)
        .withColumn("previous", lag("at").over(_same_port()))
        .withColumns({name: first(name).over(so_far) for name in start})
        .where(col("message_id").isNotNull())
        .select(
            *messages.columns,
            *added,
            (col("requests_before") + count("*").over(so_far)).alias("request_count"),
            (held + count_if(is_new_port).over(so_far)).alias("port_count"),
        )
    )
    anonymous = messages.where(col("source_ip").isNull())
    return counted.unionByName(anonymous, allowMissingColumns=True)


def final_state(steps: DataFrame) -> DataFrame:
    """The state of each source after ``steps``."""
    return steps.where(col("slice_no").isNull()).select("source_ip", "state.*")


def alive(state: DataFrame, clock: int) -> DataFrame:
    """``state`` without the entries and sources that have expired at ``clock``."""
    counting = col("last_request") >= clock - expiry.COUNT_LIFETIME
    scanning = col("ports_grew") >= clock - expiry.PORTS_LIFETIME
    remembered = col("first_seen") >= clock - expiry.FIRST_SEEN_LIFETIME
    return state.where(counting | scanning | remembered).select(
        "source_ip",
        *_while(counting, "request_count", "last_request"),
        *_while(scanning, "ports", "ports_grew"),
        *_while(remembered, "first_seen"),
    )


def _while(is_alive: Column, *names: str) -> list[Column]:
    return [when(is_alive, col(name)).alias(name) for name in names]
