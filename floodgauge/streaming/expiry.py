"""Per-source state expiry, the only step of the live detector that must run sequentially.

A port set expires one minute after a port was last added, and whether a port is new depends on the
set's contents since it last expired. No window function or aggregate can express this, so a small
state machine processes one summary per source and slice. A summary has at most one item per port
and one per arrival timestamp, regardless of its message count. All times are in microseconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

COUNT_TTL_MICROS = 60 * 1_000_000
PORTS_TTL_MICROS = 60 * 1_000_000
FIRST_SEEN_TTL_MICROS = 3600 * 1_000_000
# Sentinels outside the range of real timestamps, with room to add a TTL without overflow.
MIN_TIME_MICROS = -(2**62)
MAX_TIME_MICROS = 2**62

_ROWS_PER_BATCH = 1000
_PORTS_TYPE = pa.list_(pa.int64())
_STATE_TYPE = pa.struct(
    {
        "request_count": pa.int64(),
        "last_request": pa.int64(),
        "ports": _PORTS_TYPE,
        "ports_grew": pa.int64(),
        "first_seen": pa.int64(),
    }
)
# Each row holds a slice's starting values or, if slice_no is null, the source's final state.
STEP_SCHEMA = pa.schema(
    {
        "source_ip": pa.string(),
        "slice_no": pa.int64(),
        "requests_before": pa.int64(),
        "ports_before": pa.int64(),
        "ports_expire": pa.int64(),
        "known_ports": _PORTS_TYPE,
        "state": _STATE_TYPE,
    }
)


class SliceSummary(NamedTuple):
    """Up to one second of a source's messages, or its stored ``state`` if ``slice_no`` is None."""

    source_ip: str
    slice_no: int | None
    requests: int
    # Each arrival timestamp, and the earliest previous-seen time of its ports within this slice.
    instants: list[int]
    stalest: list[int]
    # Each port, and its first-seen and last-seen times within this slice.
    ports: list[int]
    firsts: list[int]
    lasts: list[int]
    state: dict | None


class SourceState:
    """A source's request count, port set and first-seen time, each with its own TTL."""

    def __init__(
        self,
        request_count: int = 0,
        last_request: int = MIN_TIME_MICROS,
        ports: Iterable[int] = (),
        ports_grew: int = MIN_TIME_MICROS,
        first_seen: int = MIN_TIME_MICROS,
    ):
        self.request_count = request_count
        self.last_request = last_request
        self.ports = set(ports)
        self.ports_grew = ports_grew
        self.first_seen = first_seen

    def step_requests(self, summary: SliceSummary) -> int:
        """Add a slice's requests and return the request count at the start of the slice."""
        if min(summary.instants) > self.last_request + COUNT_TTL_MICROS:
            self.request_count = 0
        self.request_count += summary.requests
        self.last_request = max(summary.instants)
        expires_at = self.first_seen + FIRST_SEEN_TTL_MICROS
        if self.last_request > expires_at:
            self.first_seen = min(ts for ts in summary.instants if ts > expires_at)
        return self.request_count - summary.requests

    def step_ports(self, summary: SliceSummary) -> tuple[int, int, list[int]]:
        """Add a slice's ports to the port set.

        Return the previous set's size, its expiry time, and the slice's ports it already contained.
        """
        known_ports = [port for port in summary.ports if port in self.ports]
        new_port_times = [
            ts
            for port, ts in zip(summary.ports, summary.firsts)
            if port not in self.ports
        ]
        prev_size, expires_at = len(self.ports), self.ports_grew + PORTS_TTL_MICROS
        if new_port_times and min(new_port_times) <= expires_at:
            self.ports.update(summary.ports)
            self.ports_grew = max(new_port_times)
            expires_at = self.ports_grew + PORTS_TTL_MICROS
        elif ports_after_expiry := {
            port for port, ts in zip(summary.ports, summary.lasts) if ts > expires_at
        }:
            # The new set grew at each timestamp with a port not yet seen since the old set expired.
            self.ports = ports_after_expiry
            self.ports_grew = max(
                ts
                for ts, prev_seen in zip(summary.instants, summary.stalest)
                if prev_seen <= expires_at
            )
        return prev_size, expires_at, known_ports


def step_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the state machine over summaries sorted by source and slice, with stored state first."""
    summaries = (
        SliceSummary(*row)
        for batch in batches
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH)
        for row in zip(*map(_to_pylist, batch.slice(offset, _ROWS_PER_BATCH).columns))
    )
    steps = _steps(summaries)
    while chunk := list(islice(steps, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=STEP_SCHEMA)


def _steps(summaries: Iterable[SliceSummary]) -> Iterator[tuple]:
    for source_ip, slices in groupby(summaries, attrgetter("source_ip")):
        state = SourceState()
        for summary in slices:
            if summary.slice_no is None:
                unexpired = {
                    name: value
                    for name, value in summary.state.items()
                    if value is not None
                }
                state = SourceState(**unexpired)
            else:
                # Reset the state for messages much older than the stored ones, such as a backfill.
                if max(summary.instants) < state.last_request - COUNT_TTL_MICROS:
                    state = SourceState()
                requests_before = state.step_requests(summary)
                port_stats = state.step_ports(summary)
                yield source_ip, summary.slice_no, requests_before, *port_stats, None
        yield source_ip, *[None] * 5, vars(state) | {"ports": sorted(state.ports)}


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    List arrays are flattened once and then sliced, which is much faster than converting each row.
    """
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.flatten().to_numpy().tolist()
    offsets = accumulate(
        column.value_lengths().fill_null(0).to_numpy().tolist(), initial=0
    )
    return [values[start:end] for start, end in pairwise(offsets)]


# Serialise this module with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
