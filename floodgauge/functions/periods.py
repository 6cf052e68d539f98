"""Minute-aligned time ranges that limit how much of a table's history a merge reads."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_set, floor, lit, unix_seconds

from floodgauge.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
)

_MAX_RANGES = 32


def period_index(seconds: int, col_name: str) -> Column:
    """Return the number of whole periods between the epoch and the timestamp column."""
    return floor(unix_seconds(col_name) / seconds)


def collect_distinct_minutes(col_name: str) -> Column:
    """Collect the distinct epoch minutes of a timestamp column, for :meth:`TimeRanges.of`."""
    return collect_set(period_index(MINUTE, col_name))


@dataclass(frozen=True)
class TimeRanges:
    """Half-open ``[start, end)`` time ranges in epoch seconds."""

    ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(cls, minutes: Iterable[int]) -> TimeRanges:
        """Cover ``minutes`` with at most ``_MAX_RANGES`` ranges, merging across the smallest gaps."""
        sorted_minutes = sorted(set(minutes))
        gaps = [
            (b - a, a, b)
            for a, b in zip(sorted_minutes, sorted_minutes[1:])
            if b - a > 1
        ]
        largest_gaps = sorted(gap[1:] for gap in sorted(gaps)[1 - _MAX_RANGES :])
        bounds = [
            *sorted_minutes[:1],
            *(minute for gap in largest_gaps for minute in gap),
            *sorted_minutes[-1:],
        ]
        return cls(
            tuple(
                (a * MINUTE, (b + 1) * MINUTE)
                for a, b in zip(bounds[::2], bounds[1::2])
            )
        )

    def __or__(self, other: TimeRanges) -> TimeRanges:
        return TimeRanges(self.ranges + other.ranges)

    def widened(self, before: int = 0, after: int = 0) -> TimeRanges:
        """Extend each range by ``before`` seconds at the start and ``after`` seconds at the end."""
        return TimeRanges(
            tuple((start - before, end + after) for start, end in self.ranges)
        )

    def holds(self, col_name: str) -> Column:
        """Return whether the timestamp falls in any range. Supports predicate pushdown."""
        conditions = [
            (col(col_name) >= timestamp_literal(start * MICROS_PER_SECOND))
            & (col(col_name) < timestamp_literal(end * MICROS_PER_SECOND))
            for start, end in self.ranges
        ]
        return functools.reduce(operator.or_, conditions, lit(False))

    def begun_by(self, col_name: str) -> Column:
        """Return whether the timestamp is at or after the start of the earliest range."""
        if not self.ranges:
            return lit(False)
        return col(col_name) >= timestamp_literal(
            min(self.ranges)[0] * MICROS_PER_SECOND
        )

    def touches_hour(self, epoch_hour: int) -> bool:
        """Return whether any range overlaps the given hour, counted from the epoch."""
        return any(
            start < (epoch_hour + 1) * HOUR and end > epoch_hour * HOUR
            for start, end in self.ranges
        )
