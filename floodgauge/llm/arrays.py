"""Vectorised helpers for the texts that a task receives as Arrow arrays."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = 0


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into runs whose sizes exceed ``budget`` by less than one item."""
    if len(sizes):
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        cuts = (np.flatnonzero(np.diff(before // budget)) + 1).tolist()
        yield from map(slice, [0, *cuts], [*cuts, len(sizes)])


def text_batch_slices(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Cut an array without nulls into runs of whole texts of about ``budget`` bytes."""
    return batch_slices(pc.binary_length(texts).to_numpy(), budget)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    before = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as one array of lower-case code points, and each text's bounds in it.

    A word is a run of letters and digits. Exactly one :data:`SEPARATOR` follows each.
    """
    points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    chars = _build_normalization_table().take(points)
    kept = chars != SEPARATOR
    kept[1:] |= chars[:-1] != SEPARATOR
    ends = np.cumsum([len(text) + 1 for text in texts]).tolist()
    lengths = [
        np.count_nonzero(kept[start:end]) for start, end in zip([0, *ends], ends)
    ]
    return chars[kept], np.cumsum([0, *lengths])


@functools.cache
def _build_normalization_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SEPARATOR, np.uint32)
    letters = list(filter(str.isalnum, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
