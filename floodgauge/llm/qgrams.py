"""Approximate matching of short passages in long texts, within a maximum edit distance.

Passages may overlap heavily, so only every q-th q-gram of each is indexed. An edit affects at most
one indexed q-gram. A passage of m characters that matches with at most k edits therefore shares at
least m // q - k of them with the matching substring, all on k + 1 adjacent diagonals of the
alignment matrix (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all
epsilon-matches over a given length", 2006). Shared q-grams are counted in overlapping diagonal
bands, and only bands that reach this bound are aligned. The filter has no false negatives.
"""

from __future__ import annotations

import numpy as np

from floodgauge.llm.arrays import SEPARATOR, batch_slices, ranges

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SENTINEL_CHAR = np.uint32(0xFFFFFFFF)
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 12


class PassageIndex:
    """A q-gram index over passages, each at least ``q`` characters long.

    A passage's maximum edit distance is ``error_rate`` times its length, rounded down and capped so
    that at least one of its q-grams stays intact. Passages shorter than ``min_fuzzy_length`` must
    match exactly. That limit excludes leading and trailing separators, which anchor a passage to
    word boundaries.
    """

    def __init__(
        self, passages: list[str], q: int, error_rate: float, min_fuzzy_length: int = 0
    ):
        self._q = q
        self._lengths = np.array([len(passage) for passage in passages])
        self._chars = np.array(passages).view(np.uint32).reshape(len(passages), -1)
        max_edits = (self._lengths * error_rate + 1e-9).astype(np.int64)
        max_edits[
            [
                len(passage.strip(chr(SEPARATOR))) < min_fuzzy_length
                for passage in passages
            ]
        ] = 0
        self._budgets = np.minimum(max_edits, self._lengths // q - 1)
        self._needed = self._lengths // q - self._budgets
        # A band spans two adjacent strips of diagonals, so every match falls within a single band.
        self._strip = int(self._budgets.max()) + 1

        gram_counts = self._lengths // q
        passage_ids = np.repeat(np.arange(len(passages), dtype=np.int32), gram_counts)
        offsets = q * ranges(np.zeros_like(gram_counts), gram_counts).astype(np.int32)
        grams = _hash_qgrams(self._chars.ravel(), q)[
            passage_ids * self._chars.shape[1] + offsets
        ]
        order = np.argsort(grams)
        self._grams = grams[order]
        self._owners = passage_ids[order]
        self._offsets = offsets[order]
        # Bucket the entries by the leading bits of their hash for direct lookup.
        bucket_bits = min(len(grams).bit_length() + 4, 23)
        self._shift = 32 - bucket_bits
        bucket_sizes = np.bincount(grams >> self._shift, minlength=1 << bucket_bits)
        self._occupied = bucket_sizes > 0
        self._entries = np.concatenate([[0], np.cumsum(bucket_sizes)]).astype(np.int32)

    def search(self, chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a (text index, passage index, minimum edit distance) row per matching pair.

        ``chars`` holds the concatenated texts, and ``bounds`` holds their boundary offsets.
        """
        # Prepend a separator to each text so that its first word also starts at a word boundary.
        chars = np.insert(chars, bounds[:-1], SEPARATOR)
        bounds = bounds + np.arange(len(bounds))
        # Offset the texts' positions so that no band contains hits from more than one text.
        margin = self._chars.shape[1] + 2 * self._strip
        shifts = 2 * margin * np.arange(1, len(bounds))
        passage_ids, diagonals = self._promising_bands(chars, bounds, shifts)
        text_ids = (
            np.searchsorted(bounds[:-1] + shifts - margin, diagonals, side="right") - 1
        )
        diagonals -= shifts[text_ids]
        edits = np.empty(len(passage_ids), np.int64)
        for start in range(0, len(passage_ids), _BANDS_AT_ONCE):
            batch = slice(start, start + _BANDS_AT_ONCE)
            text_bounds = bounds[text_ids[batch]], bounds[text_ids[batch] + 1]
            edits[batch] = self._align(
                passage_ids[batch], diagonals[batch], chars, *text_bounds
            )
        matches = np.column_stack([text_ids, passage_ids, edits])[
            edits <= self._budgets[passage_ids]
        ]
        matches = matches[np.argsort(matches[:, 2])]
        pair_keys = matches[:, 0] * len(self._lengths) + matches[:, 1]
        return matches[np.unique(pair_keys, return_index=True)[1]]

    def _promising_bands(
        self, chars: np.ndarray, bounds: np.ndarray, shifts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and first diagonal of each band with enough shared q-grams."""
        grams = _hash_qgrams(chars, self._q)
        positions = np.flatnonzero(self._occupied.take(grams >> self._shift))
        grams = grams[positions]
        positions += np.repeat(shifts, np.diff(np.searchsorted(positions, bounds)))
        bucket_starts = self._entries.take(grams >> self._shift)
        bucket_sizes = self._entries.take((grams >> self._shift) + 1) - bucket_starts

        partial_counts = []
        for batch in batch_slices(bucket_sizes, _HITS_AT_ONCE):
            entries = ranges(bucket_starts[batch], bucket_sizes[batch])
            is_hit = self._grams[entries] == np.repeat(
                grams[batch], bucket_sizes[batch]
            )
            entries = entries[is_hit]
            diagonals = (
                np.repeat(positions[batch], bucket_sizes[batch])[is_hit]
                - self._offsets[entries]
            )
            strip_keys = (
                self._owners[entries].astype(np.int64) << 32 | diagonals // self._strip
            )
            partial_counts.append(np.unique(strip_keys, return_counts=True))
        strip_keys, hits = _merge_counts(partial_counts)
        hits[:-1] += np.where(np.diff(strip_keys) == 1, hits[1:], 0)
        strip_keys = strip_keys[hits >= self._needed[strip_keys >> 32]]
        return strip_keys >> 32, (strip_keys & 0xFFFFFFFF) * self._strip

    def _align(
        self,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        chars: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance from each passage to the closest substring of its text.

        The computation is vectorized across bands and advances one passage character at a time.
        Each band covers its first strip, padded on both sides by the largest allowed edit distance.
        """
        max_edits = self._strip - 1
        width = self._strip + 2 * max_edits
        lengths = self._lengths[passage_ids]
        positions = diagonals - max_edits + np.arange(lengths.max() + width)[:, None]
        in_bounds = (positions >= starts) & (positions < ends)
        text = np.where(in_bounds, chars.take(positions, mode="clip"), _SENTINEL_CHAR)
        # Power-of-two steps combine to cover any run of up to max_edits insertions.
        steps = [1 << bit for bit in range(max_edits.bit_length())]
        costs = np.zeros((width, len(passage_ids)), np.int32)
        edits = np.empty(len(passage_ids), np.int32)
        for row, passage_chars in enumerate(
            self._chars[passage_ids, : lengths.max()].T
        ):
            next_costs = costs + (text[row : row + width] != passage_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for step in steps:
                np.minimum(
                    next_costs[step:], next_costs[:-step] + step, out=next_costs[step:]
                )
            costs = next_costs
            if (is_last_row := lengths == row + 1).any():
                edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram. Collisions only add false positives, which the alignment rejects."""
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) < 2:
        return parts[0] if parts else (np.empty(0, np.int64), np.empty(0, np.int64))
    keys, counts = map(np.concatenate, zip(*parts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)
