"""Vectorized feature hashing of word n-grams and skip-grams for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from floodgauge.llm.arrays import SEPARATOR, normalize_texts

# Word offsets for each feature type, relative to its first word: unigrams, bigrams, and
# skip-bigrams with a gap of one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split into lowercase words, with punctuation removed."""

    def __init__(self, texts: list[str]):
        chars, text_bounds = normalize_texts(texts)
        word_ends = np.flatnonzero(chars == SEPARATOR) + 1
        word_lengths = np.diff(word_ends, prepend=0)
        positions = np.arange(len(chars)) - np.repeat(
            word_ends - word_lengths, word_lengths
        )
        char_hashes = _mix_hashes(positions.view(np.uint64) << np.uint64(21) | chars)
        self._hashes = np.add.reduceat(char_hashes, word_ends - word_lengths)
        self.counts = np.diff(np.searchsorted(word_ends, text_bounds, side="right"))
        self._owners = np.repeat(np.arange(len(texts)), self.counts)

    def features(
        self, bits: int, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature counts as (text indices, feature indices, counts), sorted by text.

        The feature space has ``2 ** bits`` dimensions. If ``feature_mask`` is given, only the
        features it selects are returned.
        """
        keys = []
        for text_ids, feature_ids in self._occurrences(bits):
            selected = (
                slice(None) if feature_mask is None else feature_mask[feature_ids]
            )
            keys.append(text_ids[selected] << bits | feature_ids[selected])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys >> bits, keys & (1 << bits) - 1, counts

    def _occurrences(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offsets in NGRAM_OFFSETS:
            num_ngrams = max(len(self._hashes) - offsets[-1], 0)
            hashes = np.zeros(num_ngrams, np.uint64)
            for offset in offsets:
                hashes = _mix_hashes(
                    hashes + self._hashes[offset:][:num_ngrams] + np.uint64(offset)
                )
            # Reserve half the feature space for unigrams to avoid collisions with the many bigrams.
            bigram_bit = (len(offsets) > 1) << bits - 1
            feature_ids = (hashes >> np.uint64(65 - bits)).view(np.int64) | bigram_bit
            same_text = self._owners[:num_ngrams] == self._owners[offsets[-1] :]
            yield self._owners[:num_ngrams][same_text], feature_ids[same_text]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO_64
    return values ^ values >> np.uint64(29)
