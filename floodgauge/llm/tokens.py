"""Batch encoding of texts to token ids, using a ``tokenizers`` definition."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 4096

# True for bytes that cannot start a Unicode whitespace character in UTF-8.
_WORD_START_MASK = np.ones(256, bool)
_WORD_START_MASK[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """A faster way to compute the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the leading space of a word. Texts are split at
    those spaces, and each distinct word is encoded once and stored in a bounded cache. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return self._encode_whole(texts)
        words, word_offsets = _split_words(texts.cast(pa.large_string()))
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._ids, self._encode_whole(uncached_words)]),
        )
        return self._ids.take(cache_indices)

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder shared by all tasks in this Python worker.

    Tokenizer parallelism is disabled because each task has only one core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the words, with their leading spaces, and each text's offsets into the word array."""
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = _WORD_START_MASK[data[space_indices + 1]]
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_offsets)
