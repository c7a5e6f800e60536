"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from duebook.llm.workers import BATCH_BYTES, byte_lengths, slice_by_weight

# Operators return token ids as binary values packed with this dtype.
OUTPUT_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * BATCH_BYTES
_TOKENIZER_BATCH_BYTES = 64 << 10
_CACHE_BYTES = 64 << 20
_PROBE_TEXT = "It's  a\nprobe, of 12 words\t."


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer JSON file and its end-of-document token id. ``path`` must be readable on every executor.

    ``by_word`` enables per-word caching on each worker, which is several times faster. It requires a tokenizer
    that drops whitespace and never merges across it, so that a text's ids are the concatenated ids of its words.
    """

    path: str
    end_id: int
    by_word: bool = False

    @property
    def size(self) -> int:
        return max(_load_tokenizer(self.path).get_vocab_size(), self.end_id + 1)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that fits every token id, used for storage and shuffles."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Tokenize the texts in chunks, yielding each chunk's slice, flat token ids and per-text offsets.

        The texts must not be null. ``end_id`` is appended to the ids of each text.
        """
        for chunk in slice_by_weight(byte_lengths(texts), _SLICE_BYTES):
            ids, offsets = self._encoded(texts[chunk])
            # Otherwise Arrow's allocator retains several times the memory needed by the cache and one chunk.
            pa.default_memory_pool().release_unused()
            yield chunk, ids, offsets

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            id_lists = _get_word_cache(self).ids_of(words.flatten())
            offsets = id_lists.offsets.take(words.offsets).to_numpy()
        else:
            id_lists = _tokenize_texts(self, texts)
            offsets = id_lists.offsets.to_numpy()
        return np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class WordCache:
    """A per-worker LRU cache of token ids by word, limited to ``max_bytes`` between calls."""

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = _CACHE_BYTES) -> None:
        full_text_ids, per_word_ids = (
            _tokenize_texts(vocabulary, pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        if not full_text_ids.equals(per_word_ids):
            raise ValueError(
                f"{vocabulary.path} gives white space a meaning, so it cannot be applied by word"
            )
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = _tokenize_texts(vocabulary, self._words)
        self._last_used = np.empty(0, np.int32)
        self._calls = 0

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        id_lists = self._ids.take(slots).take(dict_encoded.indices)
        self._calls += 1
        self._last_used[slots] = self._calls
        while self.nbytes > self._max_bytes:
            self._forget_older_half()
        return id_lists

    def _slots(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and inserting any cache misses."""
        # Probe the small input with the cached words to avoid building a hash table over the whole cache.
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[input_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words, self._ids, self._last_used = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, _tokenize_texts(self._vocabulary, new_words)]),
            np.pad(self._last_used, (0, len(misses))),
        )
        return slots

    def _forget_older_half(self) -> None:
        recent_slots = np.argsort(-self._last_used, kind="stable")[
            : len(self._words) // 2
        ]
        self._words, self._ids = self._words.take(recent_slots), self._ids.take(
            recent_slots
        )
        self._last_used = self._last_used[recent_slots]


def _tokenize_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text. Batches are kept small because tokenizer output uses a lot of memory."""
    tokenizer = _load_tokenizer(vocabulary.path)
    list_type = pa.list_(pa.from_numpy_dtype(vocabulary.dtype))
    id_arrays = [pa.array([], list_type)]
    for chunk in slice_by_weight(byte_lengths(texts), _TOKENIZER_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        id_arrays.append(pa.array([encoding.ids for encoding in encodings], list_type))
    return pa.concat_arrays(id_arrays)


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> Tokenizer:
    # Avoid CPU oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _get_word_cache(vocabulary: Vocabulary) -> WordCache:
    return WordCache(vocabulary)
