"""Tokenize batches of texts into word ids without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch. Text ``n`` is ``ids[bounds[n]:bounds[n + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[list[str]]) -> "Words":
        """Dictionary-encode one or more pre-tokenized texts."""
        arrays = [pa.array(words, pa.large_string()) for words in texts]
        words = pa.concat_arrays(arrays).dictionary_encode()
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            np.cumsum([0, *map(len, arrays)]),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.bounds])

    def words_left(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize texts on the ASCII ``separators``. The texts must not be null."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
    data = np.frombuffer(pa.concat_arrays([texts]).buffers()[2] or b"", np.uint8)[
        : offsets[-1]
    ]

    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte[data]
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]

    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return Words(words.indices.to_numpy(), words.dictionary, bounds)


def hash_ngrams(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram at each start. The high bits are the best distributed."""
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(length):
        hashes += ids[starts + offset].astype(np.uint64)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def assign_ngram_ids(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Assign dense zero-based ids to n-grams. Two share an id if and only if they are equal."""
    bits_per_id = max(int(ids.max(initial=0)).bit_length(), 1)
    # Pack as many word ids as fit after each n-gram's prefix id to reduce the number of sorts.
    ids_per_pass = (63 - len(starts).bit_length()) // bits_per_id
    ngram_ids = np.zeros(len(starts), np.int64)
    for first_offset in range(0, length, ids_per_pass):
        for offset in range(first_offset, min(first_offset + ids_per_pass, length)):
            ngram_ids = ngram_ids << bits_per_id | ids[starts + offset]
        ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
    return ngram_ids
