"""Vectorized word splitting and hashing on flat arrays, to avoid allocating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorward.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from doorward.llm.documents import WHITE_SPACE

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def byte_class(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_NOT_SPACE = ~byte_class(WHITE_SPACE)
_ALPHANUMERIC = byte_class(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


class Words:
    """The words in an array of non-null texts, split on ASCII whitespace by default.

    ``data`` holds the newline-terminated UTF-8 texts; text ``i`` starts at ``offsets[i]``.
    Words are indexed across all texts. Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``i`` contains
    the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = _NOT_SPACE):
        self.texts = texts
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.offsets = sizes_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        self.data = np.frombuffer(
            terminated_texts.buffers()[2] or b"", np.uint8, self.offsets[-1]
        )
        self.in_word = is_word_byte.take(self.data)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words for case- and punctuation-insensitive matching."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
            ),
            _ALPHANUMERIC,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts, ends):
            return mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(ends - starts, 8)])

        sizes = self.ends - self.starts
        hashes = (
            hash_blocks(self.starts, self.ends) + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_indices = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_block_counts)
        block_indices = ranges(1, extra_block_counts)
        block_hashes = mix64(
            hash_blocks(
                self.starts[word_indices] + 8 * block_indices, self.ends[word_indices]
            )
            + block_indices.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_indices] += np.add.reduceat(
            block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
        )
        return hashes

    def window_counts(self, size: int) -> np.ndarray:
        """Count the sliding windows of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the index of the first word of each window that fits within a single text."""
        return ranges(self.bounds[:-1], self.window_counts(size))

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash every sliding window of ``size`` words, including windows that cross text boundaries."""
        hashes = np.zeros(max(len(self) - size + 1, 0), np.uint64)
        for offset in range(size):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + len(hashes)]
        return mix64(hashes)

    def window_hashes(self, size: int) -> np.ndarray:
        """Return the hash of each window in ``window_starts``."""
        return self.run_hashes(size)[self.window_starts(size)]


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased shingles in text order, and the shingle count per text (at least one)."""
    words = Words(pc.utf8_lower(texts))
    counts = words.window_counts(size)
    short_indices = np.flatnonzero(counts == 0)
    short_hashes = np.zeros(len(short_indices), np.uint64)
    for offset in range(size - 1):
        has_word = words.counts[short_indices] > offset
        short_hashes[has_word] = mix64(
            short_hashes[has_word]
            + words.hashes[words.bounds[short_indices[has_word]] + offset]
        )
    return np.insert(
        words.window_hashes(size), sizes_to_offsets(counts)[short_indices], short_hashes
    ), np.maximum(counts, 1)
