"""Text quality metrics, vectorized over a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from doorward.llm.arrays import GOLDEN_GAMMA, span_coverage_mask, segment_sums
from doorward.llm.words import Words, byte_class
from doorward.llm.workers import make_text_udf

REPEAT_WINDOW = 8

_SYMBOLS = byte_class("#*$%&|<>")
_SENTENCE_ENDS = byte_class(".?")
_LETTERS = byte_class(string.ascii_letters) | (np.arange(256) >= 0x80)


class TextMetrics:
    """Lazily computed metrics for a batch of texts. Each metric holds one count per text."""

    def __init__(self, texts: pa.Array):
        self._texts = texts

    @cached_property
    def _words(self) -> Words:
        return Words(self._texts)

    def _count_bytes(self, mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, self._words.offsets[:-1], dtype=np.int64)

    def _count_words(self, mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, self._words.bounds)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, pa.Array]:
        """The parent text index and the content of each non-blank line."""
        lines_per_text = pc.split_pattern(self._texts, "\n")
        lines = lines_per_text.flatten()
        has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
        return pc.list_parent_indices(lines_per_text).filter(
            has_word
        ).to_numpy(), lines.filter(has_word)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of Unicode code points in words."""
        is_leading_byte = (self._words.data & 0xC0) != 0x80
        return self._count_bytes(self._words.in_word & is_leading_byte)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters typical of markup and navigation menus."""
        return self._count_bytes(_SYMBOLS.take(self._words.data))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.bincount(self._lines[0], minlength=len(self._texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        text_indices, lines = self._lines
        distinct_keys = np.unique(
            text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
        )
        return self.n_lines - np.bincount(
            distinct_keys >> 32, minlength=len(self._texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a window of ``REPEAT_WINDOW`` words that occurs more than once in the text."""
        words = self._words
        starts = words.window_starts(REPEAT_WINDOW)
        window_keys = (
            words.run_hashes(REPEAT_WINDOW)[starts]
            + words.owners[starts].astype(np.uint64) * GOLDEN_GAMMA
        )
        sorted_keys = np.sort(window_keys)
        duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        starts = starts[
            pc.is_in(window_keys, pa.array(duplicate_keys)).to_numpy(
                zero_copy_only=False
            )
        ]
        return self._count_words(
            span_coverage_mask(starts, starts + REPEAT_WINDOW, len(words))
        )

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Number of words identical to the preceding word."""
        words = self._words
        equals_previous = (words.hashes[1:] == words.hashes[:-1]) & (
            words.owners[1:] == words.owners[:-1]
        )
        return np.bincount(
            words.owners[1:][equals_previous], minlength=len(self._texts)
        )

    @cached_property
    def n_upper_words(self) -> np.ndarray:
        """Number of words with at least one uppercase letter and no lowercase letters."""
        words = self._words
        offsets = np.append(words.starts, len(words.data))
        word_strings = pa.LargeStringArray.from_buffers(
            len(words), pa.py_buffer(offsets), pa.py_buffer(words.data)
        )
        return self._count_words(
            pc.utf8_is_upper(word_strings).to_numpy(zero_copy_only=False)
        )

    @cached_property
    def n_letterless_words(self) -> np.ndarray:
        """Number of words made up only of ASCII digits, punctuation and symbols."""
        return self._count_words(
            ~np.logical_or.reduceat(_LETTERS.take(self._words.data), self._words.starts)
        )

    @cached_property
    def n_sentences(self) -> np.ndarray:
        """Number of words that end in a period or a question mark."""
        return self._count_words(_SENTENCE_ENDS[self._words.data[self._words.ends - 1]])


def compute_text_metrics(
    spark: SparkSession, text: Column, names: Sequence[str]
) -> Column:
    """Return a struct column of the named ``TextMetrics``. ``text`` must not be null."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        metrics = TextMetrics(texts)
        return pa.StructArray.from_arrays(
            [pa.array(getattr(metrics, name), pa.int64()) for name in names], names
        )

    return make_text_udf(
        spark, compute_batch, pa.struct([(name, pa.int64()) for name in names])
    )(text)
