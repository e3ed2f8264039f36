"""Batch tokenization that produces exactly the same token ids as the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from doorward.llm.arrays import bounded_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 24 * 2**20

# The library holds several hundred bytes per text and per token until each call returns.
_ENCODE_BATCH_BYTES = 2**17
_TEXT_OVERHEAD_BYTES = 32

_PROBE_TEXT = " It's 12  o'clock,\tDr. Érable!\r\n\n(a\x0bb\x0cc) \u0301x 3 4 . . ΣΟΣ 中 文 McCoy?! NASA... so; well: "
_PLAIN_WORD = r"^\p{L}+[.,;:!?]*$"

Encode = Callable[[pa.Array], pa.ListArray]


def _encode_by_word(encode: Encode, texts: pa.Array) -> pa.ListArray:
    """Encode each distinct word once, then reassemble the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    token_ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(word_lists.offsets), token_ids.values
    )


def _encode_by_stem(encode: Encode, words: pa.Array) -> pa.ListArray:
    """Lowercase and split off trailing punctuation before encoding, roughly halving the number of distinct words."""
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), "[.,;:!?]+$", r" \0", max_replacements=1
    )
    return _encode_by_word(
        encode,
        pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words),
    )


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once when doing so preserves the token ids.

    This fast path applies to tokenizers that discard whitespace, and saves more if they also lowercase and split
    off punctuation. A probe text determines which path applies. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        probe = pa.array([_PROBE_TEXT])
        encode_distinct = self._encode_distinct
        fast_paths = partial(
            _encode_by_word, partial(_encode_by_stem, encode_distinct)
        ), partial(_encode_by_word, encode_distinct)
        self._shortcut = next(
            (
                encode
                for encode in fast_paths
                if encode(probe).equals(self._encode(probe))
            ),
            None,
        )

    @property
    def works_by_word(self) -> bool:
        return self._shortcut is not None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        return (self._shortcut or self._encode)(texts)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(texts).to_numpy() + _TEXT_OVERHEAD_BYTES
        batches = (
            self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            for batch_slice in bounded_slices(sizes, _ENCODE_BATCH_BYTES)
        )
        return pa.chunked_array(
            [
                pa.array([encoding.ids for encoding in batch], _TOKEN_IDS_TYPE)
                for batch in batches
            ],
            _TOKEN_IDS_TYPE,
        ).combine_chunks()

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words through a cache, evicting the least recently used entries when it is full."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        source_indices = np.full(len(words), -1)
        source_indices[word_indices[is_hit]] = np.flatnonzero(is_hit)
        miss_indices = np.flatnonzero(source_indices < 0)
        source_indices[miss_indices] = len(self._known_words) + np.arange(
            len(miss_indices)
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, self._encode(words.take(miss_indices))]
        ).take(source_indices)

        all_words = pa.concat_arrays([words, self._known_words.filter(~is_hit)])
        all_ids = pa.concat_arrays([token_ids, self._known_ids.filter(~is_hit)])
        entry_sizes = (
            pc.binary_length(all_words).to_numpy()
            + 4 * pc.list_value_length(all_ids).to_numpy()
            + 8
        )
        max_entries = np.searchsorted(np.cumsum(entry_sizes), _REMEMBERED_BYTES)
        self._known_words, self._known_ids = (
            all_words[:max_entries],
            all_ids[:max_entries],
        )
        return token_ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder for a JSON tokenizer definition. It and its cache are reused across tasks."""
    # Each task has one core. By default, the library starts a thread with its own cache for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
