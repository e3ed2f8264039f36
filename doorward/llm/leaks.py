"""Detect benchmark contamination in a corpus using SimHash over item-sized sliding windows.

For each distinct item length, a window of that length slides over the full text of every document. Its fingerprint
is looked up among the items of that length within a Hamming radius, and candidates are verified by the exact
weighted Jaccard similarity of their shingles. A window whose shingles are mostly absent from items of its length
cannot pass verification, so it is pruned before fingerprinting, with no loss of recall.

The documents are not shuffled. The benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.llm.arrays import (
    bounded_slices,
    find_matching_indices,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from doorward.llm.documents import join_by_key, row_key, text_of
from doorward.llm.simhash import HammingIndex, simhash
from doorward.llm.words import Words
from doorward.llm.workers import make_text_udf
from doorward.operators.lookup import lookup
from doorward.session import pin

# Weight of a shingle that occurs in at most one item. Integer weights keep the similarity exact.
FULL_WEIGHT = 1024

_STEP_SIZE = 2**18
_ITEM_OVERHEAD_BYTES = 16
_SHARED_SHINGLE = pa.struct([("shingle", pa.int64()), ("items", pa.int64())])
_ITEM = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "shared": pa.list_(_SHARED_SHINGLE)}
)
_MATCH = pa.struct(
    [
        ("item_id", pa.int64()),
        ("item_line", pa.int32()),
        ("start_word", pa.int64()),
        ("n_words", pa.int64()),
        ("hamming_distance", pa.int32()),
        ("similarity", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index settings for leak detection.

    A window at the default ``threshold`` is within the default ``radius`` of its item 99% of the time, and an
    exact match always is. An item's question and answer often leak separately, so each line with at least
    ``min_line_words`` words is also searched for on its own. Up to ``block_bytes`` of benchmark text,
    plus one item, is indexed at a time; the index is roughly ten times that size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    hamming_blocks: int = 6
    min_line_words: int = 13
    block_bytes: int = 2**23


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching window for each input row and each benchmark item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, the row's ``key``, ``item_id``, ``item_line`` (1-based; 0 if the whole item
    matched), ``start_word``, ``n_words``, ``hamming_distance`` and ``similarity``. Whole-item matches rank above
    line matches, with ties broken by higher similarity and then earlier position. Case and punctuation are ignored.
    An item's shingles are down-weighted by their frequency across all benchmark items, so a shared prompt
    contributes little. A shingle that is not in the item has full weight.

    A null or empty text has no matches, and an item that is null or shorter than a shingle is never matched.
    Null ids are preserved, and duplicate rows are each reported. Items that share an id are treated as one item.
    Other columns are ignored. If either input is empty, so is the result.
    """
    spark = docs.sparkSession

    def find_block_matches(items: pa.Table) -> DataFrame:
        broadcast_index = spark.sparkContext.broadcast(_ItemIndex(items, config))
        match_udf = make_text_udf(
            spark, lambda texts: broadcast_index.value.matches(texts), pa.list_(_MATCH)
        )
        matches = pin(
            docs.select(
                "doc_id", row_key().alias("key"), F.inline(match_udf(text_of()))
            )
        )
        broadcast_index.unpersist()
        return matches

    return reduce(
        DataFrame.unionByName,
        map(
            find_block_matches,
            _iter_item_blocks(_items(benchmark, config), config.block_bytes),
        ),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each input row."""
    best_match = F.min_by(
        F.struct(*_MATCH.names), F.struct(-F.col("similarity"), "item_id")
    )
    summary = (
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            best_match.alias("closest"),
        )
        .select("key", "n_items", "closest.*")
    )
    return join_by_key(docs, summary, "left").select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *_MATCH.names,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` matches, unchanged."""
    return join_by_key(
        docs, find_leaks(docs, benchmark, config).select("key").distinct(), "left_anti"
    ).select("doc.*")


def _items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each distinct item with its ``shared`` shingles and the number of ``items`` containing each shingle."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_of().alias("text")
    ).distinct()
    items = items.withColumn("key", row_key("item_id"))
    shingle_udf = make_text_udf(
        benchmark.sparkSession,
        partial(_list_shingles, config.shingle_words),
        pa.list_(pa.int64()),
    )
    item_shingles = items.select(
        "item_id",
        "key",
        F.explode(F.array_distinct(shingle_udf("text"))).alias("shingle"),
    )
    shared_shingles = (
        item_shingles.groupBy("shingle")
        .agg(F.count_distinct(F.struct("item_id")).alias("items"))
        .filter("items > 1")
    )
    shared_agg = F.collect_list(F.struct(*_SHARED_SHINGLE.names)).alias("shared")
    return items.join(
        lookup(item_shingles, shared_shingles, ["shingle"])
        .groupBy("key")
        .agg(shared_agg),
        "key",
        "left",
    ).drop("key")


def _list_shingles(size: int, texts: pa.Array) -> pa.Array:
    words = Words.folded(texts)
    offsets = sizes_to_offsets(words.window_counts(size)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.window_hashes(size).view(np.int64))


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of items in id order, fetching one partition at a time. At least one block is always yielded."""
    block, size = [], 0
    for item in pin(items.orderBy("item_id", "text")).toLocalIterator():
        if size >= block_bytes:
            yield pa.Table.from_pylist(block, _ITEM)
            block, size = [], 0
        block.append(item.asDict(recursive=True))
        size += len(item.text.encode()) + _ITEM_OVERHEAD_BYTES
    yield pa.Table.from_pylist(block, _ITEM)


def _count_term_frequencies(
    group_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group id, term) pairs, packed into sorted keys, and their counts."""
    return np.unique(group_ids << 32 | terms, return_counts=True)


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys & (2**32 - 1)


class _ItemIndex:
    """Search index for one benchmark block. A target is an item or one of its lines; a term is a distinct shingle."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        targets = self._targets(items.drop_columns("shared"))
        self._item_ids = targets["item_id"].combine_chunks()
        self._item_lines = targets["item_line"].to_numpy()
        self._items = (
            self._item_ids.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
        words = Words.folded(targets["text"].combine_chunks())
        shingles = words.window_hashes(config.shingle_words)
        lengths = words.window_counts(config.shingle_words)

        self._vocabulary, terms = np.unique(shingles, return_inverse=True)
        # A single-hash Bloom filter avoids the vocabulary lookup for nearly all corpus shingles.
        self._may_be_term = np.zeros(32 * len(self._vocabulary) + 1, bool)
        self._may_be_term[self._slots(self._vocabulary)] = True
        target_ids = sizes_to_segment_ids(lengths)
        shared_shingles, shared_counts = (
            column.to_numpy()
            for column in items["shared"].combine_chunks().flatten().flatten()
        )
        item_frequencies = np.ones(len(self._vocabulary))
        item_frequencies[
            np.searchsorted(self._vocabulary, shared_shingles.view(np.uint64))
        ] = shared_counts
        self._weights = np.round(FULL_WEIGHT / (1 + np.log(item_frequencies))).astype(
            np.int64
        )
        self._target_weights = np.bincount(
            target_ids, self._weights[terms], len(lengths)
        ).astype(np.int64)
        self._target_terms, self._target_term_counts = _count_term_frequencies(
            target_ids, terms
        )
        self._listed_terms, self._listed_lengths = _unpack_keys(
            _count_term_frequencies(terms, lengths[target_ids])[0]
        )
        fingerprints = simhash(shingles, self._weights[terms], lengths)
        self._fingerprints = HammingIndex(
            fingerprints, lengths, config.radius, config.hamming_blocks
        )
        self._work_per_window = self._fingerprints.probes_per_query + np.bincount(
            lengths
        ).max(initial=0)

    def _targets(self, items: pa.Table) -> pa.Table:
        texts = items["text"].combine_chunks()
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        item_idx = pc.list_parent_indices(line_lists).to_numpy()
        item_word_counts = Words.folded(texts).counts
        line_word_counts = Words.folded(lines).counts
        item_targets = items.append_column(
            "item_line", [np.zeros(len(items), np.int64)]
        )
        line_numbers = ranges(1, pc.list_value_length(line_lists).to_numpy())
        line_targets = pa.table(
            [items["item_id"].take(item_idx), lines, line_numbers],
            schema=item_targets.schema,
        )
        min_line_words = max(self._search.min_line_words, self._search.shingle_words)
        return pa.concat_tables(
            [
                item_targets.filter(item_word_counts >= self._search.shingle_words),
                line_targets.filter(
                    (line_word_counts >= min_line_words)
                    & (line_word_counts < item_word_counts[item_idx])
                ),
            ]
        )

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return (
            (shingles >> np.uint64(32)) * np.uint64(len(self._may_be_term))
            >> np.uint64(32)
        ).view(np.int64)

    def _terms(self, shingles: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each shingle, or -1 if it is out of vocabulary."""
        terms = np.full(len(shingles), -1)
        candidates = np.flatnonzero(self._may_be_term[self._slots(shingles)])
        candidate_idx, vocab_idx = find_matching_indices(
            self._vocabulary, shingles[candidates]
        )
        terms[candidates[candidate_idx]] = vocab_idx
        return terms

    def matches(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        size = self._search.shingle_words
        shingles = words.window_hashes(size)
        text_offsets = sizes_to_offsets(words.window_counts(size))
        terms = self._terms(shingles)
        weights = np.append(self._weights, FULL_WEIGHT)[terms]
        starts, sizes, lengths = self._promising_windows(terms, weights, text_offsets)

        match_chunks = [np.empty((4, 0))]
        for batch in bounded_slices(sizes + self._work_per_window, _STEP_SIZE):
            shingle_idx = ranges(starts[batch], sizes[batch])
            fingerprints = simhash(
                shingles[shingle_idx], weights[shingle_idx], sizes[batch]
            )
            windows, targets, distances = self._fingerprints.search(
                fingerprints, lengths[batch]
            )
            windows += batch.start
            for chunk in bounded_slices(sizes[windows], _STEP_SIZE):
                window_idx = windows[chunk]
                target_idx = targets[chunk]
                similarity = self._similarity(
                    terms, starts[window_idx], sizes[window_idx], target_idx
                )
                is_leak = similarity >= self._search.threshold
                match_chunks.append(
                    np.stack([window_idx, target_idx, distances[chunk], similarity])[
                        :, is_leak
                    ]
                )
        *int_columns, similarity = np.concatenate(match_chunks, axis=1)
        window_idx, target_idx, distance = (
            column.astype(np.int64) for column in int_columns
        )
        return self._best_per_item(
            text_offsets,
            starts[window_idx],
            sizes[window_idx],
            target_idx,
            distance,
            similarity,
        )

    def _promising_windows(
        self, terms: np.ndarray, weights: np.ndarray, text_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, size and item length of each candidate window that could reach the threshold.

        Only windows that start with a vocabulary term are considered, since advancing to the next term never lowers
        the similarity. A window is truncated at the end of its text, so it can be shorter than its item.
        """
        known_positions = np.flatnonzero(terms >= 0)
        known_idx, posting_idx = find_matching_indices(
            self._listed_terms, terms[known_positions]
        )
        keys = np.sort(
            self._listed_lengths[posting_idx] << 32 | known_positions[known_idx]
        )
        lengths, starts = _unpack_keys(keys)
        ends = np.minimum(
            starts + lengths,
            text_offsets[np.searchsorted(text_offsets, starts, "right")],
        )
        known_cumsum = sizes_to_offsets(weights[starts])
        total_cumsum = sizes_to_offsets(weights)
        known_weight = (
            known_cumsum[np.searchsorted(keys, lengths << 32 | ends)]
            - known_cumsum[:-1]
        )
        total_weight = total_cumsum[ends] - total_cumsum[starts]
        is_candidate = known_weight / total_weight >= self._search.threshold
        return [column[is_candidate] for column in (starts, ends - starts, lengths)]

    def _similarity(
        self,
        terms: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity between the shingle multisets of each window and its target."""
        pair_ids = sizes_to_segment_ids(sizes)
        terms = terms[ranges(starts, sizes)]
        keys, counts = _count_term_frequencies(pair_ids[terms >= 0], terms[terms >= 0])
        pair_ids, terms = _unpack_keys(keys)
        window_term_idx, target_term_idx = find_matching_indices(
            self._target_terms, targets[pair_ids] << 32 | terms
        )
        pair_ids = pair_ids[window_term_idx]
        counts = counts[window_term_idx]
        weights = self._weights[terms[window_term_idx]]
        intersection = np.bincount(
            pair_ids,
            np.minimum(counts, self._target_term_counts[target_term_idx]) * weights,
            len(targets),
        )
        window_weights = FULL_WEIGHT * sizes - np.bincount(
            pair_ids, counts * (FULL_WEIGHT - weights), len(targets)
        )
        return intersection / (
            window_weights + self._target_weights[targets] - intersection
        )

    def _best_per_item(
        self, text_offsets, starts, sizes, targets, distances, similarities
    ) -> pa.Array:
        text_ids = np.searchsorted(text_offsets, starts, "right") - 1
        line_numbers = self._item_lines[targets]
        rank_order = np.lexsort((starts, -similarities, line_numbers > 0))
        best_idx = rank_order[
            np.unique(
                (text_ids << 32 | self._items[targets])[rank_order], return_index=True
            )[1]
        ]
        n_words = sizes + self._search.shingle_words - 1
        columns = (
            self._item_ids.take(targets),
            line_numbers,
            starts - text_offsets[text_ids],
            n_words,
            distances,
            similarities,
        )
        matches = (
            pa.StructArray.from_arrays(columns, _MATCH.names)
            .take(best_idx)
            .cast(_MATCH)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids[best_idx], np.arange(len(text_offsets))).astype(
                np.int32
            ),
            matches,
        )
