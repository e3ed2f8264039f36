"""Deduplicate passages across a corpus using sharded Aho-Corasick automata.

A single automaton of all repeated passages would not fit in executor memory, and matching every document
against every shard of it would be quadratic. Instead, documents are hash-partitioned into small shards, and
each shard compiles only the repeated passages that it contains:

1. Each window of words gets an anchor (a minimizer): the minimum hash of its n-grams. Identical windows have
   the same anchor and adjacent windows usually share one, so a seventh of the rows is enough to prune the
   windows that cannot occur in another shard.
2. The remaining windows are matched by anchor and fingerprint to confirm repeats and find the first occurrence.
   Adjacent windows are shuffled to their anchor's task as one row. Skewed anchors are salted by fingerprint.
3. Each shard merges its windows into passages and extracts their text from excerpts of the first occurrence.
4. Each shard streams all of its documents through an automaton of those passages. Only word-for-word matches
   of earlier text are removed, so hash collisions cannot cause false removals.

Texts are compressed and shuffled once. A shard emits each distinct anchor or window once, so even a passage that
occurs in every document sends only one small row per shard to its task. One excerpt covers all passages that start
in the same block of words, however much near duplicates fragment them. Excerpts are much larger than those rows, so
the requesting shards are split into groups (the ``audience`` column), each with its own replica of the excerpt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from doorward.llm.arrays import (
    bounded_slices,
    span_coverage_mask,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    segment_sums,
)
from doorward.llm.documents import group_count, text_of
from doorward.llm.words import Words
from doorward.llm.workers import make_text_udf
from doorward.session import get_shuffle_partitions

_ANCHOR_WORDS = 8
_MAX_DOC_ID = 2**63 - 1

# An automaton uses about 60 bytes per byte of passage text. Shards over this limit build several sequentially.
_AUTOMATON_BYTES = 2**19
_PASSAGE_WINDOWS = 1024
_BLOCK_WORDS = 64

# Window counts are rounded up to a multiple of this, so nearly all are equal and compress well in the shuffle.
_COUNT_STEP = 16

_RUNS_SCHEMA = "route long, doc_order long, place int, is_repeated boolean, is_chained boolean, fingerprints array<long>"
_REPEATS_SCHEMA = "doc_order long, place int, is_chained boolean, origin_order long, origin_place int, length long"
_REQUESTS_SCHEMA = (
    "shard int, origin_order long, block int, starts array<int>, ends array<int>"
)
_REPLICA_KEYS = ["origin_order", "block", "audience"]
_EXCERPTS_SCHEMA = (
    "origin_order long, block int, audience long, start int, excerpt string"
)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = 2**21,
    audience_shards: int = 4096,
    crowd: int = 2048,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Corpus order is by document id, then by position within the document. Words are delimited by ASCII
    whitespace and compared without normalization. Duplicates are identified on the input, before any removal.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words``
    (before removal), ``n_removed``, and the ``removed`` spans as zero-based, half-open ranges of word positions.

    ``shard_bytes`` is the approximate text size per shard, ``audience_shards`` is the maximum number of shards
    served by one excerpt replica, and ``crowd`` is the skew threshold: an anchor with more windows than this is
    salted across all tasks. None of these settings affects the result.

    Null texts are returned as empty strings, and texts shorter than the window are unchanged. Null ids sort
    last. Rows with the same id are ordered by text, so the second of two identical rows is treated as a
    duplicate of the first. Other columns are ignored. Empty input produces empty output.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    compressed = make_text_udf(docs.sparkSession, _compress, pa.binary())(text_of())
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = max(group_count(docs, shard_bytes), 2 * num_partitions)

    def hash_to_shard(doc_order: Column | str) -> Column:
        return F.pmod(F.xxhash64(doc_order), F.lit(num_shards)).cast("int")

    def group_by_shard(rows: DataFrame) -> GroupedData:
        return rows.repartition(num_partitions, "shard").groupBy("shard")

    def group_documents() -> GroupedData:
        """Group the compressed documents by shard. Spark reuses the exchange across calls, so it shuffles once."""
        doc_id = F.col("doc_id").cast("long")
        shard = hash_to_shard(F.coalesce(doc_id, F.lit(_MAX_DOC_ID)))
        return group_by_shard(
            docs.select(
                shard.alias("shard"), doc_id.alias("doc_id"), compressed.alias("text")
            )
        )

    def cogroup_with_documents(rows: DataFrame, func, schema: str) -> DataFrame:
        cogrouped = group_documents().cogroup(group_by_shard(rows))
        return cogrouped.applyInArrow(
            lambda shard_docs, shard_rows: func(_Shard(shard_docs, window), shard_rows),
            schema,
        )

    anchors = group_documents().applyInArrow(
        lambda shard_docs: _list_anchors(shard_docs, window),
        "anchor long, shard int, windows int",
    )
    runs = cogroup_with_documents(
        _find_shared_anchors(anchors, crowd), _list_runs, _RUNS_SCHEMA
    )
    repeated_spans = (
        runs.repartition(num_partitions, "route")
        .sortWithinPartitions("route", "doc_order")
        .mapInArrow(_find_repeated_windows, _REPEATS_SCHEMA)
        .select(hash_to_shard("doc_order").alias("shard"), "*")
    )
    requests = partition_requests(
        group_by_shard(repeated_spans).applyInArrow(
            _request_passages, _REQUESTS_SCHEMA
        ),
        audience_shards,
    )
    span_bounds = F.min(F.array_min("starts")).alias("start"), F.max(
        F.array_max("ends")
    ).alias("end")
    # The count keeps "shard" from being pruned, so this aggregation and the join below reuse the same shuffle.
    origins = (
        requests.groupBy(*_REPLICA_KEYS)
        .agg(*span_bounds, F.count("shard").alias("askers"))
        .filter("askers > 0")
        .drop("askers")
    )
    excerpts = cogroup_with_documents(
        origins.withColumn("shard", hash_to_shard("origin_order")),
        _extract_excerpts,
        _EXCERPTS_SCHEMA,
    )
    return cogroup_with_documents(
        requests.join(excerpts, _REPLICA_KEYS, "left"),
        _remove_occurrences,
        _RESULT_SCHEMA,
    )


def partition_requests(requests: DataFrame, audience_shards: int) -> DataFrame:
    """Repartition requests by block and replica (``audience``) to spread frequent passages across tasks."""
    replica_id = F.floor(F.col("shard") / audience_shards)
    return requests.withColumn("audience", replica_id).repartition(
        get_shuffle_partitions(requests.sparkSession), *_REPLICA_KEYS
    )


def _find_shared_anchors(anchors: DataFrame, crowd: int) -> DataFrame:
    """Return each shard's anchors that also occur in another shard, flagging skewed ones as ``is_crowded``."""
    by_anchor = Window.partitionBy("anchor")
    anchor_stats = {
        "shards": F.count("*").over(by_anchor),
        "is_crowded": F.sum("windows").over(by_anchor) > crowd,
    }
    return (
        anchors.withColumns(anchor_stats)
        .filter("shards > 1")
        .select("shard", "anchor", "is_crowded")
    )


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            texts.cast(pa.binary()).to_pylist(),
        ),
        pa.binary(),
    )


class _Shard:
    """One shard's documents in corpus order. A position (``place``) is a word index across the whole shard."""

    def __init__(self, rows: pa.Table, window: int):
        texts = pa.array(
            list(
                map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())
            ),
            pa.string(),
        )
        rows = pa.table(
            {
                "doc_id": rows["doc_id"],
                "doc_order": rows["doc_id"].fill_null(_MAX_DOC_ID),
                "text": texts,
            }
        )
        rows = rows.sort_by([("doc_order", "ascending"), ("text", "ascending")])
        self.window = window
        self.ids = rows["doc_id"]
        self.orders = rows["doc_order"].to_numpy()
        self.words = Words(rows["text"].combine_chunks())

    def order_at(self, positions: np.ndarray) -> np.ndarray:
        return self.orders[self.words.owners[positions]]

    def anchors_at(self, positions: np.ndarray) -> np.ndarray:
        ngram_size = min(_ANCHOR_WORDS, self.window)
        ngram_hashes = self.words.run_hashes(ngram_size)
        num_windows = max(len(self.words) - self.window + 1, 0)
        min_hashes = reduce(
            np.minimum,
            (
                ngram_hashes[i : i + num_windows]
                for i in range(self.window - ngram_size + 1)
            ),
        )
        return min_hashes[positions].view(np.int64)


def _list_anchors(rows: pa.Table, window: int) -> pa.Table:
    shard = _Shard(rows, window)
    anchors, counts = pc.value_counts(
        shard.anchors_at(shard.words.window_starts(window))
    ).flatten()
    rounded_counts = pc.round_to_multiple(counts, _COUNT_STEP, "up").cast(pa.int32())
    return pa.table(
        {
            "anchor": anchors,
            "shard": pa.repeat(rows["shard"][0], len(anchors)),
            "windows": rounded_counts,
        }
    )


def _list_runs(shard: _Shard, shared: pa.Table) -> pa.Table:
    """Collapse chained windows from ``_list_windows`` into one row per run with the same shuffle key (``route``)."""
    windows = _list_windows(shard, shared)
    positions = windows["place"].to_numpy()
    shuffle_keys = windows["route"].to_numpy()
    continues_run = (
        windows["is_chained"].to_numpy()
        & (np.diff(positions, prepend=-2) == 1)
        & (shuffle_keys == np.roll(shuffle_keys, 1))
    )
    run_starts = np.flatnonzero(~continues_run)
    offsets = np.append(run_starts, len(positions)).astype(np.int32)
    fingerprints = pa.ListArray.from_arrays(
        offsets, windows["fingerprint"].combine_chunks()
    )
    return (
        windows.drop_columns("fingerprint")
        .take(run_starts)
        .append_column("fingerprints", fingerprints)
    )


def _list_windows(shard: _Shard, shared: pa.Table) -> pa.Table:
    """Return the first occurrence of each window that repeats in this shard or shares an anchor with another shard.

    A window is chained if it and its predecessor only ever occur together in this shard. Chained windows can
    be matched as one passage without missing an occurrence of either.
    """
    positions = shard.words.window_starts(shard.window)
    fingerprints, first_indices, window_ids, counts = np.unique(
        shard.words.window_hashes(shard.window),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    predecessor_ids = np.where(
        np.diff(positions, prepend=-2) == 1, np.roll(window_ids, 1), -1
    )
    first_predecessor_ids = predecessor_ids[first_indices]
    is_chained = (first_predecessor_ids >= 0) & (
        counts[first_predecessor_ids] == counts
    )
    is_chained[window_ids[predecessor_ids != first_predecessor_ids[window_ids]]] = False

    positions = positions[first_indices]
    fingerprints = fingerprints.view(np.int64)
    anchors = shard.anchors_at(positions)
    skewed_anchors = shared["anchor"].filter(shared["is_crowded"]).combine_chunks()
    windows = {
        "route": pc.if_else(
            pc.is_in(anchors, skewed_anchors), anchors ^ fingerprints, anchors
        ),
        "fingerprint": fingerprints,
        "doc_order": shard.order_at(positions),
        "place": positions.astype(np.int32),
        "is_repeated": counts > 1,
        "is_chained": is_chained,
    }
    is_candidate = pc.or_(
        counts > 1, pc.is_in(anchors, shared["anchor"].combine_chunks())
    )
    return pa.table(windows).filter(is_candidate).sort_by("place")


def _find_repeated_windows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield windows with a duplicate occurrence in their shard, along with their first location in the corpus.

    Runs must be sorted by shuffle key (``route``), then in corpus order. Only the last key's first occurrences are
    carried between batches. This state is bounded: a key has no more distinct windows than the skew threshold
    (``crowd``), unless they all come from one shard.
    """
    carryover = []
    for runs in filter(len, batches):
        windows = pa.concat_tables([*carryover, _explode_runs(runs)])
        shuffle_keys, fingerprints, doc_orders = (
            windows[name].to_numpy() for name in ("route", "fingerprint", "doc_order")
        )
        first_indices = _first_occurrence_indices(shuffle_keys, fingerprints)
        row_indices = np.arange(len(windows))
        is_duplicate = (
            windows["is_repeated"].to_numpy() | (first_indices < row_indices)
        ) & (row_indices >= sum(map(len, carryover)))
        window_cols = {
            name: windows[name] for name in ("doc_order", "place", "is_chained")
        }
        origins = {
            "origin_order": doc_orders[first_indices],
            "origin_place": windows["place"].take(first_indices),
        }
        yield from _merge_adjacent_spans(
            pa.table(
                {**window_cols, **origins, "length": np.ones_like(first_indices)}
            ).filter(is_duplicate)
        ).to_batches()
        carryover = [
            windows.filter(
                (first_indices == row_indices) & (shuffle_keys == shuffle_keys[-1])
            )
        ]


def _explode_runs(runs: pa.RecordBatch) -> pa.Table:
    sizes = pc.list_value_length(runs["fingerprints"]).to_numpy()
    parent_rows = runs.drop_columns(["place", "fingerprints"]).take(
        sizes_to_segment_ids(sizes)
    )
    window_cols = (
        ranges(runs["place"].to_numpy(), sizes).astype(np.int32),
        runs["fingerprints"].flatten(),
    )
    return pa.table(
        [*parent_rows.columns, *window_cols],
        [*parent_rows.column_names, "place", "fingerprint"],
    )


def _first_occurrence_indices(
    shuffle_keys: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Map each window to the first index with the same shuffle key and fingerprint. Equal keys must be contiguous."""
    order = np.argsort(fingerprints, kind="stable")
    is_group_start = np.append(
        True, (np.diff(fingerprints[order]) != 0) | (np.diff(shuffle_keys[order]) != 0)
    )
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def _merge_adjacent_spans(stretches: pa.Table) -> pa.Table:
    """Merge adjacent spans of chained windows whose first occurrences are also adjacent."""
    positions = stretches["place"].to_numpy()
    lengths = stretches["length"].to_numpy()
    continues_span = stretches["is_chained"].to_numpy() & (
        positions % _PASSAGE_WINDOWS > 0
    )
    continues_span[:1] = False
    for name, expected_diff in {
        "doc_order": 0,
        "place": lengths[:-1],
        "origin_order": 0,
        "origin_place": lengths[:-1],
    }.items():
        continues_span[1:] &= np.diff(stretches[name].to_numpy()) == expected_diff
    span_starts = np.flatnonzero(~continues_span)
    merged_lengths = segment_sums(lengths, np.append(span_starts, len(positions)))
    return (
        stretches.drop_columns("length")
        .take(span_starts)
        .append_column("length", [merged_lengths])
    )


def _request_passages(stretches: pa.Table) -> pa.Table:
    """Return a shard's passages as half-open window spans, grouped by the block where their first occurrence starts."""
    passages = _merge_adjacent_spans(stretches.sort_by("place"))
    starts = passages["origin_place"].to_numpy()
    lengths = passages["length"].to_numpy().astype(np.int32)
    key_cols = {
        "shard": passages["shard"],
        "origin_order": passages["origin_order"],
        "block": starts // _BLOCK_WORDS,
    }
    blocks = pa.table({**key_cols, "start": starts, "end": starts + lengths}).group_by(
        list(key_cols), use_threads=False
    )
    return blocks.aggregate([("start", "list"), ("end", "list")]).rename_columns(
        [*key_cols, "starts", "ends"]
    )


def _extract_excerpts(shard: _Shard, origins: pa.Table) -> pa.Table:
    """Extract the requested spans from this shard, normalizing whitespace to single spaces."""
    spans = _extract_span_texts(
        shard.words,
        origins["start"].to_numpy(),
        origins["end"].to_numpy(),
        shard.window,
    )
    excerpts = pa.array([b" ".join(span.split()) for span in spans], pa.string())
    return origins.select([*_REPLICA_KEYS, "start"]).append_column("excerpt", excerpts)


def _extract_span_texts(
    words: Words, starts: np.ndarray, ends: np.ndarray, window: int
) -> list[bytes]:
    """Return the text covered by each half-open span of windows."""
    data = words.data.tobytes()
    return [
        data[start:end]
        for start, end in zip(words.starts[starts], words.ends[ends + window - 2])
    ]


def _assemble_passages(
    served: pa.Table, window: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return a shard's requested passages, with the document order and position of each first occurrence."""
    excerpts = Words(served["excerpt"].combine_chunks())
    excerpt_indices = sizes_to_segment_ids(
        pc.list_value_length(served["starts"]).to_numpy()
    )
    starts, ends = (
        pc.list_flatten(served[name]).to_numpy() for name in ("starts", "ends")
    )
    shifts = (excerpts.bounds[:-1] - served["start"].to_numpy())[excerpt_indices]
    return (
        _extract_span_texts(excerpts, starts + shifts, ends + shifts, window),
        served["origin_order"].to_numpy()[excerpt_indices],
        starts,
    )


def _find_occurrences(
    words: Words, passages: list[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per automaton, the passage, first word and last word indices of all matches within a single text."""
    normalized = words.data.copy()
    keep_mask = words.in_word.copy()
    normalized[words.ends], keep_mask[words.ends] = ord(" "), True
    # Latin-1 maps each byte to one character, so the automaton reports byte offsets.
    stream = " " + normalized[keep_mask].tobytes().decode("latin-1")
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    sizes = np.array([len(passage) + 1 for passage in passages], np.int64)
    for chunk in bounded_slices(sizes, _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, passage in enumerate(passages[chunk], chunk.start):
            automaton.add_word(f" {passage.decode('latin-1')} ", passage_id)
        automaton.make_automaton()
        ends, passage_ids = np.fromiter(automaton.iter(stream), (np.int64, 2)).T
        first_word = np.searchsorted(space_offsets, ends - sizes[passage_ids])
        last_word = np.searchsorted(space_offsets, ends) - 1
        in_same_text = words.owners[first_word] == words.owners[last_word]
        yield passage_ids[in_same_text], first_word[in_same_text], last_word[
            in_same_text
        ]


def _remove_occurrences(shard: _Shard, served: pa.Table) -> pa.Table:
    words = shard.words
    passages, origin_orders, origin_positions = _assemble_passages(served, shard.window)
    is_removed = np.zeros(len(words), bool)
    for passage_ids, first_word, last_word in _find_occurrences(words, passages):
        doc_order = shard.order_at(first_word)
        origin_order = origin_orders[passage_ids]
        is_duplicate = (doc_order > origin_order) | (
            (doc_order == origin_order) & (first_word > origin_positions[passage_ids])
        )
        is_removed |= span_coverage_mask(
            first_word[is_duplicate], last_word[is_duplicate] + 1, len(words)
        )
    texts, spans = _remove_words(words, is_removed)
    n_removed = segment_sums(is_removed, words.bounds)
    return pa.table(
        {
            "doc_id": shard.ids,
            "text": texts,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": spans,
        }
    )


def _remove_words(words: Words, is_removed: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Remove the flagged words and their trailing whitespace. Return the texts and each text's removed word spans."""
    continues_span = (
        is_removed & np.roll(is_removed, 1) & (np.diff(words.owners, prepend=-1) == 0)
    )
    starts = np.flatnonzero(is_removed & ~continues_span)
    ends = np.flatnonzero(is_removed & ~np.roll(continues_span, -1)) + 1
    text_indices = words.owners[starts]
    span_offsets = np.searchsorted(starts, words.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], ends - words.bounds[text_indices]],
        ["start", "end"],
    )

    separator_offsets = words.offsets[1:] - 1
    removed_sizes = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends],
            separator_offsets[text_indices],
        )
        - words.starts[starts]
    )
    data = np.delete(
        words.data,
        np.concatenate(
            [ranges(words.starts[starts], removed_sizes), separator_offsets]
        ),
    )
    offsets = sizes_to_offsets(
        np.diff(words.offsets) - 1 - segment_sums(removed_sizes, span_offsets)
    ).astype(np.int32)
    texts = pa.StringArray.from_buffers(
        len(words.counts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return texts, pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
