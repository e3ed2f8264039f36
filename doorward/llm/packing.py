"""Pack tokenized documents into training sequences using first-fit decreasing within hash-assigned groups."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, ranges
from doorward.llm.documents import group_count, text_of
from doorward.llm.tokens import encoder_for
from doorward.llm.workers import releasing_memory, ship_code
from doorward.operators.constraints import row_in_partition
from doorward.operators.lookup import lookup

MAX_TOKENIZER_BYTES = 64 * 2**20

_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class BinCapacityTree:
    """Tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, count: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n). Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin index and offset. Sizes must not exceed ``capacity``. Ties keep their input order."""
    bins = BinCapacityTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    for index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        placements[index] = bins.place(sizes[index])
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split, into full sequences plus a remainder. Documents are hashed
    with ``seed`` into groups of about ``group_bytes`` of text, and each group is packed independently. This
    takes one shuffle, bounds task memory and mixes the sources, at the cost of half a sequence of padding per
    group. ``tokenizer_path`` points to a ``tokenizers`` JSON file, which does not need to exist on the executors.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` in that
    sequence, where pieces are contiguous from 0. If document ids are unique, the result is independent of the
    input partitioning.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored. Empty input produces no pieces.
    """
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to send to every executor.")
    ship_code(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        with releasing_memory():
            return _pack_group(
                group,
                encoder_for(tokenizer_json.value)(group["text"].combine_chunks()),
                end_id,
                capacity,
            )

    return (
        _assign_groups(docs, group_count(docs, group_bytes), seed)
        .groupBy("group")
        .applyInArrow(tokenize_and_pack, _PIECES_SCHEMA)
    )


def _assign_groups(docs: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign each row a ``group`` by hashing its id. Duplicate ids are salted with the row position to avoid skew."""
    hashed_docs = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    hashed_docs = hashed_docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    duplicate_hashes = hashed_docs.groupBy("draw").count().filter("count > 1")
    group_hash = F.col("draw")
    if not duplicate_hashes.isEmpty():
        # Sort so that row positions, and therefore groups, are deterministic across task retries.
        hashed_docs = lookup(
            hashed_docs, duplicate_hashes, ["draw"], "left"
        ).sortWithinPartitions("doc_id", "text")
        hashed_docs = hashed_docs.withColumn(
            "position", F.xxhash64(F.spark_partition_id(), row_in_partition())
        )
        group_hash = F.when(F.col("count").isNull(), group_hash).otherwise(
            F.xxhash64(group_hash, "position")
        )
    return hashed_docs.select(
        F.pmod(group_hash, F.lit(num_groups)).alias("group"), "doc_id", "text"
    )


def _pack_group(
    group: pa.Table, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.Table:
    text_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), text_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_tokens = np.diff(text_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = sizes_to_segment_ids(piece_counts)
    starts = ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    byte_offsets = (_ID_BYTES * sizes_to_offsets(lengths)).astype(np.int32)
    bins, offsets = first_fit_decreasing(lengths.tolist(), capacity).T
    return pa.table(
        {
            "doc_id": group["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": (group["group"][0].as_py() << 32) + bins,
            "offset": offsets,
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and the start ``offsets`` of its pieces.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already fits a shorter batch.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    length = F.col("length")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count(length) == 1, length).otherwise(capacity)
    padded_ids = F.rpad(
        token_ids,
        (padded_length * _ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            length,
            F.col("pieces.offset").alias("offsets"),
        )
    )
