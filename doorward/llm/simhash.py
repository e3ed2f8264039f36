"""SimHash fingerprints (Charikar, 2002) and multi-index search in Hamming space (Norouzi et al., 2012)."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from doorward.llm.arrays import find_matching_indices, sizes_to_offsets

BITS = 64


def simhash(features: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a fingerprint for each non-empty segment of 64-bit features by a weighted majority vote per bit."""
    starts = sizes_to_offsets(sizes)[:-1]
    total_weights = np.add.reduceat(weights, starts)
    fingerprints = np.zeros(len(sizes), np.uint64)
    for bit in map(np.uint64, range(BITS)):
        votes = np.add.reduceat(
            weights * (features >> bit & np.uint64(1)).view(np.int64), starts
        )
        fingerprints |= (2 * votes > total_weights).astype(np.uint64) << bit
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints in a query's group within Hamming distance ``radius`` of the query.

    Fingerprints are split into blocks. Any two within the radius differ by at most ``radius // blocks`` bits in
    at least one block, so probing each block's table up to that distance gives no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, group_ids: np.ndarray, radius: int, blocks: int
    ):
        if not 3 <= blocks <= BITS:
            raise ValueError(f"A fingerprint is cut into 3 to {BITS} blocks.")
        self._fingerprints = fingerprints
        self._radius = radius
        boundaries = np.arange(blocks + 1) * BITS // blocks
        self._shifts = boundaries[:-1]
        self._widths = np.diff(boundaries)
        self._probe_blocks, self._probe_flips = np.array(
            [
                (block, sum(1 << bit for bit in bits))
                for block, width in enumerate(self._widths)
                for num_flips in range(radius // blocks + 1)
                for bits in combinations(range(width), num_flips)
            ]
        ).T
        keys = self._block_keys(fingerprints, group_ids).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = order // blocks

    @property
    def probes_per_query(self) -> int:
        return len(self._probe_flips)

    def _block_keys(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        block_values = (
            fingerprints.view(np.int64)[:, None] >> self._shifts
            & (1 << self._widths) - 1
        )
        table_ids = group_ids[:, None] * len(self._widths) + np.arange(
            len(self._widths)
        )
        return table_ids << self._widths.max() | block_values

    def search(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored fingerprint index and Hamming distance of each distinct match."""
        probes = (
            self._block_keys(fingerprints, group_ids)[:, self._probe_blocks]
            ^ self._probe_flips
        )
        probe_indices, key_indices = find_matching_indices(self._keys, probes.ravel())
        candidate_pairs = np.unique(
            probe_indices // self.probes_per_query << 32 | self._entries[key_indices]
        )
        query_indices = candidate_pairs >> 32
        entry_indices = candidate_pairs & (2**32 - 1)
        distances = np.bitwise_count(
            fingerprints[query_indices] ^ self._fingerprints[entry_indices]
        )
        is_match = distances <= self._radius
        return query_indices[is_match], entry_indices[is_match], distances[is_match]
