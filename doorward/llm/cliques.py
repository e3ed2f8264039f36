"""Link texts in large near-duplicate clusters without pairwise comparisons.

Let ``P`` be any set of shingles, and let a text be missing ``m`` of them and have ``e`` extra. Two texts then have
an intersection of at least ``|P| - m1 - m2`` shingles and a union of at most ``|P| + e1 + e2``. All texts for which
``(|P| - 2m) / (|P| + 2e)`` meets the Jaccard threshold therefore form a clique, which can be verified in a single
pass over the texts.

``P`` is the cluster's consensus set: the shingles found in a majority of a few reference texts. A poor consensus
only shrinks the clique and never produces false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.llm.arrays import sizes_to_segment_ids
from doorward.llm.documents import with_texts
from doorward.llm.words import hash_shingles
from doorward.operators.lookup import lookup
from doorward.session import pin

_NUM_REFERENCE_TEXTS = 7


def clique_links(
    docs: DataFrame,
    bucket_assignments: DataFrame,
    shingle_words: int,
    threshold: float,
    target_block_load: int,
) -> DataFrame:
    """Return each clique member's ``key``, ``root`` (minimum key) and ``partners`` (row count of the other members).

    ``bucket_assignments`` maps texts (``key``, ``copies``, ``load``) to oversized buckets (``tree``, ``node``). Each
    text belongs to at most one clique. A task processes one block at a time: texts with a total load of about
    ``target_block_load``, plus their cluster's reference texts.
    """
    blocks = with_texts(
        _assign_blocks(
            _assign_candidate_clusters(bucket_assignments), target_block_load
        ),
        docs,
    ).groupBy("flood", "block")
    members = pin(
        blocks.applyInArrow(
            lambda block: _filter_near_consensus(block, shingle_words, threshold),
            "flood long, key binary, copies long",
        )
    )
    cliques = members.groupBy("flood").agg(
        F.min("key").alias("root"), F.sum("copies").alias("rows")
    )
    neighbor_count = (F.col("rows") - F.col("copies")).alias("partners")
    return lookup(members, cliques, ["flood"]).select("key", "root", neighbor_count)


def _assign_candidate_clusters(bucket_assignments: DataFrame) -> DataFrame:
    """Assign each text a cluster id (``flood``): the minimum key hash in its buckets, which near duplicates share."""
    bucket_assignments = bucket_assignments.withColumn("draw", F.xxhash64("key"))
    bucket_min_hashes = bucket_assignments.groupBy("tree", "node").agg(
        F.min("draw").alias("leader")
    )
    joined_df = lookup(bucket_assignments, bucket_min_hashes, ["tree", "node"])
    return pin(
        joined_df.groupBy("key", "draw", "copies", "load").agg(
            F.min("leader").alias("flood")
        )
    )


def _assign_blocks(texts: DataFrame, target_block_load: int) -> DataFrame:
    """Hash each text to a primary ``block`` (``is_home``); replicate reference texts to all their cluster's blocks."""
    key_hash = F.col("draw")
    num_blocks = F.col("blocks")
    reference_hashes = [
        F.min(
            F.when(F.pmod(key_hash, F.lit(_NUM_REFERENCE_TEXTS)) == remainder, key_hash)
        )
        for remainder in range(_NUM_REFERENCE_TEXTS)
    ]
    clusters = texts.groupBy("flood").agg(
        F.ceil(F.sum("load") / target_block_load).alias("blocks"),
        F.array_compact(F.array(*reference_hashes)).alias("witnesses"),
    )
    is_reference = F.array_contains("witnesses", key_hash)
    primary_block = F.pmod(key_hash, num_blocks)
    block_ids = F.when(is_reference, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(primary_block)
    )
    return (
        lookup(texts, clusters, ["flood"])
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {"is_witness": is_reference, "is_home": F.col("block") == primary_block}
        )
        .select("flood", "block", "key", "copies", "is_witness", "is_home")
    )


def _filter_near_consensus(
    block: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    hashes, counts = hash_shingles(block["text"].combine_chunks(), shingle_words)
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    text_indices, shingle_ids = np.divmod(
        np.unique(sizes_to_segment_ids(counts) * len(vocabulary) + shingle_ids),
        len(vocabulary),
    )
    is_reference = block["is_witness"].to_numpy()
    in_consensus = (
        2 * np.bincount(shingle_ids, is_reference[text_indices]) > is_reference.sum()
    )
    consensus_size = in_consensus.sum()
    num_shared = np.bincount(text_indices, in_consensus[shingle_ids])
    num_missing = consensus_size - num_shared
    num_extra = np.bincount(text_indices) - num_shared
    meets_threshold = (consensus_size - 2 * num_missing) / (
        consensus_size + 2 * num_extra
    ) >= threshold
    return block.select(["flood", "key", "copies"]).filter(
        meets_threshold & block["is_home"].to_numpy()
    )
