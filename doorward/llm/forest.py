"""A Jaccard similarity self-join on word shingles, using a MinHash LSH forest (based on Bawa et al., 2005).

Every distinct text has a label in each tree: a string of MinHash symbols. A tree is the trie of its labels,
stored as rows sorted by label, so a node is a contiguous range of texts whose labels share a prefix. Texts that
collide in a node are candidate pairs, which are verified against their full shingle sets.

Starting from the leaves, a text's prefixes are shortened tree by tree, smallest node first, until a match at
the threshold would be found with the target recall. The remaining trees are those with its largest nodes,
where texts that share only boilerplate would otherwise collide.

Candidate pairs are never shuffled. Exact duplicates are collapsed into one text, an oversized node is split into
tiles of bounded size, and a tile emits one row per linked text. In a large cluster of near duplicates, texts close
to the consensus are proven to be linked in linear time. Counting links for each remaining text still requires a
comparison with the whole cluster, using tiled matrix products. Deduplication needs no counts and runs in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from doorward.llm.cliques import clique_links
from doorward.llm.documents import extract_id_from_key, row_key, text_of, with_texts
from doorward.llm.words import hash_shingles
from doorward.llm.workers import make_text_udf
from doorward.operators.components import component_roots
from doorward.operators.lookup import lookup
from doorward.session import pin

_SYMBOL_BYTES = 2
_SIGNATURE = pa.struct([("shingles", pa.int64()), ("labels", pa.binary())])

# A tile compares one block of a node's texts with another.
_TILE = ["tree", "node", "low_block", "high_block"]
_BLOCK_TEXTS = 1024
_BLOCK_SHINGLES = 400_000
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest settings for near-duplicate detection.

    ``target_recall`` is the minimum probability of finding a pair at the ``threshold``; more similar pairs have
    higher recall. A text may keep its full-length label in up to ``spare_trees`` trees where more than ``crowd``
    texts share its shortened prefix.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999
    trees: int = 32
    depth: int = 8
    spare_trees: int = 2
    crowd: int = 64

    def recall(self, prefix: int) -> float:
        """Return the probability that a pair at the threshold collides in more than ``spare_trees`` trees.

        A collision means sharing the first ``prefix`` symbols. Both texts rank their shared nodes in the same
        order, so such a pair always becomes a candidate in the smallest one.
        """
        collision_prob = self.threshold**prefix
        insufficient_counts = range(self.spare_trees + 1)
        return 1 - sum(
            math.comb(self.trees, n)
            * collision_prob**n
            * (1 - collision_prob) ** (self.trees - n)
            for n in insufficient_counts
        )

    def shortest_prefix(self) -> int:
        """Return the length that prefixes must be shortened to in order to reach the target recall."""
        for prefix in range(self.depth, 0, -1):
            if self.recall(prefix) >= self.target_recall:
                return prefix
        raise ValueError("This recall needs more trees.")


def near_duplicate_classes(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``is_duplicate`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingles reaches the threshold. Shingles are n-grams
    of lowercased words, split on ASCII whitespace. ``n_links`` counts the other rows that a row is linked to,
    including exact duplicates. A class is a connected component identified by its smallest id, and all of its
    other rows are duplicates.

    A text shorter than a shingle is treated as one shingle, so null, empty and blank texts form one class.
    Repeated rows are linked to each other and get the same result. A null id sorts last and is used as the class id
    only if the class has no other id. Other columns are ignored. Empty input produces an empty result.
    """
    texts = _compute_text_signatures(docs, forest)
    memberships = _node_memberships(pin(_assign_nodes(texts, forest)))
    links = pin(_count_links(docs, memberships, forest))
    root = F.coalesce("root", "key")
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    linked = (
        texts.join(
            links.groupBy("key").agg(F.sum("partners").alias("partners")), "key", "left"
        )
        .filter(n_links > 0)
        .join(_roots(links), "key", "left")
        .select("digest", root.alias("root"), n_links.alias("n_links"))
    )
    keyed_docs = docs.select(
        "doc_id", row_key().alias("key"), _digest().alias("digest")
    )
    return lookup(keyed_docs, linked, ["digest"], "left").select(
        "doc_id",
        extract_id_from_key(root).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (root != F.col("key")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the row with the smallest id in each class, unchanged and only once even if it is repeated.

    The classes are the same as in ``near_duplicate_classes``. Pairs already known to be in one class need no
    verification, so an oversized node is first compared with only one of its blocks. That connects a large cluster
    of near duplicates, and only the texts outside it are then compared with all the others.
    """
    texts = _compute_text_signatures(docs, forest)
    memberships = _node_memberships(pin(_assign_nodes(texts, forest)))
    roots = _roots(_verified_links(docs, _build_tiles(memberships, F.lit(1)), forest))
    if not (oversized := memberships.filter("blocks > 1")).isEmpty():
        extra_links = _verified_links(
            docs, _build_unmatched_tiles(oversized, roots), forest
        )
        roots = _roots(roots.unionByName(extra_links.drop("partners")))
    root = F.coalesce("root", "key")
    linked = texts.join(roots, "key", "left").filter("copies > 1 OR root IS NOT NULL")
    keyed_docs = docs.select(
        row_key().alias("key"), _digest().alias("digest"), F.struct("*").alias("doc")
    )
    canonical_docs = lookup(
        keyed_docs, linked.select("digest", root.alias("root")), ["digest"], "left"
    ).filter(root == F.col("key"))
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        canonical_docs.dropDuplicates(["key"]) if has_duplicate_ids else canonical_docs
    ).select("doc.*")


def _digest() -> Column:
    return F.unhex(F.sha1(text_of()))


def _compute_text_signatures(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return ``digest``, minimum ``key``, ``copies`` and ``shingles`` counts, and ``labels`` per distinct text."""
    signature_udf = make_text_udf(
        docs.sparkSession, partial(_compute_signatures, forest), _SIGNATURE
    )
    return pin(
        docs.select(
            row_key().alias("key"),
            _digest().alias("digest"),
            signature_udf(text_of()).alias("signature"),
        )
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
        .select("digest", "key", "copies", "signature.*")
    )


def _roots(links: DataFrame) -> DataFrame:
    return component_roots(links, "key", "root").withColumnRenamed("node", "key")


def _filter_shared_prefixes(
    prefix: int, trie: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted labels that share a prefix of the given length with an adjacent row.

    The first and last rows of a batch are always kept, since they may match across the batch boundary.
    """
    for batch in trie:
        nodes = pc.binary_slice(batch["label"], 0, _prefix_bytes(prefix))
        same_node = np.concatenate([[True], pc.equal(nodes[1:], nodes[:-1]), [True]])
        yield batch.filter(same_node[:-1] | same_node[1:])


def _prefix_bytes(symbols: int) -> int:
    """Return the byte length of a label prefix, including the leading tree index (the root of the trie)."""
    return (1 + symbols) * _SYMBOL_BYTES


def _assign_nodes(texts: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return the texts that share a prefix with another, with their ``nodes``: one per tree, 0 if no collision."""

    def hash_prefix(prefix: int) -> Column:
        return F.xxhash64(F.substring("label", 1, _prefix_bytes(prefix)))

    min_prefix = forest.shortest_prefix()
    label_bytes = forest.depth * _SYMBOL_BYTES
    tree_ids = F.sequence(F.lit(0), F.lit(forest.trees - 1))
    text_cols = ["key", "copies", "shingles"]
    tree_prefix = F.unhex(F.lpad(F.hex("tree"), 2 * _SYMBOL_BYTES, "0"))
    label = F.concat(
        tree_prefix, F.substring("labels", F.col("tree") * label_bytes + 1, label_bytes)
    ).alias("label")
    tries = (
        texts.withColumn("tree", F.explode(tree_ids))
        .select(label, "tree", *text_cols)
        .orderBy("label", "key")
    )
    # Most texts have no collisions, so a single pass over the sorted labels filters them out cheaply.
    candidates = pin(
        tries.mapInArrow(partial(_filter_shared_prefixes, min_prefix), tries.schema)
    )

    top_nodes = candidates.withColumn("top", hash_prefix(min_prefix))
    collisions = lookup(
        top_nodes, top_nodes.groupBy("top").count().filter("count > 1"), ["top"]
    )
    node_size_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("count"), "tree")
    )
    use_leaf = (node_size_rank <= forest.spare_trees) & (F.col("count") > forest.crowd)
    return (
        collisions.withColumn(
            "node", F.when(use_leaf, hash_prefix(forest.depth)).otherwise(F.col("top"))
        )
        .groupBy(*text_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tree", "node"))).alias("nodes")
        )
        .withColumn(
            "nodes",
            F.transform(
                tree_ids, lambda tree: F.coalesce(F.col("nodes")[tree], F.lit(0))
            ),
        )
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / _BLOCK_SHINGLES)


def _node_memberships(assignments: DataFrame) -> DataFrame:
    """Return one row per text and shared node. Nodes with identical members are deduplicated, keeping the first."""
    key_hash = F.xxhash64("key")
    load = F.greatest(F.col("shingles"), F.lit(_BLOCK_SHINGLES // _BLOCK_TEXTS))
    memberships = assignments.select(
        "*", load.alias("load"), F.posexplode("nodes").alias("tree", "node")
    ).filter("node != 0")
    node_aggs = {
        "texts": F.count("*"),
        "least": F.min(key_hash),
        "all": F.bit_xor(key_hash),
        "load": F.sum("load"),
    }
    distinct_nodes = (
        memberships.groupBy("tree", "node")
        .agg(*[expr.alias(name) for name, expr in node_aggs.items()])
        .filter("texts > 1")
        .groupBy(*node_aggs)
        .agg(F.min("tree").alias("tree"), F.min_by("node", "tree").alias("node"))
        .select("tree", "node", _block_count(F.col("load")).alias("blocks"))
    )
    return lookup(memberships, distinct_nodes, ["tree", "node"]).withColumn(
        "block", F.pmod(key_hash, F.col("blocks"))
    )


def _build_tiles(memberships: DataFrame, leading_blocks: Column) -> DataFrame:
    """Return one row per text and tile, pairing each of a node's leading blocks with all of its blocks."""
    n_paired_blocks = F.when(
        F.col("block") < leading_blocks, F.col("blocks")
    ).otherwise(leading_blocks)
    return (
        memberships.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
        )
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .select(*_TILE, "block", "key", "copies", "nodes")
    )


def _build_unmatched_tiles(memberships: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that compare the texts outside a node's largest known class with all of the node's texts."""
    memberships = memberships.join(roots, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
    n_unmatched_blocks = _block_count(F.sum("load") - F.max("load"))
    multi_class_nodes = (
        memberships.groupBy("tree", "node", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("tree", "node")
        .agg(
            F.max(F.struct("load", "root"))["root"].alias("largest"),
            n_unmatched_blocks.alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    leading_blocks = F.col("stray_blocks")
    block = F.when(F.col("root") == F.col("largest"), F.col("block") + leading_blocks)
    block_cols = {
        "block": block.otherwise(F.pmod(F.xxhash64("key"), leading_blocks)),
        "blocks": F.col("blocks") + leading_blocks,
    }
    return _build_tiles(
        lookup(memberships, multi_class_nodes, ["tree", "node"]).withColumns(
            block_cols
        ),
        leading_blocks,
    )


def _count_links(
    docs: DataFrame, memberships: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Count every link once, either in a clique or in a tile. The output schema matches ``_verified_links``."""
    is_oversized = F.col("blocks") > 1
    if memberships.filter(is_oversized).isEmpty():
        return _verified_links(docs, _build_tiles(memberships, F.lit(1)), forest)
    cliques = pin(
        clique_links(
            docs,
            memberships.filter(is_oversized),
            forest.shingle_words,
            forest.threshold,
            _BLOCK_SHINGLES,
        )
    )
    roots = cliques.drop("partners")
    # Prepend an extra tree whose nodes are the cliques, so that tiles do not double-count their pairs.
    clique_node = F.when(F.col("root").isNotNull(), F.xxhash64("root")).otherwise(0)
    shifted_cols = {
        "nodes": F.array_prepend("nodes", clique_node),
        "tree": F.col("tree") + 1,
    }
    memberships = (
        lookup(memberships, roots, ["key"], "left")
        .withColumns(shifted_cols)
        .drop("root")
    )
    tiles = _build_tiles(memberships.filter(~is_oversized), F.lit(1)).unionByName(
        _build_unmatched_tiles(memberships.filter(is_oversized), roots)
    )
    return _verified_links(docs, tiles, forest).unionByName(cliques)


def _verified_links(
    docs: DataFrame, tiles: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Verify candidate pairs and return one row per linked text in each tile.

    ``root`` is the smallest key reachable within the tile, and ``partners`` is the number of rows linked to the text.
    """
    candidates = pin(
        tiles.groupBy(*_TILE).applyInArrow(_filter_candidate_texts, tiles.schema)
    )
    grouped_tiles = with_texts(candidates, docs).groupBy(*_TILE)
    return grouped_tiles.applyInArrow(
        lambda tile: _verify_tile(tile, forest),
        "key binary, root binary, partners long",
    )


def _compute_signatures(forest: LshForestConfig, texts: pa.Array) -> pa.Array:
    hashes, counts = hash_shingles(texts, forest.shingle_words)
    odd_hashes = hashes.astype(np.uint32) | np.uint32(1)
    offsets = sizes_to_offsets(counts)[:-1]
    multipliers = mix64(np.arange(1, forest.trees * forest.depth + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    minhashes = np.stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    labels = [row.tobytes() for row in mix64(minhashes).astype(np.uint16)]
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.array(labels)], fields=list(_SIGNATURE)
    )


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks and a mask of the pairs to count in this tile.

    A pair is counted only in the first tree where it collides.
    """
    block_ids = tile["block"].to_numpy()
    tree, low_block, high_block = (
        tile[name][0].as_py() for name in ("tree", "low_block", "high_block")
    )
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    is_new = (left[:, None] < right) | (low_block != high_block)
    for nodes in (
        pc.list_flatten(tile["nodes"]).to_numpy().reshape(len(block_ids), -1).T[:tree]
    ):
        is_new &= (nodes[left, None] != nodes[right]) | (nodes[right] == 0)
    return left, right, is_new


def _filter_candidate_texts(tile: pa.Table) -> pa.Table:
    """Drop rows with no new candidate pairs, to avoid fetching their text."""
    left, right, is_new = _candidate_pairs(tile)
    return tile.take(np.union1d(left[is_new.any(axis=1)], right[is_new.any(axis=0)]))


def _count_shingle_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count of each text and the intersection size of each left-right pair."""
    hashes, counts = hash_shingles(texts, size)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = sizes_to_segment_ids(counts)[order]
    is_new_shingle = np.diff(hashes, prepend=hashes[:1] + GOLDEN_GAMMA) != 0
    is_new_entry = is_new_shingle | (np.diff(text_ids, prepend=-1) != 0)
    is_new_shingle = is_new_shingle[is_new_entry]
    text_ids = text_ids[is_new_entry]
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = ~(is_new_shingle & np.roll(is_new_shingle, -1))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_new_shingle[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(_MATRIX_CELLS // len(texts), 1)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(texts), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[text_ids[entries], columns[entries] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return set_sizes, overlaps


def _verify_tile(tile: pa.Table, forest: LshForestConfig) -> pa.Table:
    tile = tile.sort_by("key")
    left, right, is_new = _candidate_pairs(tile)
    set_sizes, overlaps = _count_shingle_overlaps(
        tile["text"].combine_chunks(), left, right, forest.shingle_words
    )
    pairs = np.nonzero(
        is_new
        & (
            overlaps / (set_sizes[left, None] + set_sizes[right] - overlaps)
            >= forest.threshold
        )
    )
    src = np.concatenate([left[pairs[0]], right[pairs[1]]])
    dst = np.roll(src, len(src) // 2)
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )

    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table(
        {"key": tile["key"], "root": tile["key"].take(roots), "partners": link_counts}
    ).filter(link_counts > 0)
