import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from doorward.llm import queries
from doorward.llm.sharding import assign_shards, jump_hash, rows_to_move
from doorward.session import default_settings
from tests.compare import get_query_plan, records, rows
from tests.llm.corpora import (
    preserves_clashing_columns,
    edge_case_rows,
    recorded,
    table,
    with_clashing_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_arbitrary_precision_reference(spark, shards):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(n).getrandbits(64) - 2**63 for n in range(500)),
    ]
    hashed_df = table(spark, [(key, None) for key in keys]).select(
        "doc_id", jump_hash(F.col("doc_id"), shards)
    )
    assert dict(rows(hashed_df)) == {
        key: reference_jump_hash(key % 2**64, shards) for key in keys
    }


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = rows(rows_to_move(spark.range(20_000), 8, 10, key="id"), "grown_shard")
    assert set(moved_rows) == {(8,), (9,)}
    assert len(moved_rows) == pytest.approx(4000, rel=0.05)


def test_manifest_describes_every_document(spark, recorded_dir):
    manifest = queries.jump_shards(spark, recorded_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in recorded(recorded_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert rows(manifest, "doc_id", "size", "text_crc32", "law") == expected
    assert all(row["grown_shard"] in (row["shard"], 8) for row in records(manifest))
    assert_contiguous_slots(manifest)
    assert "Python" not in get_query_plan(manifest)


def test_slots_are_ordered_by_key_regardless_of_partitioning(spark):
    sharded_dfs = [
        assign_shards(table(spark, [(n, "") for n in range(300)], num_partitions), 3)
        for num_partitions in (1, 7)
    ]
    assert rows(sharded_dfs[0]) == rows(sharded_dfs[1])
    shard_counts = Counter()
    for _, shard, slot in rows(sharded_dfs[0], "doc_id", "shard", "slot"):
        assert slot == shard_counts[shard]
        shard_counts[shard] += 1


def test_slot_assignment_is_parallel_for_single_shard_and_key(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(
            spark.range(0, 4000, numPartitions=8).withColumn("doc_id", F.lit(7)), 1
        )
    assert_contiguous_slots(sharded_df)
    assert max(rows(sharded_df.groupBy(F.spark_partition_id()).count(), "count")) <= (
        1500,
    )


def test_assigns_slots_to_edge_case_and_hot_key_rows(spark, without_broadcasts):
    input_rows = [*edge_case_rows(), *[(5, "hot")] * 200]
    sharded_df = assign_shards(with_clashing_columns(table(spark, input_rows)), 4)
    assert Counter(rows(sharded_df, "doc_id", "text")) == Counter(input_rows)
    assert len(set(rows(sharded_df, "doc_id", "shard"))) == len(dict(input_rows))
    assert_contiguous_slots(sharded_df)
    assert preserves_clashing_columns(sharded_df, "shard", "slot")
    assert assign_shards(table(spark, []), 4).isEmpty()
