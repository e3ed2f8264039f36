"""Tests for tables partitioned by day or bucket: partition isolation and recovery from interrupted writes."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from doorward.sources.files import Folder
from doorward.sources.partitioned import KeyedTable, PartitionedTable
from tests.compare import get_query_plan, rows

TOTAL_SCHEMA = {"id": "bigint", "total": "bigint"}


def add_up(changes):
    return changes.groupBy("id").agg(F.sum("total").alias("total"))


def make_unit_totals_df(spark, num_keys: int):
    return spark.range(num_keys).withColumn("total", F.lit(1))


def parity_partitioning():
    return {"parity": F.col("id") % 2}


def read_partition_files(table):
    return table.spark.read.parquet(*table.folders().values())


def fail_at_move(monkeypatch, call_number: int) -> None:
    original_move = Folder.move_to
    call_counter = count(1)

    def flaky_move(source, target):
        if next(call_counter) == call_number:
            raise OSError("the plug was pulled")
        original_move(source, target)

    monkeypatch.setattr(Folder, "move_to", flaky_move)


def test_overwrite_can_empty_partition_without_affecting_other_partitions_or_open_readers(
    spark, folder
):
    table = PartitionedTable(spark, folder, TOTAL_SCHEMA, parity_partitioning())
    assert table.is_new() and rows(table.read()) == []
    table.replace(make_unit_totals_df(spark, 4))
    snapshot_df = table.read()
    even_files = table.read(lambda partition: partition == (0,)).inputFiles()
    table.overwrite({(1,)}, lambda odd_df: odd_df.limit(0))
    assert table.read().inputFiles() == even_files
    assert (snapshot_df.count(), rows(table.read(), "id")) == (4, [(0,), (2,)])


@pytest.mark.parametrize("move", range(1, 9))
def test_upsert_retry_is_idempotent_after_failure_at_any_rename(
    spark, folder, monkeypatch, move
):
    def open_table():
        return KeyedTable(spark, folder, TOTAL_SCHEMA, add_up, parity_partitioning())

    open_table().initialize(make_unit_totals_df(spark, 2))
    fail_at_move(monkeypatch, move)
    with pytest.raises(OSError, match="the plug was pulled"):
        open_table().upsert(make_unit_totals_df(spark, 3), "delivery")
    open_table().upsert(make_unit_totals_df(spark, 3), "delivery")
    assert rows(open_table().read()) == [(0, 2), (1, 2), (2, 1)]


def test_small_upserts_defer_compaction_and_never_rewrite_other_partitions(
    spark, folder
):
    table = KeyedTable(
        spark, folder, TOTAL_SCHEMA, add_up, parity_partitioning(), max_added_files=3
    )
    table.initialize(make_unit_totals_df(spark, 20_000))
    odd_files = table.read(lambda partition: partition == (1,)).inputFiles()
    stored_row_counts = []
    for batch_id in (1, 1, 2, 3):
        table.upsert(make_unit_totals_df(spark, 1), f"delivery-{batch_id}")
        stored_row_counts.append(read_partition_files(table).count())
        assert rows(table.read().filter("id < 2")) == [(0, 1 + batch_id), (1, 1)]
        odd_df = table.read(lambda partition: partition == (1,))
        assert odd_df.inputFiles() == odd_files and "Exchange" not in get_query_plan(
            odd_df
        )
    assert stored_row_counts == [20_001, 20_001, 20_002, 20_000]


def test_large_upsert_compacts_immediately_and_survives_reinitialization(spark, folder):
    table = KeyedTable(spark, folder, TOTAL_SCHEMA, add_up)
    table.initialize(make_unit_totals_df(spark, 2))
    table.upsert(make_unit_totals_df(spark, 3))
    table.initialize(make_unit_totals_df(spark, 2))
    assert rows(read_partition_files(table)) == [(0, 2), (1, 2), (2, 1)]
