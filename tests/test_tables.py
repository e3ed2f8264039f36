from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from doorward.sources.tables import ParquetTable
from tests.compare import rows

TOTAL_SCHEMA = {"id": "bigint", "total": "bigint"}


def make_failing_df(spark):
    fail_on_last_row = F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error("boom")
    )
    return spark.range(0, 9, 1, 3).withColumn("id", fail_on_last_row)


def test_new_table_reads_as_empty(spark, folder):
    table = ParquetTable(spark, folder, TOTAL_SCHEMA)
    assert table.is_new()
    assert (table.read().dtypes, table.read().count()) == (
        list(TOTAL_SCHEMA.items()),
        0,
    )


def test_append_is_idempotent_per_write_id_even_after_replace(spark, folder):
    table = ParquetTable(spark, folder, {"id": "bigint"})
    for write_id in ("first", "second", "first"):
        table.append(spark.range(1), write_id)
    table.replace(table.read().withColumn("id", F.col("id") + 5))
    table.append(spark.range(1), "second")
    assert rows(table.read()) == [(5,), (5,)]


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.replace])
def test_partially_failed_write_leaves_table_unchanged(spark, folder, write):
    table = ParquetTable(spark, folder, {"id": "bigint"})
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="boom"):
        write(table, make_failing_df(spark))
    assert rows(table.read()) == [(0,), (1,)]


def test_reader_keeps_its_snapshot_after_replace(spark, folder):
    table = ParquetTable(spark, folder, {"id": "bigint"})
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert (rows(snapshot_df), rows(table.read())) == ([(0,)], [(7,)])


def test_concurrent_small_writes_are_compacted_and_remain_idempotent(spark, folder):
    table = ParquetTable(spark, folder, {"id": "bigint"}, max_small_writes=3)
    for _ in range(2):
        with ThreadPoolExecutor(2) as pool:
            list(
                pool.map(
                    lambda n: table.append(
                        spark.newSession().range(n, n + 1), f"batch-{n}"
                    ),
                    range(8),
                )
            )
    assert table.write_count() <= 3
    assert rows(table.read()) == [(number,) for number in range(8)]
