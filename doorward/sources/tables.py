"""Parquet tables with atomic writes that are safe to retry."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.schemas import Schema, to_ddl
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.files import Folder, CommitMarkers

ROWS_PER_FILE = 250_000

_BASE_WRITE_ID = "base"
_SMALL_WRITE_BYTES = 2**20


def repartition_for_write(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition to a target of ``ROWS_PER_FILE`` rows per output file.

    A micro-batch has as many partitions as the stream's state, regardless of its size. The shuffle
    is intentional: with ``coalesce``, the few write tasks would also validate, sort and number the
    rows of every upstream partition, allocating a sort buffer for each.
    """
    return rows.repartition(math.ceil(row_count / ROWS_PER_FILE))


class ParquetTable:
    """A table laid out as ``generation=<n>/write=<id>/``, where the latest generation is current.

    Rows are staged and then committed with a single rename. An append adds a write to the current
    generation and an overwrite starts a new one. Nothing is ever deleted, so concurrent readers are
    safe; superseded generations are left to the storage's retention policy. All writers of a table
    must share one instance.

    A streaming job adds one write per batch. Writes are compacted once there are ``max_small_writes``
    and their average size is small, so the amortized cost is at most one megabyte copied per write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        max_small_writes: int = 512,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.max_small_writes = max_small_writes
        self._superseded = CommitMarkers(self.folder / "_writes")
        self._appending = threading.Lock()

    def is_new(self) -> bool:
        return not self.write_count()

    def has_write(self, write_id: str) -> bool:
        """Return whether a write with this ID was ever committed. The ID may end in a ``*`` wildcard."""
        return (
            self.generation().count(f"write={write_id}") > 0
            or write_id in self._superseded
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        source = self.generation()
        if not source.exists():
            return create_literal_dataframe(self.spark, [], self.schema)
        return self.scan(source).select(*self.schema)

    def scan(self, source: Folder) -> DataFrame:
        """Read a committed or staged directory with the table's schema."""
        return self.spark.read.schema(to_ddl(self.schema)).parquet(source.path)

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append rows. Repeating an append with the same ``write_id`` is a no-op."""
        write_id = write_id or uuid.uuid4().hex
        if not self.has_write(write_id):
            self.append_staged(self.stage(rows), write_id)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table. ``rows`` may be derived from its current contents."""
        self.replace_with_staged(self.stage(rows))

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``rows``, keeping all others."""
        self.replace(self.read().filter(~condition.eqNullSafe(True)).unionByName(rows))

    def stage(self, rows: DataFrame) -> Folder:
        typed_df = rows.select(
            *[F.col(name).cast(data_type) for name, data_type in self.schema.items()]
        )
        return self.folder.stage(typed_df, self.partition_by)

    def append_staged(self, staging_dir: Folder, write_id: str) -> None:
        with self._appending:
            if self._is_fragmented():
                self.replace(self.read())
            staging_dir.move_to(self.generation() / f"write={write_id}")

    def replace_with_staged(self, staging_dir: Folder) -> None:
        for dir_name in self.generation().names("write=*"):
            self._superseded.of(dir_name.removeprefix("write=")).make()
        generation_dir = self.folder.scratch()
        staging_dir.move_to(generation_dir / f"write={_BASE_WRITE_ID}")
        generation_dir.move_to(self.folder.next("generation"))

    def generation(self) -> Folder:
        """Return the current generation's directory, which any Parquet reader can open."""
        return self.folder / f"generation={self.folder.last('generation')}"

    def write_count(self) -> int:
        return self.generation().count("write=*")

    def _is_fragmented(self) -> bool:
        num_writes = self.write_count()
        return (
            num_writes >= self.max_small_writes
            and self.generation().size() < num_writes * _SMALL_WRITE_BYTES
        )
