"""Parquet tables partitioned by day or bucket, so the cost of a write is limited to the affected partitions."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators.lookup import lookup
from doorward.schemas import Schema, to_ddl
from doorward.session import default_settings, pin
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.files import Folder, CommitMarkers

# Partition values, in partition column order.
PartitionKey = tuple[int, ...]

_FIRST_GENERATION = "generation=1"
_ADDED_PREFIX = "added-"
_SMALL_FILE_BYTES = 2**20

# File creation dominates the cost of writing small files, so parallelize even small writes.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# List up to a year of daily partitions on the driver, which is faster than launching a listing job.
_READ_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "366"}


class PartitionedTable:
    """A versioned Parquet table laid out as ``edition=<n>/<name>/<column>=<value>/generation=<n>/``.

    Editions version the table and generations version a partition; the highest of each is current.
    ``partition_exprs`` maps each partition column to a non-null integer expression. An append adds files to the
    affected partitions, an overwrite creates new generations of selected partitions, and a replace creates a
    new edition. Files are never deleted, so concurrent readers are safe.

    Writes are staged, committed with an atomic rename, and then moved into place. If the process crashes after
    the commit, the next write completes the moves. All writers of a table must share one instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_exprs: Mapping[str, Column],
        name: str = "rows",
        sort_by: Sequence[str] = (),
        max_added_files: int = 256,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.parts = {
            column: expr.cast("bigint") for column, expr in partition_exprs.items()
        }
        self.name = name
        self.sort_by = sort_by
        self.max_added_files = max_added_files
        self._done = CommitMarkers(self._log("done"))
        self._writing = threading.RLock()

    def is_new(self) -> bool:
        return not self.root.count(f"edition=*/{self.name}")

    def has_write(self, write_id: str) -> bool:
        """Return whether a write with this id was committed. The id may end in a ``*`` wildcard."""
        return self._log("appending").count(write_id) > 0 or write_id in self._done

    def folders(self, edition: int | None = None) -> dict[PartitionKey, str]:
        """Map each partition to its latest generation's directory, which any Parquet reader can open."""
        location = self._location(edition)
        generations = sorted(
            (_parse_partition_values(path), path)
            for path in location.names(f"{self._any_part}/generation=*")
        )
        return {values[:-1]: f"{location.path}/{path}" for values, path in generations}

    def parts_of(self, rows: DataFrame) -> set[PartitionKey]:
        """Collect the rows' partition keys. The result is bounded by the day or bucket count, not data volume."""
        return set(map(tuple, rows.select(*self.parts.values()).distinct().collect()))

    def read(
        self,
        partition_filter: Callable[[PartitionKey], bool] = lambda partition: True,
        edition: int | None = None,
    ) -> DataFrame:
        """Read the partitions matching ``partition_filter``. Files in pruned partitions are not listed or opened."""
        return self._scan(
            [
                path
                for partition, path in self.folders(edition).items()
                if partition_filter(partition)
            ]
        )

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append rows. Repeating a ``write_id`` is a no-op."""
        write_id = write_id or uuid.uuid4().hex
        if not self.is_done(write_id):
            self.append_staged(self.stage(rows), write_id)

    def overwrite(
        self,
        partitions: Collection[PartitionKey],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite partitions by applying ``transform`` to their rows. The output must stay in those partitions."""
        with self._writing:
            self.finish_writes()
            if partitions:
                staging_dir = self.stage(transform(self.read(partitions.__contains__)))
                for partition, path in self.folders().items():
                    # A partition whose rows are all deleted gets an empty generation.
                    if partition in partitions and Folder(self.spark, path).count(
                        "*.parquet"
                    ):
                        (
                            staging_dir / self._folder_of(partition) / _FIRST_GENERATION
                        ).make()
                staging_dir.move_to(self._log("overwriting") / uuid.uuid4().hex)
                self.finish_writes()

    def replace(self, rows: DataFrame) -> None:
        """Replace all data with ``rows``, which may be derived from this table. On failure, the old data is kept."""
        self.replace_together({self: self.stage(rows)})

    def is_done(self, write_id: str) -> bool:
        """Like ``has_write``, but for writers: completes pending writes first so all committed rows are readable."""
        self.finish_writes()
        return write_id in self._done

    def stage(self, rows: DataFrame) -> Folder:
        typed_df = rows.select(
            *[F.col(name).cast(data_type) for name, data_type in self.schema.items()]
        )
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        rebalanced_df = typed_df.withColumns(
            {**self.parts, "generation": F.lit(1)}
        ).hint("rebalance", *self.parts)
        partition_cols = [*self.parts, "generation"]
        with default_settings(rows.sparkSession, _WRITE_SETTINGS):
            return self.root.stage(
                rebalanced_df.sortWithinPartitions(*partition_cols, *self.sort_by),
                partition_cols,
            )

    def append_staged(self, staging_dir: Folder, write_id: str) -> None:
        with self._writing:
            self.finish_writes()
            existing_dirs = self.folders()
            appended_partitions = existing_dirs.keys() & map(
                _parse_partition_values, staging_dir.names(self._any_part)
            )
            staging_dir.move_to(self._log("appending") / write_id)
            self.finish_writes()
            to_compact = {
                partition
                for partition in appended_partitions
                if self._is_overdue(Folder(self.spark, existing_dirs[partition]))
            }
            self.overwrite(to_compact, lambda rows: rows)

    def finish_writes(self) -> None:
        """Move committed files into place, including any left by an interrupted writer."""
        with self._writing:
            for state in ("appending", "overwriting"):
                for write_id in self._log(state).names("*"):
                    self._move_in(
                        self._log(state) / write_id, keeps_old_rows=state == "appending"
                    )
                    (self._log(state) / write_id).move_to(self._done.of(write_id))

    @staticmethod
    def replace_together(staging_dirs: Mapping[PartitionedTable, Folder]) -> None:
        """Atomically replace tables that share a root directory by publishing a new edition in one rename."""
        if len({table.root.path for table in staging_dirs}) != 1:
            raise ValueError("Only tables in one location can be replaced together.")
        root = next(iter(staging_dirs)).root
        edition_dir = root.scratch()
        for table, staging_dir in staging_dirs.items():
            table.finish_writes()
            staging_dir.move_to(edition_dir / table.name)
        edition_dir.move_to(root.next("edition"))

    def _scan(self, paths: Collection[str], files: str = "*") -> DataFrame:
        if not paths:
            return create_literal_dataframe(self.spark, [], self.schema)
        with default_settings(self.spark, _READ_SETTINGS):
            return (
                self.spark.read.schema(to_ddl(self.schema))
                .parquet(*paths, pathGlobFilter=files)
                .select(*self.schema)
            )

    @property
    def _any_part(self) -> str:
        return "/".join(f"{column}=*" for column in self.parts)

    def _folder_of(self, partition: PartitionKey) -> str:
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.parts, partition, strict=True)
        )

    def _location(self, edition: int | None = None) -> Folder:
        table_editions = [
            _parse_partition_values(path.removesuffix(f"/{self.name}"))[0]
            for path in self.root.names(f"edition=*/{self.name}")
        ]
        latest_edition = max(
            (
                number
                for number in table_editions
                if edition is None or number <= edition
            ),
            default=0,
        )
        return self.root / f"edition={latest_edition}/{self.name}"

    def _log(self, state: str) -> Folder:
        return self.root / f"_writes/{self.name}/{state}"

    def _move_in(self, commit_dir: Folder, keeps_old_rows: bool) -> None:
        location = self._location()
        for path in commit_dir.names(f"{self._any_part}/{_FIRST_GENERATION}"):
            source_dir = commit_dir / path
            partition_dir = location / path.removesuffix(_FIRST_GENERATION)
            generation = partition_dir.last("generation")
            if keeps_old_rows and generation:
                for name in source_dir.names("*.parquet"):
                    (source_dir / name).move_to(
                        partition_dir / f"generation={generation}/{_ADDED_PREFIX}{name}"
                    )
            else:
                source_dir.move_to(partition_dir / f"generation={generation + 1}")

    def _is_overdue(self, partition_dir: Folder) -> bool:
        """Return whether small files need compaction, keeping the amortized rewrite cost under 1 MiB per append."""
        added_file_count = partition_dir.count(f"{_ADDED_PREFIX}*")
        return (
            added_file_count >= self.max_added_files
            and partition_dir.size() < added_file_count * _SMALL_FILE_BYTES
        )


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one row per key, updated by upserts.

    ``merge`` reduces rows with the table's schema to one per key and must give the same result however the
    input is batched. Rows it combines must be in the same partition. An upsert writes only the changed keys as
    delta files, which are merged on read. A partition is compacted once its deltas exceed ``max_added_share``
    of its size, so the cost of an upsert scales with the size of the change rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame],
        partition_exprs: Mapping[str, Column] | None = None,
        max_added_files: int = 256,
        max_added_share: float = 0.25,
    ):
        super().__init__(
            spark,
            path,
            schema,
            partition_exprs or {"bucket": F.lit(0)},
            max_added_files=max_added_files,
        )
        self.merge = merge
        self.max_added_share = max_added_share

    def initialize(self, rows: DataFrame) -> None:
        """Load the initial rows unless the table is already initialized."""
        if self.is_new():
            self.replace(self.merge(rows))

    def upsert(self, changes_df: DataFrame, write_id: str | None = None) -> None:
        """Upsert the changes exactly once per ``write_id``."""
        self.append(self.merge(changes_df), write_id)

    def read(
        self,
        partition_filter: Callable[[PartitionKey], bool] = lambda partition: True,
        edition: int | None = None,
    ) -> DataFrame:
        """Return one row per key, merging only the partitions that have uncompacted delta files."""
        paths = {
            path
            for partition, path in self.folders(edition).items()
            if partition_filter(partition)
        }
        uncompacted_paths = {
            path
            for path in paths
            if Folder(self.spark, path).count(f"{_ADDED_PREFIX}*")
        }
        # Read only base files so that a concurrently written delta is not treated as compacted data.
        compacted_df = self._scan(paths - uncompacted_paths, files="part-*")
        return (
            compacted_df.unionByName(self.merge(self._scan(uncompacted_paths)))
            if uncompacted_paths
            else compacted_df
        )

    def read_keys(
        self,
        keys_df: DataFrame,
        partition_filter: Callable[[PartitionKey], bool] | None = None,
    ) -> DataFrame:
        """Look up rows by the given key columns, by default in the keys' partitions. Only matches are shuffled."""
        keys_df = pin(keys_df.distinct())
        stored_df = super().read(
            partition_filter or self.parts_of(keys_df).__contains__
        )
        return self.merge(
            lookup(stored_df, keys_df, keys_df.columns, "left_semi").select(
                *self.schema
            )
        )

    def _is_overdue(self, partition_dir: Folder) -> bool:
        return super()._is_overdue(partition_dir) or partition_dir.size(
            f"{_ADDED_PREFIX}*"
        ) > self.max_added_share * partition_dir.size("*.parquet")


def _parse_partition_values(path: str) -> tuple[int, ...]:
    return tuple(int(segment.partition("=")[2]) for segment in path.split("/"))
