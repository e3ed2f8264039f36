"""The dashboard's alerts and event_counts serving tables, stored in Parquet or a database."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.functions.times import NULL_DAY, datetime_to_epoch_day, epoch_day
from doorward.operators.changelog import deduplicate_by_max_count, latest_per_window
from doorward.operators.constraints import StampedRows, stamp_rows
from doorward.operators.events import is_in_range
from doorward.schemas import (
    ACTION_COUNT,
    ALERTS,
    EVENT_COUNTS,
    WINDOW_SCHEMA,
    TableSpec,
)
from doorward.session import pin, run_concurrently
from doorward.sources.database import Database, DatabaseTable
from doorward.sources.files import Folder
from doorward.sources.partitioned import PartitionedTable
from doorward.sources.tables import repartition_for_write

TABLE_NAMES = ALERTS.name, EVENT_COUNTS.name


@dataclass(frozen=True)
class LoadReport:
    written: int
    rejected: int = 0


class ServingTable:
    """A table that accepts valid rows and quarantines invalid ones instead of failing.

    Rows are stored in ``database`` if given, with an index on each time column in ``spec.clocks``. Otherwise
    they are stored as Parquet in ``folder``, partitioned by the day of each time column. Rejected rows go to the
    Parquet table ``<name>_quarantine`` with their constraint violations. For Parquet tables, this object
    allocates the row ids, so all writers of a table must share one instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        database: Database | None = None,
        name: str | None = None,
    ):
        name = name or spec.name
        # PostgreSQL rejects U+0000 in text, so a single message containing it would fail the job on every retry.
        self.spec = (
            replace(spec, takes_zero_characters=False)
            if database and database.is_postgresql
            else spec
        )
        partition_exprs = {
            f"{time_col}_day": epoch_day(time_col) for time_col in spec.clocks
        }
        self.stored = (
            DatabaseTable(spark, database, spec, name)
            if database
            else PartitionedTable(
                spark,
                folder,
                spec.stored,
                partition_exprs,
                name,
                sort_by=[spec.ranged_on],
            )
        )
        quarantine_schema = {
            **spec.columns,
            "created_at": "timestamp",
            "violations": "string",
        }
        self.quarantine = PartitionedTable(
            spark, folder, quarantine_schema, {"bucket": F.lit(0)}, f"{name}_quarantine"
        )
        self._id_lock = threading.Lock()
        self._last_id: int | None = None

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        edition: int | None = None,
    ) -> DataFrame:
        """Read rows, including superseded running totals, optionally only those with any time column in range."""
        days = _get_day_range(start, end)
        if isinstance(self.stored, DatabaseTable):
            df = self.stored.read()
        else:
            df = self.stored.read(
                lambda partition: any(day in days for day in partition), edition
            )
        return df.filter(
            reduce(
                or_,
                (is_in_range(time_col, start, end) for time_col in self.spec.clocks),
            )
        )

    def totals(self) -> DataFrame:
        """Return the current total for each alert or counter."""
        return deduplicate_by_max_count(
            self.read().select(*self.spec.columns), self.spec.key
        )

    def has_write(self, write_id: str) -> bool:
        return self.stored.has_write(write_id) or self.quarantine.has_write(write_id)

    def initialize(self, seed_df: DataFrame) -> None:
        """Seed the table with existing rows, preserving their ids, unless it is already initialized."""
        if self.stored.is_new():
            _publish({self: self.stored.stage(seed_df)})

    def append(
        self,
        df: DataFrame,
        write_id: str | None = None,
        loaded_at: datetime | None = None,
    ) -> LoadReport:
        """Append rows with new ids. Nothing is written for a repeated ``write_id`` or empty input."""
        write_id = write_id or uuid.uuid4().hex
        stamped = self.stamp(df, loaded_at)
        if stamped.rejected_count:
            self.quarantine.append(
                repartition_for_write(stamped.rejected, stamped.rejected_count),
                write_id,
            )
        if stamped.accepted_count and not self.stored.is_done(write_id):
            accepted_df = repartition_for_write(
                self._under_new_ids(stamped), stamped.accepted_count
            )
            self.stored.append_staged(self.stored.stage(accepted_df), write_id)
        return LoadReport(stamped.accepted_count, stamped.rejected_count)

    def replace(self, df: DataFrame, loaded_at: datetime | None = None) -> LoadReport:
        return reload_tables({self: df}, loaded_at)[self]

    def replace_windows(
        self, df: DataFrame, start: datetime | None, end: datetime | None
    ) -> LoadReport:
        """Replace rows whose ``window_start`` is in ``[start, end]`` with ``df``, which must be within that range.

        Other rows keep their id and created_at. For Parquet tables, partitions for other days are not rewritten.
        """
        stamped = self.stamp(df, None)
        accepted_df = self._under_new_ids(stamped)
        is_outside_range = ~is_in_range("window_start", start, end).eqNullSafe(True)
        if isinstance(self.stored, DatabaseTable):
            self.stored.replace_windows(self.stored.stage(accepted_df), start, end)
        else:
            existing_partitions = {
                partition
                for partition in self.stored.folders()
                if partition[0] in _get_day_range(start, end)
            }
            partitions = existing_partitions | self.stored.parts_of(accepted_df)
            self.stored.overwrite(
                partitions,
                lambda old_df: old_df.filter(is_outside_range).unionByName(accepted_df),
            )
        self.quarantine.overwrite(
            {(0,)},
            lambda old_df: old_df.filter(is_outside_range).unionByName(
                stamped.rejected
            ),
        )
        return LoadReport(stamped.accepted_count, stamped.rejected_count)

    def compact(self) -> None:
        """Keep only the latest row per alert or counter, compacting the data into a few files sorted by time.

        Stop the streaming job first. If a concurrent write is detected, compaction aborts without changing the table.
        """
        stored_df = self.read()
        row_count = stored_df.count()
        staged = self.stored.stage(latest_per_window(stored_df, self.spec))
        if self.read().count() != row_count:
            raise RuntimeError(
                f"{self.spec.name} is being written to. Stop the live job before compacting."
            )
        _publish({self: staged})

    def stamp(self, df: DataFrame, loaded_at: datetime | None) -> StampedRows:
        persisted_df = df if df.is_cached else pin(df)
        return stamp_rows(persisted_df, self.spec, loaded_at or datetime.now(UTC))

    def _under_new_ids(self, stamped: StampedRows) -> DataFrame:
        if isinstance(self.stored, DatabaseTable):
            return stamped.accepted
        with self._id_lock:
            if self._last_id is None:
                self.stored.finish_writes()
                has_rows = not self.stored.is_new()
                self._last_id = (
                    has_rows and self.read().agg(F.max("id")).first()[0]
                ) or 0
            id_offset = self._last_id
            self._last_id += stamped.accepted_count
        return stamped.accepted.withColumn("id", F.col("id") + id_offset)


class ServingStore:
    """The dashboard's alerts and event counts tables. ``names`` overrides the default table names."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database | None = None,
        names: tuple[str, str] = TABLE_NAMES,
    ):
        self.folder = Folder(spark, folder)
        self.alerts = ServingTable(spark, folder, ALERTS, database, names[0])
        self.event_counts = ServingTable(
            spark, folder, EVENT_COUNTS, database, names[1]
        )

    def initialize(self, alerts_df: DataFrame, counts_df: DataFrame) -> None:
        """Atomically seed any uninitialized tables with existing rows, preserving their ids."""
        seed_dfs = {self.alerts: alerts_df, self.event_counts: counts_df}
        if new_tables := [table for table in seed_dfs if table.stored.is_new()]:
            staged = run_concurrently(
                self.folder.spark,
                [partial(table.stored.stage, seed_dfs[table]) for table in new_tables],
            )
            _publish(dict(zip(new_tables, staged)))

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read both tables with ``ServingTable.read``. Parquet reads use one edition for consistency during reloads."""
        edition = self.folder.last("edition")
        return self.alerts.read(start, end, edition), self.event_counts.read(
            start, end, edition
        )

    def totals(self) -> DataFrame:
        """Return the current total for every alert and counter, with its ``kind`` and ``subject``."""
        tables = zip(self.read(), (ALERTS, EVENT_COUNTS))
        return union_by_kind(
            *(
                deduplicate_by_max_count(df.select(*spec.columns), spec.key)
                for df, spec in tables
            )
        )

    def register_views(self) -> None:
        """Register temp views for each table: ``<name>`` for all rows and ``current_<name>`` for the latest rows."""
        for df, spec in zip(self.read(), (ALERTS, EVENT_COUNTS)):
            df.createOrReplaceTempView(spec.name)
            latest_per_window(df, spec).createOrReplaceTempView(f"current_{spec.name}")


def union_by_kind(alerts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Union alerts and counts, with the rule or ``ACTION_COUNT`` as ``kind`` and the IP or action as ``subject``."""
    alerts_df = alerts_df.withColumnsRenamed({"rule": "kind", "ip": "subject"})
    counts_df = counts_df.withColumnRenamed("action", "subject").withColumn(
        "kind", F.lit(ACTION_COUNT)
    )
    combined_df = alerts_df.unionByName(counts_df, allowMissingColumns=True)
    column_order = [
        "id",
        "kind",
        *WINDOW_SCHEMA,
        "subject",
        "count",
        "severity",
        "created_at",
    ]
    return combined_df.select(
        *[name for name in column_order if name in combined_df.columns]
    )


def reload_tables(
    dfs_by_table: Mapping[ServingTable, DataFrame], loaded_at: datetime | None = None
) -> dict[ServingTable, LoadReport]:
    """Fully reload tables in one store with the valid rows of each DataFrame, assigning ids from 1.

    All data is validated and staged first, then published in a single rename or transaction, so a failure
    at any point leaves the existing rows of every serving table intact.
    """
    spark = next(iter(dfs_by_table.values())).sparkSession

    def validate_and_stage(
        table: ServingTable,
    ) -> tuple[Folder | str, Folder, LoadReport]:
        stamped = table.stamp(dfs_by_table[table], loaded_at)
        writes = partial(table.stored.stage, stamped.accepted), partial(
            table.quarantine.stage, stamped.rejected
        )
        return *run_concurrently(spark, writes), LoadReport(
            stamped.accepted_count, stamped.rejected_count
        )

    staged_accepted, staged_rejected, reports = zip(
        *run_concurrently(
            spark, [partial(validate_and_stage, table) for table in dfs_by_table]
        )
    )
    _publish(
        dict(zip(dfs_by_table, staged_accepted)),
        {
            table.quarantine: staging_dir
            for table, staging_dir in zip(dfs_by_table, staged_rejected)
        },
    )
    return dict(zip(dfs_by_table, reports))


def _publish(
    staged: Mapping[ServingTable, Folder | str],
    staged_rejected: Mapping[PartitionedTable, Folder] | None = None,
) -> None:
    replacements = {table.stored: location for table, location in staged.items()}
    staged_rejected = staged_rejected or {}
    if all(isinstance(target, DatabaseTable) for target in replacements):
        if staged_rejected:
            PartitionedTable.replace_together(staged_rejected)
        DatabaseTable.replace_together(replacements)
    else:
        PartitionedTable.replace_together({**replacements, **staged_rejected})
    for table in staged:
        table._last_id = None


def _get_day_range(start: datetime | None, end: datetime | None) -> range:
    return range(
        datetime_to_epoch_day(start) if start else NULL_DAY + 1,
        datetime_to_epoch_day(end) + 1 if end else -NULL_DAY,
    )
