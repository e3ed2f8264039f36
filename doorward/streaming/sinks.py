"""Streaming sinks that archive, append or upsert results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.plans.history.archive import with_archive_partition
from doorward.schemas import EVENT_SCHEMA, Schema, to_ddl
from doorward.sources.files import Folder
from doorward.sources.partitioned import KeyedTable
from doorward.sources.serving import LoadReport, ServingTable
from doorward.sources.tables import ParquetTable, repartition_for_write
from doorward.streaming.runtime import Launcher, cached, write_id

ARCHIVE = "archive"
ARCHIVED_EVENT_SCHEMA: Schema = {
    **EVENT_SCHEMA,
    "received_at": "timestamp",
    "event_date": "string",
}

WriteListener = Callable[[str, int, LoadReport], None]
Clock = Callable[[], datetime]

log = logging.getLogger(__name__)


def log_write(name: str, batch: int, report: LoadReport) -> None:
    if report.written or report.rejected:
        log.info(
            "%s, batch %d: wrote %d rows, set aside %d",
            name,
            batch,
            report.written,
            report.rejected,
        )


def wall_clock() -> datetime:
    return datetime.now(UTC)


def archive_has_rows(archive: Folder) -> bool:
    return archive.count("{event_date=*,*.parquet}") > 0


def archive_events(events: DataFrame, path: str, launcher: Launcher) -> StreamingQuery:
    """Append every event, including late or empty ones, exactly once to a date-partitioned Parquet archive."""
    launcher.require_state(ARCHIVE, archive_has_rows(Folder(launcher.spark, path)))
    archive_df = with_archive_partition(events).select(*ARCHIVED_EVENT_SCHEMA)
    return launcher.start(
        archive_df.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path),
        ARCHIVE,
    )


def read_archive_stream(archive: Folder) -> DataFrame:
    """Read the events committed by ``archive_events`` as a stream."""
    archive.make()
    return archive.spark.readStream.schema(to_ddl(ARCHIVED_EVENT_SCHEMA)).parquet(
        archive.path
    )


def append_running_totals(
    totals: DataFrame,
    table: ServingTable,
    launcher: Launcher,
    name: str,
    on_write: WriteListener = log_write,
    now: Clock = wall_clock,
) -> StreamingQuery:
    """Append each updated running total to a serving table without waiting for its window to close."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            on_write(
                name, batch_id, table.append(batch, write_id(name, batch_id), now())
            )

    return launcher.sink_batches(totals, name, write_batch, table)


def emit_changelog(
    changes: DataFrame,
    table: ParquetTable,
    launcher: Launcher,
    name: str,
    predicate: Column | None = None,
    on_write: WriteListener = log_write,
) -> StreamingQuery:
    """Append each new or updated row that matches ``predicate`` to a table without constraints.

    ``predicate`` is applied per micro-batch. If it were applied to the stream, Spark would push it
    down below the watermark operator, and filtered-out events would not advance the watermark.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.filter(F.lit(True) if predicate is None else predicate)
        ) as filtered_df:
            row_count = filtered_df.count()
            if row_count:
                table.append(
                    repartition_for_write(filtered_df, row_count),
                    write_id(name, batch_id),
                )
            on_write(name, batch_id, LoadReport(row_count))

    return launcher.sink_batches(changes, name, write_batch, table)


def append_batches(
    stream: DataFrame, table: ParquetTable, launcher: Launcher, name: str
) -> StreamingQuery:
    """Append each micro-batch of a stateless stream to a table exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, write_id(name, batch_id))

    return launcher.sink_batches(stream.select(*table.schema), name, write_batch, table)


def upsert_batches(
    changes: DataFrame, table: KeyedTable, launcher: Launcher, name: str
) -> StreamingQuery:
    """Upsert each micro-batch into a table exactly once. The table is the job's only state."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, write_id(name, batch_id))

    return launcher.sink_batches(changes, name, write_batch, table)
