"""Start checkpointed streaming queries and manage their lifecycle."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorward.session import (
    PARQUET_SETTINGS,
    applied_settings,
    default_settings,
    is_local_mode,
)
from doorward.sources.files import Folder

# State grows with the number of IPs, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark filters late events with a watermark that lags one micro-batch behind, and catches up
# in a no-data batch if there is time for one. With these settings every batch uses the latest watermark,
# both to drop late events and to evict window state, so lateness does not depend on batch timing.
WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
_POLL_SECONDS = 0.2

# A query copies the session config on startup, so queries must be started one at a time.
_start_lock = threading.RLock()


class IdempotentSink(Protocol):
    """A table that tracks its committed write IDs."""

    def has_write(self, write_id: str) -> bool: ...


class MissingCheckpointError(RuntimeError):
    """Raised when an output contains rows but the checkpoint of the query that wrote them is missing."""


@dataclass(frozen=True)
class Launcher:
    """Starts a job's queries, each with its own checkpoint in ``<state_dir>/<name>``.

    ``trigger`` holds the arguments to ``DataStreamWriter.trigger``; if empty, each micro-batch starts
    as soon as the previous one ends. ``counts_state_rows`` includes the number of state rows in
    progress reports, at the cost of an extra lookup for every changed row.
    """

    spark: SparkSession
    state_dir: str
    trigger: Mapping[str, object] = field(default_factory=dict)
    counts_state_rows: bool = False

    @classmethod
    def for_backlog(cls, spark: SparkSession, state_dir: str) -> Launcher:
        """Create a launcher whose queries stop after processing all data available at startup."""
        return cls(spark, state_dir, {"availableNow": True})

    @property
    def stops_by_itself(self) -> bool:
        return bool(self.trigger.get("availableNow"))

    def require_state(self, name: str, has_output: bool) -> None:
        """Raise if output exists without a checkpoint: batch IDs would repeat and be treated as retries."""
        if has_output and not Folder(self.spark, self.state_dir).count(
            f"{name}/offsets/*"
        ):
            raise MissingCheckpointError(
                f"'{name}' has written output, but {self.state_dir} holds no restart state for it. "
                "Point at the original state, or choose a new output location."
            )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        settings = (
            STATE_SETTINGS
            | PARQUET_SETTINGS
            | {_TRACK_STATE_ROWS_SETTING: str(self.counts_state_rows).lower()}
        )
        if is_local_mode(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        with _start_lock, default_settings(self.spark, settings), applied_settings(
            self.spark, WATERMARK_SETTINGS
        ):
            return writer.option(
                "checkpointLocation", f"{self.state_dir}/{name}"
            ).start()

    def sink_batches(
        self,
        stream: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        *tables: IdempotentSink,
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to ``write_batch``, which stores them in ``tables``.

        ``write_batch`` must store each batch under ``write_id(name, batch_id)`` so that retries are idempotent.
        """
        self.require_state(
            name, any(table.has_write(write_id(name, "*")) for table in tables)
        )
        with _start_lock:
            return self.start(
                stream.writeStream.outputMode("update").foreachBatch(write_batch), name
            )


def write_id(name: str, batch: int | str) -> str:
    return f"{name}-{batch}"


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a micro-batch to avoid rereading the source and state on every action."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def await_all(
    *queries: StreamingQuery,
    meanwhile: Callable[[], None] = lambda: None,
    interval_seconds: float = 10,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``meanwhile`` is called every ``interval_seconds``, and once more after the last query terminates.
    """
    active_queries, last_callback_at = list(queries), time.monotonic()
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if (
                not active_queries
                or time.monotonic() - last_callback_at >= interval_seconds
            ):
                meanwhile()
                last_callback_at = time.monotonic()
    finally:
        stop_all(queries)


def feed(
    input_batches: Iterable,
    *queries: StreamingQuery,
    after_each: Callable[[object], None] = lambda input_batch: None,
) -> None:
    """Wait for all queries to process each input batch before delivering the next, and stop them after the last."""
    try:
        for input_batch in input_batches:
            for query in queries:
                query.processAllAvailable()
            after_each(input_batch)
    finally:
        stop_all(queries)
