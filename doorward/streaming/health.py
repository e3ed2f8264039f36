"""Per-batch health metrics for each output of a streaming job."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorward.operators.rules import ARRIVALS
from doorward.schemas import Schema
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.serving import LoadReport
from doorward.sources.tables import ParquetTable
from doorward.sources.topic import POSITION, MessageFolder
from doorward.streaming.sinks import log_write

BATCH_HEALTH_SCHEMA: Schema = {
    "output": "string",
    "batch_id": "bigint",
    "started_at": "timestamp",
    "rows_read": "bigint",
    "rows_written": "bigint",
    "rows_quarantined": "bigint",
    "backlog": "bigint",
    "late_drops": "bigint",
    "state_rows": "bigint",
    "state_bytes": "bigint",
    "watermark": "timestamp",
    "duration_ms": "bigint",
}


class HealthLog:
    """Stores one ``BATCH_HEALTH_SCHEMA`` row per output and batch, built from Spark's progress reports.

    ``backlog`` is the number of messages delivered but not yet committed: the Kafka offset lag, or the messages
    in ``inbox`` beyond the batch at the time it is recorded. It is null for outputs that read from the
    archive. ``late_drops`` counts events that arrived for expired windows. It is null unless the windowing
    enables ``reports_arrivals``, because Spark's own metric counts partial aggregates rather than events.
    ``state_rows`` requires a launcher with ``counts_state_rows`` enabled.
    """

    def __init__(
        self, spark: SparkSession, path: str, inbox: MessageFolder | None = None
    ):
        self.table = ParquetTable(spark, path, BATCH_HEALTH_SCHEMA)
        self.inbox = inbox
        self._reports: dict[tuple[str, int], LoadReport] = {}
        self._last_batch: dict[str, int] = {}

    def note_write(self, output: str, batch_id: int, report: LoadReport) -> None:
        """Record a batch's load report. Pass this callback to the sinks, as only they know how many rows they wrote."""
        self._reports[output, batch_id] = report
        log_write(output, batch_id, report)

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Append metrics for the batches completed since the last call."""
        rows = []
        for output, query in queries.items():
            for report in query.recentProgress:
                progress = json.loads(report.json)
                has_run = "addBatch" in progress["durationMs"]
                if has_run and progress["batchId"] > self._last_batch.get(output, -1):
                    self._last_batch[output] = progress["batchId"]
                    rows.append(self._row(output, progress))
        if rows:
            self.table.append(
                create_literal_dataframe(
                    self.table.spark, rows, BATCH_HEALTH_SCHEMA
                ).coalesce(1)
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _row(self, output: str, progress: dict) -> tuple:
        (source,) = progress["sources"]
        # The archive has no load report because it writes every input row.
        report = self._reports.pop(
            (output, progress["batchId"]), LoadReport(source["numInputRows"])
        )
        watermark = progress.get("eventTime", {}).get("watermark")
        watermark = watermark and datetime.fromisoformat(watermark)
        observed_metrics = progress.get("observedMetrics", {})

        def sum_state_metric(metric: str) -> int:
            return sum(operator[metric] for operator in progress["stateOperators"])

        return (
            output,
            progress["batchId"],
            datetime.fromisoformat(progress["timestamp"]),
            source["numInputRows"],
            report.written,
            report.rejected,
            self._backlog(source, observed_metrics.get(POSITION, {}).get("delivery")),
            _count_late_events(observed_metrics.get(ARRIVALS), watermark),
            sum_state_metric("numRowsTotal"),
            sum_state_metric("memoryUsedBytes"),
            watermark,
            progress["durationMs"]["triggerExecution"],
        )

    def _backlog(self, source: dict, last_delivery: int | None) -> int | None:
        return (
            self.inbox.count_after(last_delivery)
            if self.inbox and last_delivery
            else get_offset_lag(source)
        )


def _count_late_events(arrivals: dict | None, watermark: datetime | None) -> int | None:
    if watermark is None:
        return 0
    if arrivals is None:
        return None
    return round(
        sum(
            window["y"]
            for window in arrivals["by_end"] or []
            if window["x"] <= watermark.timestamp()
        )
    )


def get_offset_lag(source: dict) -> int | None:
    """Return a Kafka source's total offset lag, or None for other sources or if the latest offsets are unknown."""
    if not source["description"].startswith("Kafka") or not source.get("latestOffset"):
        return None
    return sum(
        latest_offset - source["endOffset"][topic].get(partition, 0)
        for topic, partition_offsets in source["latestOffset"].items()
        for partition, latest_offset in partition_offsets.items()
    )
