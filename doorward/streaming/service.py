"""Streaming detection service: archives events, raises burst and blacklist alerts, and counts actions."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorward.operators import rules
from doorward.operators.events import Blacklist, decode_action, decode_events
from doorward.schemas import ACTION_COUNT, BLACKLIST_RULE, BURST_RULE, LOGIN_FAIL
from doorward.sources.database import Database
from doorward.sources.files import Folder
from doorward.sources.serving import TABLE_NAMES, ServingStore, ServingTable
from doorward.streaming import sinks
from doorward.streaming.policy import Policy
from doorward.streaming.runtime import Launcher, stop_all, write_id
from doorward.streaming.sinks import ARCHIVE

OUTPUTS = (ARCHIVE, BURST_RULE, BLACKLIST_RULE, ACTION_COUNT)


class DetectionService:
    """Writes the detection outputs to ``out_dir``; the serving tables may be in a database instead.

    Each output is a separate query with its own watermark and checkpoint, so a slow database
    does not block the archive. Outputs may run in separate applications, except that both rules
    must share an application if their table is stored as Parquet.

    By default each query reads the messages directly, which minimizes alert latency. With ``via_archive``
    the rules and counters stream from the archive instead: messages are then fetched and parsed once
    rather than four times, which suits large backlogs. Checkpoints are specific to the chosen mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        policy: Policy = Policy(),
        database: Database | None = None,
        via_archive: bool = False,
        table_names: tuple[str, str] = TABLE_NAMES,
    ):
        self.policy = policy
        self.via_archive = via_archive
        self.archive = Folder(spark, out_dir) / ARCHIVE
        self.store = ServingStore(spark, out_dir, database, table_names)

    def start(
        self,
        messages: DataFrame,
        blacklist: Blacklist,
        launcher: Launcher,
        outputs: Collection[str] = OUTPUTS,
        on_write: sinks.WriteListener = sinks.log_write,
        now: sinks.Clock = sinks.wall_clock,
    ) -> dict[str, StreamingQuery]:
        """Start the queries and return them keyed by output name. On error, stop any already started.

        ``now`` supplies the ``created_at`` timestamp for each write.
        """
        for name in outputs:
            launcher.require_state(name, self._has_output(name))
        queries = {}
        with ExitStack() as on_error:
            on_error.callback(stop_all, queries.values())
            if ARCHIVE in outputs:
                queries[ARCHIVE] = sinks.archive_events(
                    decode_events(messages), self.archive.path, launcher
                )
                if self.via_archive and launcher.stops_by_itself:
                    queries[ARCHIVE].awaitTermination()
            for name in outputs:
                if name != ARCHIVE:
                    totals = self._running_totals(
                        name, self._events(name, messages), blacklist
                    )
                    queries[name] = sinks.append_running_totals(
                        totals, self._table(name), launcher, name, on_write, now
                    )
            on_error.pop_all()
        return queries

    def totals(self) -> DataFrame:
        return self.store.totals()

    def _events(self, name: str, messages: DataFrame) -> DataFrame:
        if self.via_archive:
            return sinks.read_archive_stream(self.archive)
        return (
            decode_action(messages, LOGIN_FAIL)
            if name == BURST_RULE
            else decode_events(messages)
        )

    def _running_totals(
        self, name: str, events: DataFrame, blacklist: Blacklist
    ) -> DataFrame:
        policy = self.policy
        events = policy.trusted(events)
        if name == BURST_RULE:
            return rules.detect_failed_login_bursts(
                events, policy.windowing, policy.burst_threshold, policy.high_above
            )
        if name == BLACKLIST_RULE:
            return rules.detect_blacklist_hits(events, blacklist, policy.windowing)
        return rules.count_actions(events, policy.windowing)

    def _table(self, name: str) -> ServingTable:
        alerts = self.store.alerts
        counts = self.store.event_counts
        return {BURST_RULE: alerts, BLACKLIST_RULE: alerts, ACTION_COUNT: counts}[name]

    def _has_output(self, name: str) -> bool:
        if name == ARCHIVE:
            return sinks.archive_has_rows(self.archive)
        return self._table(name).has_write(write_id(name, "*"))
