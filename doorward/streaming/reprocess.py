"""Rebuild the dashboard tables after a rule change while the existing tables keep serving reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.operators import rules
from doorward.operators.events import Blacklist
from doorward.sources.serving import ServingStore, reload_tables
from doorward.streaming import summaries
from doorward.streaming.runtime import Launcher, cached, write_id


class ReprocessingState:
    """Per-window counts over historical and streaming events, used to rebuild both serving tables.

    Counts below the threshold are kept too, since the other source may increase them. There is no watermark, and
    each batch of events is added exactly once, so the job can be stopped and resumed at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        blacklist: Blacklist,
        window_seconds: int,
    ):
        self.blacklist = blacklist
        self.windowing = rules.Windowing(window_seconds)
        self.name = f"successors_{window_seconds}s"
        self.suspects = summaries.open_rule_counts_table(
            spark, f"{base_dir}/{self.name}/suspects"
        )
        self.counters = summaries.open_counter_table(
            spark, f"{base_dir}/{self.name}/counters"
        )

    def load_history(self, events: DataFrame) -> None:
        self._add(events, "history")

    def follow(self, events: DataFrame, launcher: Launcher) -> StreamingQuery:
        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self._add(batch, write_id(self.name, batch_id))

        return launcher.sink_batches(
            events.select("ip", "action", "event_time"),
            self.name,
            upsert_batch,
            self.suspects,
        )

    def switch(
        self, store: ServingStore, threshold: int, high_severity_threshold: int
    ) -> None:
        """Replace both serving tables at once, setting each row's ``created_at`` to its ``window_end``."""
        alerts = rules.build_alerts_from_counts(
            self.suspects.read(), threshold, high_severity_threshold
        )
        replacements = {store.alerts: alerts, store.event_counts: self.counters.read()}
        reload_tables(
            {
                table: df.withColumn("created_at", F.col("window_end"))
                for table, df in replacements.items()
            }
        )

    def _add(self, events: DataFrame, batch_write_id: str) -> None:
        self.suspects.upsert(
            rules.count_failures_and_hits(events, self.blacklist, self.windowing),
            batch_write_id,
        )
        self.counters.upsert(
            rules.count_actions(events, self.windowing), batch_write_id
        )
