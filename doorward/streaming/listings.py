"""Streaming blacklist rule that picks up blacklist updates while the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.plans.blacklists.updates import StoredBlacklist
from doorward.schemas import ALERTS
from doorward.session import pin
from doorward.sources.partitioned import KeyedTable
from doorward.sources.serving import ServingTable
from doorward.streaming.policy import ALLOW_FUTURE_EVENTS_POLICY, Policy
from doorward.streaming.runtime import Launcher, write_id
from doorward.streaming.summaries import window_day_partitioning

_QUERY_NAME = "listed_traffic"


class BlacklistMonitor:
    """Maintains ``alerts`` by matching each event against the blacklist as of its event time.

    A stream-static join keeps using the files listed at query start. This job instead reloads the stored updates
    for every batch and accumulates totals in the table rather than in streaming state. An update applies
    to all events that arrive after it is stored. Each changed total is also appended to ``served``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        blacklist: StoredBlacklist,
        policy: Policy = ALLOW_FUTURE_EVENTS_POLICY,
        served: ServingTable | None = None,
    ):
        self.blacklist = blacklist
        self.policy = policy
        self.served = served
        self.alerts = KeyedTable(
            spark,
            f"{output_dir}/{_QUERY_NAME}",
            ALERTS.columns,
            _sum_hit_counts,
            window_day_partitioning(),
        )

    def start(self, events: DataFrame, launcher: Launcher) -> StreamingQuery:
        trusted_events = self.policy.trusted(events).select("ip", "event_time")
        return launcher.sink_batches(
            trusted_events, _QUERY_NAME, self._take, self.alerts
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        hits = pin(self.blacklist.alerts(batch_df, self.policy.windowing.length))
        self.alerts.upsert(hits, write_id(_QUERY_NAME, batch_id))
        if self.served:
            self.served.append(
                self.alerts.read_keys(hits.select(*ALERTS.key)),
                write_id(_QUERY_NAME, batch_id),
            )


def _sum_hit_counts(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(*ALERTS.key, "severity")
        .agg(F.sum("count").alias("count"))
        .select(*ALERTS.columns)
    )
