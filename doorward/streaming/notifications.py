"""Alert notifications, throttled per IP and rule."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.times import DAY, MINUTE, epoch_day, plus_seconds, time_bucket
from doorward.operators import rules
from doorward.operators.constraints import filter_valid
from doorward.operators.events import Blacklist
from doorward.operators.lookup import lookup
from doorward.operators.throttle import throttle
from doorward.schemas import ALERTS, Schema
from doorward.session import pin
from doorward.sources.partitioned import KeyedTable, PartitionKey
from doorward.streaming.policy import ALLOW_FUTURE_EVENTS_POLICY, Policy
from doorward.streaming.runtime import Launcher, write_id
from doorward.streaming.summaries import window_day_partitioning, open_rule_counts_table

COOLDOWN_SECONDS = 10 * MINUTE

NOTIFICATION_SCHEMA: Schema = {
    "ip": "string",
    "rule": "string",
    "window_start": "timestamp",
    "count": "bigint",
    "severity": "string",
    "suppressed": "bigint",
}
_REVISION_SCHEMA: Schema = {
    **NOTIFICATION_SCHEMA,
    "withdrawn": "boolean",
    "revision": "bigint",
}

_COOLDOWN_KEY = ["ip", "rule"]
_ALERT_KEY = [*_COOLDOWN_KEY, "window_start"]
_QUERY_NAME = "notifications"


def build_notifications(
    alerts: DataFrame,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    window_seconds: int = rules.WINDOW_SECONDS,
) -> DataFrame:
    """Return the alerts that pass throttling, each with the number suppressed during its cooldown."""
    bucketed_alerts = alerts.withColumn(
        "slot", time_bucket("window_start", window_seconds)
    )
    emitted_slots = throttle(
        bucketed_alerts,
        _COOLDOWN_KEY,
        "slot",
        math.ceil(cooldown_seconds / window_seconds),
    )
    return bucketed_alerts.join(emitted_slots, [*_COOLDOWN_KEY, "slot"]).select(
        *NOTIFICATION_SCHEMA
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("revision", "withdrawn", "count", "severity", "suppressed"))
    return (
        revisions.groupBy(*_ALERT_KEY)
        .agg(latest.alias("latest"))
        .select(*_ALERT_KEY, "latest.*")
    )


class Notifier:
    """Maintains a table of notifications, with at most one per IP and rule within the cooldown.

    Each batch writes only changed rows. A late alert can supersede an existing notification,
    which is then marked as withdrawn, so the result is independent of arrival order. Late alerts
    are never dropped, regardless of ``policy``. The stream is stateless: counts are stored in
    a table, and each batch reads only the day partitions it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        cooldown_seconds: int = COOLDOWN_SECONDS,
        policy: Policy = ALLOW_FUTURE_EVENTS_POLICY,
    ):
        self.cooldown_seconds = cooldown_seconds
        self.policy = policy
        self.suspects = open_rule_counts_table(spark, f"{output_dir}/suspects")
        self.revisions = KeyedTable(
            spark,
            f"{output_dir}/{_QUERY_NAME}",
            _REVISION_SCHEMA,
            _get_latest_revisions,
            window_day_partitioning(),
        )

    def start(
        self, events: DataFrame, blacklist: Blacklist, launcher: Launcher
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = pin(
                rules.count_failures_and_hits(
                    batch_df, blacklist, self.policy.windowing
                )
            )
            self.suspects.upsert(counts, write_id(_QUERY_NAME, batch_id))
            if not self.revisions.is_done(write_id(_QUERY_NAME, batch_id)):
                self._revise(counts, batch_id)

        trusted_events = self.policy.trusted(events).select(
            "ip", "action", "event_time"
        )
        return launcher.sink_batches(
            trusted_events, _QUERY_NAME, process_batch, self.suspects, self.revisions
        )

    def read(
        self, partition_filter: Callable[[PartitionKey], bool] = lambda partition: True
    ) -> DataFrame:
        return (
            self.revisions.read(partition_filter)
            .filter(~F.col("withdrawn"))
            .select(*NOTIFICATION_SCHEMA)
        )

    def _alerts(self, counts: DataFrame) -> DataFrame:
        alerts = rules.build_alerts_from_counts(
            counts, self.policy.burst_threshold, self.policy.high_above
        )
        return filter_valid(alerts, ALERTS)

    def _revise(self, counts: DataFrame, batch_id: int) -> None:
        """Recompute notifications per IP and rule from the first changed alert, or the start of a cooldown covering it."""
        changed_alerts = pin(
            self._alerts(self.suspects.read_keys(counts.select("window_start", "ip")))
        )
        stored_and_changed_days = [
            [day for (day,) in partitions]
            for partitions in (
                self.suspects.folders(),
                self.suspects.parts_of(changed_alerts),
            )
        ]
        run_start_by_day = find_affected_days(
            *stored_and_changed_days, reach=math.ceil(self.cooldown_seconds / DAY)
        )
        if not run_start_by_day:
            return

        def is_affected(partition: PartitionKey) -> bool:
            return partition[0] in run_start_by_day

        window_start = F.col("window_start")
        join_keys = [*_COOLDOWN_KEY, "spell"]
        run_start = F.create_map(
            *[
                F.lit(day).cast("bigint")
                for pair in run_start_by_day.items()
                for day in pair
            ]
        )[epoch_day(window_start)]
        first_changes = changed_alerts.groupBy(
            *_COOLDOWN_KEY, run_start.alias("spell")
        ).agg(F.min(window_start).alias("restart"))
        stored_notifications = self.read(is_affected).withColumn("spell", run_start)
        old_notifications = pin(
            lookup(stored_notifications, first_changes, join_keys).filter(
                window_start > plus_seconds("restart", -self.cooldown_seconds)
            )
        )
        restart_points = (
            first_changes.union(old_notifications.select(*join_keys, window_start))
            .groupBy(*join_keys)
            .agg(F.min("restart").alias("restart"))
        )
        alerts = self._alerts(
            self.suspects.read_keys(changed_alerts.select("ip"), is_affected)
        ).withColumn("spell", run_start)
        affected_alerts = pin(
            lookup(alerts, restart_points, join_keys).filter(
                window_start >= F.col("restart")
            )
        )
        new_notifications = build_notifications(
            affected_alerts, self.cooldown_seconds, self.policy.windowing.step
        )
        new_revisions = _diff_notifications(
            old_notifications, new_notifications
        ).withColumn("revision", F.lit(batch_id))
        self.revisions.upsert(new_revisions, write_id(_QUERY_NAME, batch_id))


def find_affected_days(
    stored: Collection[int], changed: Collection[int], reach: int
) -> dict[int, int]:
    """Map each stored day that the changes can depend on or affect to the first day of its run.

    A run is a sequence of days at most ``reach`` apart. A change depends on the preceding
    ``reach`` days and can propagate to the end of its run.
    """
    run_start_by_day, changed = {}, set(changed)
    for day in sorted(stored):
        prior_run_starts = [
            run_start_by_day[day - offset]
            for offset in range(1, reach + 1)
            if day - offset in run_start_by_day
        ]
        if prior_run_starts or changed.intersection(range(day, day + reach + 1)):
            run_start_by_day[day] = min(prior_run_starts, default=day)
    return run_start_by_day


def _diff_notifications(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the added, updated and removed notifications, flagging removed ones as ``withdrawn``."""
    details = F.struct("count", "severity", "suppressed")
    return (
        old_df.select(*_ALERT_KEY, details.alias("old"))
        .join(new_df.select(*_ALERT_KEY, details.alias("new")), _ALERT_KEY, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *_ALERT_KEY,
            F.coalesce("new", "old").alias("details"),
            F.col("new").isNull().alias("withdrawn"),
        )
        .select(*_ALERT_KEY, "details.*", "withdrawn")
    )
