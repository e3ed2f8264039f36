"""Streaming job entry points that process the full recorded message log in a data directory.

Each job writes its tables and checkpoints under ``out_dir`` (a new directory by default) and
returns the stored results. Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators import rules
from doorward.operators.changelog import deduplicate_by_max_count
from doorward.operators.events import (
    Blacklist,
    decode_action,
    decode_events,
    filter_plausible_time,
)
from doorward.plans.blacklists.updates import StoredBlacklist
from doorward.plans.dashboard.panels import TimeRange
from doorward.plans.history.archive import read_archive
from doorward.plans.models.thresholds import THRESHOLD_SCHEMA, learn_thresholds
from doorward.schemas import (
    BLACKLIST_RULE,
    BURST_RULE,
    ENVELOPE_SCHEMA,
    EVENT_SCHEMA,
    EVENT_COUNTS,
    LOGIN_FAIL,
    PAYLOAD_SCHEMA,
    WINDOW_SCHEMA,
)
from doorward.session import new_run_dir, pin
from doorward.sources.catalog import read_table, stream_table
from doorward.sources.database import Database, get_configured_database
from doorward.sources.partitioned import KeyedTable
from doorward.sources.serving import TABLE_NAMES, ServingStore, union_by_kind
from doorward.sources.tables import ParquetTable
from doorward.sources.topic import MessageFolder
from doorward.streaming import bursts, companions, sinks, summaries
from doorward.streaming.companions import LiveJob, Site
from doorward.streaming.dashboard import RefreshLog
from doorward.streaming.health import HealthLog
from doorward.streaming.listings import BlacklistMonitor
from doorward.streaming.policy import ALLOW_FUTURE_EVENTS_POLICY, Policy
from doorward.streaming.reprocess import ReprocessingState
from doorward.streaming.runtime import Launcher, await_all, feed
from doorward.streaming.service import ACTION_COUNT, OUTPUTS, DetectionService

# The point in the recorded log at which a job is stopped or a subscriber joins.
LOG_MIDPOINT = datetime(2025, 3, 31, 3, tzinfo=UTC)


class _RunContext:
    """Holds the paths for one run and replays the recorded log as a backlog or in hourly batches."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = out_dir or new_run_dir(spark, "live")
        self.until_done = Launcher.for_backlog(spark, f"{self.folder}/state")
        self.until_stopped = Launcher(spark, f"{self.folder}/state")
        self.inbox = MessageFolder(spark, f"{self.folder}/inbox")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def backlog(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "topic_messages")

    def hourly_deliveries(self) -> Iterator[datetime]:
        return self.inbox.deliver_hourly(self.table("topic_messages"))

    def deliver_half(self, half: int) -> None:
        """Deliver the first (1) or second (2) half of the log, unless a previous run already did."""
        is_first_half = F.col("received_at") < LOG_MIDPOINT
        if self.inbox.last_delivery() < half:
            self.inbox.deliver(
                self.table("topic_messages").filter(
                    is_first_half if half == 1 else ~is_first_half
                )
            )

    def serve_backlog(self, outputs: Collection[str]) -> DetectionService:
        service = DetectionService(
            self.spark,
            self.folder,
            ALLOW_FUTURE_EVENTS_POLICY,
            via_archive=outputs == OUTPUTS,
        )
        blacklist = self.table("blacklist") if BLACKLIST_RULE in outputs else ()
        await_all(
            *service.start(self.backlog(), blacklist, self.until_done, outputs).values()
        )
        return service

    def finish(
        self,
        start: Callable[[Site], LiveJob],
        policy: Policy = Policy(),
        listed: Blacklist = (),
    ) -> DataFrame:
        job = start(Site(self.backlog(), listed, self.folder, self.until_done, policy))
        await_all(job.query)
        return job.read()

    def upsert_backlog(
        self, changes: DataFrame, table: KeyedTable, name: str
    ) -> DataFrame:
        await_all(sinks.upsert_batches(changes, table, self.until_done, name))
        return table.read()


def detection_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full detection service and return the final total for each alert and counter."""
    return _RunContext(spark, data_dir, out_dir).serve_backlog(OUTPUTS).totals()


def detection_service_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the detection service at the log midpoint, then resume from its checkpoints on the remaining backlog."""
    run = _RunContext(spark, data_dir, out_dir)
    for half in (1, 2):
        run.deliver_half(half)
        service = DetectionService(spark, run.folder, via_archive=True)
        await_all(
            *service.start(
                run.inbox.stream(), run.table("blacklist"), run.until_done
            ).values()
        )
    return service.totals()


def archive_event_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive one decoded row for every message."""
    return read_archive(
        spark,
        _RunContext(spark, data_dir, out_dir)
        .serve_backlog([sinks.ARCHIVE])
        .archive.path,
    )


def stream_failed_login_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on more than five failed logins from one IP in a 30-second window."""
    return (
        _RunContext(spark, data_dir, out_dir)
        .serve_backlog([BURST_RULE])
        .store.alerts.totals()
    )


def stream_blacklist_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on every 30-second window with traffic from a blacklisted IP."""
    return (
        _RunContext(spark, data_dir, out_dir)
        .serve_backlog([BLACKLIST_RULE])
        .store.alerts.totals()
    )


def stream_changing_blacklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on blacklisted traffic using a stored blacklist that can be updated without a restart.

    Each event is checked against the blacklist as of its event time. Updates effective by the first half's
    latest event time are applied before that half of the log, and the rest before the second half.
    """
    run = _RunContext(spark, data_dir, out_dir)
    blacklist = StoredBlacklist(spark, run.folder)
    blacklist.initialize(run.table("blacklist"))
    updates = run.table("blacklist_updates").union(run.table("live_blacklist_updates"))
    first_half = decode_events(
        run.table("topic_messages").filter(F.col("received_at") < LOG_MIDPOINT)
    )
    is_effective = F.col("effective_at") <= first_half.agg(F.max("event_time")).scalar()

    def deliver_batches() -> Iterator[None]:
        blacklist.apply(pin(updates.filter(is_effective)))
        yield run.deliver_half(1)
        blacklist.apply(updates)
        yield run.deliver_half(2)

    job = BlacklistMonitor(spark, run.folder, blacklist)
    feed(
        deliver_batches(),
        job.start(decode_events(run.inbox.stream()), run.until_stopped),
    )
    return job.alerts.read()


def stream_action_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count events per action in each 30-second window."""
    return (
        _RunContext(spark, data_dir, out_dir)
        .serve_backlog([ACTION_COUNT])
        .store.event_counts.totals()
    )


def stream_health_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the detection service on hourly batches and report health metrics per output and batch."""
    run = _RunContext(spark, data_dir, out_dir)
    health = HealthLog(spark, f"{run.folder}/health", run.inbox)
    launcher = replace(run.until_stopped, counts_state_rows=True)
    queries = DetectionService(
        spark, run.folder, Policy(rules.Windowing(reports_arrivals=True))
    ).start(
        run.inbox.stream(), run.table("blacklist"), launcher, on_write=health.note_write
    )
    feed(
        run.hourly_deliveries(),
        *queries.values(),
        after_each=lambda _: health.record(queries),
    )
    return health.read()


def live_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the detection service on hourly batches, refreshing that hour's panels and legend after each one."""
    run = _RunContext(spark, data_dir, out_dir)
    service = DetectionService(spark, run.folder, via_archive=True)
    refresh_log = RefreshLog(spark, f"{run.folder}/refreshes", service.store)
    queries = service.start(
        run.inbox.stream(),
        run.table("blacklist"),
        run.until_stopped,
        now=run.inbox.last_arrival,
    )

    def refresh(hour: datetime) -> None:
        refresh_log.refresh(TimeRange(hour, hour + timedelta(hours=1)))

    feed(run.hourly_deliveries(), *queries.values(), after_each=refresh)
    return refresh_log.read()


def stream_to_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
    table_names: tuple[str, str] = TABLE_NAMES,
) -> DataFrame:
    """Append hourly batches from both rules and the counters to a database concurrently, and return all rows."""
    run = _RunContext(spark, data_dir, out_dir)
    database = database or get_configured_database(spark, run.folder)
    service = DetectionService(
        spark, run.folder, database=database, table_names=table_names
    )
    outputs = [BURST_RULE, BLACKLIST_RULE, ACTION_COUNT]
    queries = service.start(
        run.inbox.stream(), run.table("blacklist"), run.until_stopped, outputs
    )
    feed(run.hourly_deliveries(), *queries.values())
    return union_by_kind(*service.store.read())


def reprocess_and_switch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_seconds: int = rules.WINDOW_SECONDS,
    threshold: int = rules.BURST_THRESHOLD,
    high_above: int = rules.HIGH_SEVERITY_THRESHOLD,
) -> DataFrame:
    """Backfill replacements for both dashboard tables, catch up with the stream, then swap in both at once."""
    run = _RunContext(spark, data_dir, out_dir)
    store = ServingStore(spark, run.folder)
    store.initialize(run.table("alerts"), run.table("event_counts"))
    reprocessing = ReprocessingState(
        spark, run.folder, run.table("blacklist"), window_seconds
    )
    reprocessing.load_history(run.table("event_archive"))
    await_all(reprocessing.follow(decode_events(run.backlog()), run.until_done))
    reprocessing.switch(store, threshold, high_above)
    return union_by_kind(*store.read()).drop("id", "created_at")


def stream_late_event_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count actions over hourly batches, dropping late events whose window is behind the watermark."""
    run = _RunContext(spark, data_dir, out_dir)
    table = ParquetTable(spark, f"{run.folder}/timely_counts", EVENT_COUNTS.columns)
    counts = rules.count_actions(
        filter_plausible_time(decode_events(run.inbox.stream()))
    )
    query = sinks.emit_changelog(
        counts, table, run.until_stopped, "timely_counts", F.col("action").isNotNull()
    )
    feed(run.hourly_deliveries(), query)
    return deduplicate_by_max_count(table.read(), EVENT_COUNTS.key)


def stream_alert_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track burst alerts over hourly batches, emitting a changelog row whenever an alert's count increases."""
    run = _RunContext(spark, data_dir, out_dir)
    table = ParquetTable(
        spark, f"{run.folder}/alert_changelog", bursts.ALERT_CHANGELOG_SCHEMA
    )
    failures = filter_plausible_time(decode_action(run.inbox.stream(), LOGIN_FAIL))
    feed(
        run.hourly_deliveries(),
        bursts.start_alert_changelog(failures, table, run.until_stopped),
    )
    return table.read()


def stream_sliding_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the burst rule to one-minute windows that slide every 30 seconds."""
    return _RunContext(spark, data_dir, out_dir).finish(
        companions.sliding_bursts, ALLOW_FUTURE_EVENTS_POLICY
    )


def stream_learned_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn per-IP burst thresholds from the archive and alert on streaming windows that exceed them."""
    run = _RunContext(spark, data_dir, out_dir)
    thresholds = ParquetTable(spark, f"{run.folder}/thresholds", THRESHOLD_SCHEMA)
    if thresholds.is_new():
        thresholds.replace(learn_thresholds(run.table("event_archive")))
    table = ParquetTable(
        spark, f"{run.folder}/personal_bursts", bursts.PER_IP_ALERT_SCHEMA
    )
    failures = decode_action(run.backlog(), LOGIN_FAIL)
    await_all(
        bursts.start_per_ip_threshold_bursts(
            failures, thresholds.read(), table, run.until_done
        )
    )
    return deduplicate_by_max_count(table.read(), [*WINDOW_SCHEMA, "ip"])


def stream_counter_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add streaming event counts to the stored counters, upserting one row per counter."""
    run = _RunContext(spark, data_dir, out_dir)
    table = summaries.open_counter_table(spark, f"{run.folder}/counters")
    table.initialize(
        deduplicate_by_max_count(
            run.table("event_counts").select(*EVENT_COUNTS.columns), EVENT_COUNTS.key
        )
    )
    return run.upsert_backlog(
        summaries.as_counters(decode_events(run.backlog())), table, "counters"
    )


def stream_ip_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an IP registry from the archive and update it incrementally from the stream."""
    run = _RunContext(spark, data_dir, out_dir)
    table = summaries.open_registry_table(spark, f"{run.folder}/registry")
    table.initialize(
        summaries.to_registry_entries(run.table("event_archive"), is_new=False)
    )
    entries = summaries.to_registry_entries(decode_events(run.backlog()), is_new=True)
    return run.upsert_backlog(entries, table, "registry")


def stream_ip_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each IP's traffic, starting a new session after a gap of more than five minutes."""
    return _RunContext(spark, data_dir, out_dir).finish(companions.sessions)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each timestamped event once, dropping duplicates caused by producer retries."""
    return _RunContext(spark, data_dir, out_dir).finish(companions.clean_events)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw bytes of invalid messages to a dead-letter table and summarize them by hour and reason."""
    return _RunContext(spark, data_dir, out_dir).finish(companions.dead_letters)


def stream_port_sweeps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on IPs that access more than ten distinct ports in a 30-second window of the stream."""
    return _RunContext(spark, data_dir, out_dir).finish(
        companions.port_sweeps, ALLOW_FUTURE_EVENTS_POLICY
    )


def stream_scan_then_login(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find logins on a port that the same IP scanned in the preceding ten minutes."""
    return _RunContext(spark, data_dir, out_dir).finish(companions.scan_then_login)


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert both rules' alerts into notifications, with a ten-minute cooldown per IP and rule."""
    run = _RunContext(spark, data_dir, out_dir)
    return run.finish(
        companions.notifications, ALLOW_FUTURE_EVENTS_POLICY, run.table("blacklist")
    )


def publish_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archive as messages that a streaming job can consume, then read them back and decode them."""
    run = _RunContext(spark, data_dir, out_dir)
    if not run.inbox.last_delivery():
        run.inbox.publish(run.table("event_archive"))
    return decode_events(run.inbox.read()).select(
        F.col("value").cast("string"), *PAYLOAD_SCHEMA
    )


def tail_live_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Subscribe at the log midpoint and store all subsequent events, tolerating missing offsets.

    Returns the consumed offset range and the number of missing offsets for each partition.
    """
    run = _RunContext(spark, data_dir, out_dir)
    table = ParquetTable(
        spark, f"{run.folder}/tail", {**ENVELOPE_SCHEMA, **EVENT_SCHEMA}
    )
    run.deliver_half(1)
    events = decode_events(
        run.inbox.stream_from_latest(f"{run.folder}/state/subscription")
    )
    run.deliver_half(2)
    await_all(sinks.append_batches(events, table, run.until_done, "tail"))
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = F.count("*")
    return (
        table.read()
        .groupBy("msg_partition")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("messages"),
            (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
            F.count("event_time").alias("timed_events"),
            F.max("received_at").alias("last_received_at"),
        )
    )
