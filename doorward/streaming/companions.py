"""Optional streaming jobs that run alongside the detection service on the same messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorward.operators.changelog import deduplicate_by_max_count
from doorward.operators.events import Blacklist, decode_action, decode_events
from doorward.schemas import ALERTS, LOGIN_FAIL, WINDOW_SCHEMA
from doorward.sources.tables import ParquetTable
from doorward.streaming import summaries
from doorward.streaming.bursts import start_sliding_bursts
from doorward.streaming.dead_letters import DeadLetterTable
from doorward.streaming.dedup import Deduplicator
from doorward.streaming.notifications import Notifier
from doorward.streaming.policy import Policy
from doorward.streaming.reconnaissance import (
    PORT_SWEEP_SCHEMA,
    ScanLoginCorrelator,
    start_port_sweeps,
)
from doorward.streaming.runtime import Launcher
from doorward.streaming.sinks import upsert_batches


@dataclass(frozen=True)
class Site:
    """A job's inputs, output directory, query launcher and detection policy."""

    messages: DataFrame
    blacklist: Blacklist
    out_dir: str
    launcher: Launcher
    policy: Policy = Policy()

    @property
    def spark(self) -> SparkSession:
        return self.launcher.spark


@dataclass(frozen=True)
class LiveJob:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


def dead_letters(site: Site) -> LiveJob:
    job = DeadLetterTable(site.spark, site.out_dir)
    return LiveJob(job.start(site.messages, site.launcher), job.by_hour)


def clean_events(site: Site) -> LiveJob:
    job = Deduplicator(site.spark, site.out_dir)
    return LiveJob(
        job.start(decode_events(site.messages), site.launcher), job.clean.read
    )


def sessions(site: Site) -> LiveJob:
    table = summaries.open_session_table(site.spark, f"{site.out_dir}/sessions")
    session_updates = summaries.as_sessions(decode_events(site.messages))
    return LiveJob(
        upsert_batches(session_updates, table, site.launcher, "sessions"), table.read
    )


def sliding_bursts(site: Site) -> LiveJob:
    table = ParquetTable(site.spark, f"{site.out_dir}/sliding_bursts", ALERTS.columns)
    query = start_sliding_bursts(
        decode_action(site.messages, LOGIN_FAIL), table, site.launcher, site.policy
    )
    return LiveJob(query, lambda: deduplicate_by_max_count(table.read(), ALERTS.key))


def port_sweeps(site: Site) -> LiveJob:
    table = ParquetTable(site.spark, f"{site.out_dir}/port_sweeps", PORT_SWEEP_SCHEMA)
    events = site.policy.trusted(decode_events(site.messages))
    query = start_port_sweeps(events, table, site.launcher, site.policy.windowing)
    return LiveJob(
        query, lambda: deduplicate_by_max_count(table.read(), [*WINDOW_SCHEMA, "ip"])
    )


def scan_then_login(site: Site) -> LiveJob:
    job = ScanLoginCorrelator(site.spark, site.out_dir)
    return LiveJob(
        job.start(decode_events(site.messages), site.launcher), job.matches.read
    )


def notifications(site: Site) -> LiveJob:
    job = Notifier(site.spark, f"{site.out_dir}/notifier", policy=site.policy)
    return LiveJob(
        job.start(decode_events(site.messages), site.blacklist, site.launcher), job.read
    )


COMPANION_JOBS = {
    start_job.__name__: start_job
    for start_job in (
        dead_letters,
        clean_events,
        sessions,
        sliding_bursts,
        port_sweeps,
        scan_then_login,
        notifications,
    )
}
