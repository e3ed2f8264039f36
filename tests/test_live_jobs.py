"""Test streaming jobs that accept arbitrarily late data: any arrival order must produce the batch result."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from doorward.functions.times import plus_seconds
from doorward.operators.changelog import deduplicate_by_max_count
from doorward.operators.events import decode_events
from doorward.plans.blacklists.updates import StoredBlacklist
from doorward.schemas import (
    ALERTS,
    BLACKLIST_UPDATE_SCHEMA,
    EVENT_COUNTS,
    MESSAGE_SCHEMA,
)
from doorward.sources.catalog import create_literal_dataframe, read_table
from doorward.sources.serving import ServingTable
from doorward.sources.topic import MessageFolder
from doorward.streaming import summaries
from doorward.streaming.dead_letters import DeadLetterTable
from doorward.streaming.dedup import DEDUP_KEY_SCHEMA, Deduplicator
from doorward.streaming.listings import BlacklistMonitor
from doorward.streaming.memory import EventStateStore
from doorward.streaming.notifications import Notifier, find_affected_days
from doorward.streaming.reconnaissance import (
    OBSERVATION_SCHEMA,
    ScanLoginCorrelator,
    match_logins_to_scans,
)
from doorward.streaming.runtime import Launcher, await_all, feed
from doorward.streaming.sinks import upsert_batches
from tests.compare import get_query_plan, rows
from tests.samples import (
    DAY,
    HOUR,
    TICK,
    at,
    make_blacklist_df,
    event,
    make_events_df,
    message_row,
    make_messages_df,
    aware_timestamp,
)


class RetryingLauncher(Launcher):
    """Write every micro-batch twice to simulate a retry after a crash between write and commit."""

    def sink_batches(self, stream, name, write, *tables):
        def write_twice(batch_df, batch_id):
            checkpointed_df = batch_df.checkpoint()
            write(checkpointed_df, batch_id)
            write(checkpointed_df, batch_id)

        return super().sink_batches(stream, name, write_twice, *tables)


def make_upsert_job(table, to_changes):
    def start(events, launcher):
        return upsert_batches(to_changes(events), table, launcher, "job")

    return SimpleNamespace(start=start, read=table.read)


def counters(spark, data_dir, folder):
    table = summaries.open_counter_table(spark, folder)
    existing_counts = read_table(spark, data_dir, "event_counts").select(
        *EVENT_COUNTS.columns
    )
    table.initialize(deduplicate_by_max_count(existing_counts, EVENT_COUNTS.key))
    return make_upsert_job(table, summaries.as_counters)


def registry(spark, data_dir, folder):
    table = summaries.open_registry_table(spark, folder)
    table.initialize(
        summaries.to_registry_entries(
            read_table(spark, data_dir, "event_archive"), is_new=False
        )
    )
    return make_upsert_job(
        table, lambda events: summaries.to_registry_entries(events, is_new=True)
    )


def sessions(spark, data_dir, folder):
    return make_upsert_job(
        summaries.open_session_table(spark, folder), summaries.as_sessions
    )


def clean_events(spark, data_dir, folder):
    job = Deduplicator(spark, folder)
    return SimpleNamespace(start=job.start, read=job.clean.read)


def scans_then_logins(spark, data_dir, folder):
    job = ScanLoginCorrelator(spark, folder)
    return SimpleNamespace(start=job.start, read=job.matches.read)


def notifications(spark, data_dir, folder):
    job = Notifier(spark, folder)
    blacklist = read_table(spark, data_dir, "blacklist")
    return SimpleNamespace(
        start=lambda events, launcher: job.start(events, blacklist, launcher),
        read=job.read,
    )


def dead_letters(spark, data_dir, folder):
    job = DeadLetterTable(spark, folder)
    return SimpleNamespace(
        start=lambda events, launcher: job.start(
            events[list(MESSAGE_SCHEMA)], launcher
        ),
        read=job.by_hour,
    )


JOBS = {
    "stream_dead_letters": dead_letters,
    "stream_counter_upsert": counters,
    "stream_ip_registry": registry,
    "stream_ip_sessions": sessions,
    "stream_dedup_events": clean_events,
    "stream_scan_then_login": scans_then_logins,
    "stream_alert_cooldown": notifications,
}


def test_notification_is_written_once_and_retracted_only_for_earlier_alert(
    spark, folder
):
    source = MessageFolder(spark, f"{folder}/inbox")
    job = Notifier(spark, folder)
    for times in ([300, 1500], [1530, 2100], [0]):
        source.deliver(
            make_messages_df(spark, [message_row(time, "bad") for time in times])
        )
        launcher = Launcher.for_backlog(spark, f"{folder}/state")
        await_all(
            job.start(
                decode_events(source.stream()),
                make_blacklist_df(spark, "bad"),
                launcher,
            )
        )
    assert rows(
        job.revisions.read(), "window_start", "suppressed", "withdrawn", "revision"
    ) == [
        (at(0), 1, False, 2),
        (at(300), 0, True, 2),
        (at(1500), 1, False, 1),
        (at(2100), 0, False, 1),
    ]


def test_notifier_recomputes_only_affected_days_without_streaming_state(spark, folder):
    assert find_affected_days([0, 5, 6, 7, 8, 9, 11, 400], changed=[0, 8], reach=1) == {
        0: 0,
        7: 7,
        8: 7,
        9: 7,
    }
    source = MessageFolder(spark, f"{folder}/inbox")
    job = Notifier(spark, folder)
    for times in (
        [-DAY - 300, -DAY, 300, 600],
        [-aware_timestamp(0).timestamp() + 30, -30],
    ):
        source.deliver(
            make_messages_df(spark, [message_row(time, "bad") for time in times])
        )
        query = job.start(
            decode_events(source.stream()),
            ["bad"],
            Launcher.for_backlog(spark, f"{folder}/state"),
        )
        await_all(query)
    assert not query.lastProgress["stateOperators"]
    assert rows(job.read(), "window_start", "suppressed")[1:] == [
        (at(-DAY - 300), 1),
        (at(-30), 1),
        (at(600), 0),
    ]


def test_running_job_applies_blacklist_updates_and_increments_open_windows(
    spark, folder
):
    source = MessageFolder(spark, f"{folder}/inbox")
    blacklist = StoredBlacklist(spark, folder)
    blacklist.initialize(make_blacklist_df(spark, "stays", "goes"))

    def deliver_batches():
        for seconds, updates in (
            (1, []),
            (2, [(1, "goes", "remove", at(2)), (2, "comes", "add", at(2))]),
        ):
            blacklist.apply(
                create_literal_dataframe(spark, updates, BLACKLIST_UPDATE_SCHEMA)
            )
            yield source.deliver(
                make_messages_df(
                    spark,
                    [message_row(seconds, ip) for ip in ("stays", "goes", "comes")],
                )
            )

    job = BlacklistMonitor(
        spark, folder, blacklist, served=ServingTable(spark, folder, ALERTS)
    )
    feed(
        deliver_batches(),
        job.start(
            decode_events(source.stream()), RetryingLauncher(spark, f"{folder}/state")
        ),
    )
    assert rows(job.alerts.read(), "ip", "count") == [
        ("comes", 1),
        ("goes", 1),
        ("stays", 2),
    ]
    assert rows(job.served.read(), "ip", "count") == [
        ("comes", 1),
        ("goes", 1),
        ("stays", 1),
        ("stays", 2),
    ]


def test_blacklist_updates_apply_from_their_effective_time(job):
    added_at = {
        "before": -DAY,
        "first half": HOUR,
        "second half": 4 * HOUR,
        "after": DAY,
    }
    updates = [
        (update_id, ip, "add", at(seconds))
        for update_id, (ip, seconds) in enumerate(added_at.items())
    ]
    messages = [
        message_row(seconds + delta, ip, received=min(max(seconds, 0), 5 * HOUR))
        for ip, seconds in added_at.items()
        for delta in (-TICK, 0, 1)
    ]
    alerts = job(
        "stream_changing_blacklist",
        topic_messages=[
            *messages,
            message_row(HOUR - 1, "cleared", received=4 * HOUR),
            message_row(HOUR, "cleared"),
        ],
        blacklist=[("cleared", None)],
        blacklist_updates=updates[:2],
        live_blacklist_updates=[*updates[2:], (9, "cleared", "remove", at(HOUR))],
    )
    expected = [
        ("cleared", at(HOUR - 30), 1),
        *((ip, at(seconds), 2) for ip, seconds in added_at.items()),
    ]
    assert rows(alerts, "ip", "window_start", "count") == sorted(expected)


def test_late_arriving_scan_matches_login_in_next_hour(spark, folder):
    source = MessageFolder(spark, f"{folder}/inbox")
    job = ScanLoginCorrelator(spark, folder)
    scans = [message_row(time, action="port_scan") for time in (-300.5, -300, -1)]
    for batch in ([message_row(300, action="login_ok")], scans):
        source.deliver(make_messages_df(spark, batch))
        await_all(
            job.start(
                decode_events(source.stream()),
                Launcher.for_backlog(spark, f"{folder}/state"),
            )
        )
    assert rows(job.matches.read(), "login_at", "scans", "last_scan_at") == [
        (at(300), 2, at(-1))
    ]


def history(spark, num_events: int):
    """Generate port scans from distinct IPs, spread over the two days before the base timestamp."""
    event_time = F.timestamp_seconds(
        aware_timestamp(0).timestamp() - F.col("id") * 7919 % (2 * DAY)
    )
    columns = [
        F.lit(0),
        "id",
        F.col("id").cast("string"),
        F.lit(22),
        F.lit("port_scan"),
        event_time,
    ]
    return spark.range(num_events).select(*columns).toDF(*OBSERVATION_SCHEMA)


@pytest.mark.parametrize("size", [5_000, 50_000])
def test_batch_shuffle_size_is_independent_of_history_size(
    spark, folder, monkeypatch, size
):
    late_events = history(spark, 200)
    logins = late_events.withColumns(
        {"action": F.lit("login_ok"), "event_time": plus_seconds("event_time", 1)}
    )
    dedup = Deduplicator(spark, folder)
    correlator = ScanLoginCorrelator(spark, folder)
    dedup.clean.append(history(spark, size), "history")
    correlator.sightings.append(history(spark, size).union(logins), "history")
    original_recall = EventStateStore.recall
    lookup_results = []

    def spy_on_recall(*args, **kwargs):
        lookup_results.append(original_recall(*args, **kwargs))
        return lookup_results[-1]

    monkeypatch.setattr(EventStateStore, "recall", spy_on_recall)
    assert (
        dedup.unseen(late_events.union(logins).select(*DEDUP_KEY_SCHEMA)).count() == 200
    )
    assert match_logins_to_scans(*correlator.affected_by(logins)).count() == 200
    # History is read only through these state lookups, and their plans must not contain a shuffle.
    assert [
        (events.count(), ") Exchange" in get_query_plan(events))
        for events in lookup_results
    ] == [(200, False), (400, False)]


def test_state_store_reads_only_requested_day_partitions(spark, folder):
    state_store = EventStateStore(spark, folder, {"event_time": "timestamp"})
    state_store.append(
        make_events_df(
            spark, [event(time) for time in (-DAY - 1, -61, -1, 0, 60, DAY)]
        ),
        "all",
    )
    result = state_store.recall(
        make_events_df(spark, [event(-60), event(59)]).select(
            state_store.slot.alias("slot")
        )
    )
    assert rows(result) == [(at(-1),), (at(0),)]
    assert len(result.inputFiles()) == 2 and "In(slot" in get_query_plan(result)
