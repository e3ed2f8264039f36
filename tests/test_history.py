from pathlib import Path

import pytest

from doorward.plans.blacklists.updates import StoredBlacklist
from doorward.plans.history import archive, queries
from doorward.plans.history.replay import ArchiveReplay
from doorward.plans.history.retention import TieredArchive
from doorward.schemas import BLACKLIST_UPDATE_SCHEMA, EVENT_SCHEMA, EVENT_COUNTS
from doorward.sources.catalog import create_literal_dataframe, read_table
from doorward.sources.serving import ServingTable
from tests.compare import assert_results_equal, rows, run_reference_query
from tests.samples import (
    DAY,
    TICK,
    TODAY,
    YESTERDAY,
    at,
    make_blacklist_df,
    counter_row,
    make_counters_df,
    event,
    make_events_df,
    aware_timestamp,
)


def test_partition_archive_by_day_is_idempotent(spark, data_dir, folder):
    for _ in range(2):
        daily_stats = queries.partition_archive_by_day(spark, data_dir, folder)
    assert_results_equal(
        daily_stats.drop("file_count"), run_reference_query("archive_days", data_dir)
    )
    history = archive.daily_history(spark, f"{folder}/daily_history")
    assert_results_equal(
        history.read().select(*EVENT_SCHEMA),
        run_reference_query("archived_events", data_dir),
    )
    for date, file_count in rows(daily_stats, "event_date", "file_count"):
        assert file_count == len(
            list(Path(history.generation().path).glob(f"*/event_date={date}/*.parquet"))
        )


def test_incomplete_copy_is_not_published(spark, folder, monkeypatch):
    history = archive.daily_history(spark, folder)
    original_stage = history.stage
    monkeypatch.setattr(
        history, "stage", lambda events: original_stage(events.filter("ip = 'a'"))
    )
    with pytest.raises(RuntimeError, match="but the archive"):
        archive.partition_by_day(
            make_events_df(spark, [event(0, "a"), event(0, "b")]), history
        )
    assert history.is_new()


def test_range_replay_rebuilds_full_windows_and_preserves_other_rows(spark, folder):
    events = make_events_df(
        spark, [event(time) for time in (-DAY, -1, 0, 20, 59.999999, 60, None)]
    )
    archive.partition_by_day(events, archive.daily_history(spark, f"{folder}/history"))
    table = ServingTable(spark, folder, EVENT_COUNTS)
    table.initialize(
        make_counters_df(
            spark, [counter_row(start, "login_fail", 99) for start in (-30, 0, 60)]
        )
    )

    replay = ArchiveReplay(
        spark, f"{folder}/history", aware_timestamp(10), aware_timestamp(30)
    )
    replay.rebuild(table, replay.counts())
    assert rows(table.read(), "window_start", "count") == [
        (at(-30), 99),
        (at(0), 2),
        (at(30), 1),
        (at(60), 99),
    ]


def test_range_replay_preserves_quarantined_rows_outside_range(spark, folder):
    make_events_df(spark, [event(0, action=None)]).write.parquet(f"{folder}/archive")
    table = ServingTable(spark, folder, EVENT_COUNTS)
    table.append(
        make_counters_df(
            spark, [counter_row(start, None, 99) for start in (-30, 0)]
        ).drop("id")
    )

    replay = ArchiveReplay(spark, f"{folder}/archive", aware_timestamp(0))
    replay.rebuild(table, replay.counts())
    assert rows(table.quarantine.read(), "window_start", "count") == [
        (at(-30), 99),
        (at(0), 1),
    ]


def test_replayed_and_quarantined_counts_reconcile_with_timestamped_events(
    spark, awkward_dir, folder
):
    for _ in range(2):
        accepted = queries.replay_archive_counts(spark, awkward_dir, folder)
    quarantined = ServingTable(spark, folder, EVENT_COUNTS).quarantine.read()
    timestamped_count = (
        read_table(spark, awkward_dir, "event_archive")
        .filter("event_time IS NOT NULL")
        .count()
    )
    assert quarantined.count() > 0
    assert (
        sum(count for (count,) in rows(accepted, "count") + rows(quarantined, "count"))
        == timestamped_count
    )


def test_alert_backfill_is_idempotent(spark, awkward_dir, folder):
    for _ in range(2):
        merged = queries.backfill_alerts_merge(spark, awkward_dir, folder)
    assert_results_equal(
        merged, run_reference_query("backfill_alerts_merge", awkward_dir)
    )


def test_late_arriving_blacklist_add_does_not_override_newer_removal(spark, folder):
    blacklist = StoredBlacklist(spark, folder)
    blacklist.initialize(make_blacklist_df(spark, "stays", "goes"))
    newer = [
        (1, "goes", "remove", at(9)),
        (2, "comes", "add", at(9)),
        (3, "stays", "REMOVE", at(9)),
    ]
    older = [(4, "goes", "add", at(5)), (5, "comes", "remove", at(5))]
    for updates in (newer, older, newer):
        blacklist.apply(
            create_literal_dataframe(spark, updates, BLACKLIST_UPDATE_SCHEMA)
        )
    assert rows(blacklist.read()) == [
        ("comes", 2, at(9), False),
        ("stays", None, None, True),
    ]
    assert rows(blacklist.quarantine.read(), "update_id", "reason") == [
        (3, "unknown_op")
    ]


def test_expiry_recovers_from_interrupted_run_without_rewriting_later_partitions(
    spark, folder, monkeypatch
):
    tiers = TieredArchive(spark, folder)
    tiers.initialize(
        make_events_df(
            spark, [event(time) for time in (None, -1, 5, 5, 20 - TICK, 20, DAY)]
        )
    )
    latest_partition = max(tiers.raw.folders().items())
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(tiers.raw, "overwrite", lambda *_: 1 / 0)
        tiers.expire(aware_timestamp(10))
    for _ in range(2):
        tiers.expire(aware_timestamp(20))
    assert rows(
        tiers.describe(), "tier", "day", "events", "first_seen", "last_seen"
    ) == [
        ("raw", None, 1, None, None),
        ("raw", TODAY, 1, at(20), at(20)),
        ("raw", at(DAY).date(), 1, at(DAY), at(DAY)),
        ("summary", YESTERDAY, 1, at(-1), at(-1)),
        ("summary", TODAY, 3, at(5), at(20 - TICK)),
    ]
    assert max(tiers.raw.folders().items()) == latest_partition


def test_range_backfill_rewrites_only_affected_partitions(spark, tables, folder):
    data_dir = tables(
        event_counts=[counter_row(-DAY), counter_row(0)],
        event_archive=[event(-DAY), event(0)],
    )
    files_before = set(
        queries.backfill_counts_merge(spark, data_dir, folder).inputFiles()
    )
    files_after = set(
        queries.backfill_counts_merge(
            spark, data_dir, folder, aware_timestamp(0), aware_timestamp(60)
        ).inputFiles()
    )
    assert len(files_before & files_after) == len(files_after - files_before) == 1
