"""Tests for scheduled jobs that refresh their tables incrementally."""

from datetime import date

from doorward.plans.counters.queries import rollup_counts_hourly
from doorward.plans.history.queries import backfill_counts_merge
from doorward.plans.sketches.queries import approx_unique_ips_rolling
from tests.compare import rows
from tests.samples import at, counter_row, event, aware_timestamp

HOUR, DAY = 3600, 86_400


def test_rollup_recomputes_full_hours_from_start_time_and_keeps_earlier_hours(
    spark, tables, folder
):
    rollup_counts_hourly(
        spark,
        tables(event_counts=[counter_row(-HOUR), counter_row(0), counter_row(HOUR)]),
        folder,
    )
    updated_dir = tables(
        event_counts=[
            counter_row(-HOUR, count=9),
            counter_row(0, count=2),
            counter_row(60, count=3),
        ]
    )
    assert rows(
        rollup_counts_hourly(spark, updated_dir, folder, aware_timestamp(45)),
        "hour_start",
        "total",
    ) == [
        (at(-HOUR), 1),
        (at(0), 5),
    ]


def test_weekly_estimate_uses_stored_sketches_after_events_are_deleted(
    spark, tables, folder
):
    approx_unique_ips_rolling(
        spark,
        tables(event_archive=[event(-DAY, "a"), event(-DAY, "b"), event(1, "b")]),
        folder,
    )
    updated_dir = tables(event_archive=[event(1, "b"), event(HOUR, "c")])
    assert rows(
        approx_unique_ips_rolling(spark, updated_dir, folder, aware_timestamp(HOUR))
    ) == [
        (date(2025, 3, 30), 2, 2, 2),
        (date(2025, 3, 31), 2, 2, 3),
    ]


def test_backfill_changes_only_windows_in_range(spark, tables, folder):
    existing_counters = [counter_row(0, "login_fail"), counter_row(30, "login_fail")]
    data_dir = tables(
        event_counts=existing_counters,
        event_archive=[event(time) for time in (0, 30, 60, 90)] * 2,
    )
    merged = backfill_counts_merge(
        spark, data_dir, folder, aware_timestamp(30), aware_timestamp(60)
    )
    assert rows(merged, "window_start", "count", "outcome") == [
        (at(0), 1, "kept"),
        (at(30), 2, "updated"),
        (at(60), 2, "inserted"),
    ]
