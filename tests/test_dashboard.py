from datetime import UTC, datetime

import pytest

from doorward.operators.changelog import latest_per_window
from doorward.plans.dashboard import panels, refresh
from doorward.plans.dashboard.panels import TimeRange
from doorward.plans.dashboard.shaping import pivot_series, with_status_band
from doorward.schemas import EVENT_COUNTS
from tests.compare import records, rows
from tests.samples import (
    alert_row,
    make_alerts_df,
    at,
    counter_row,
    make_counters_df,
    aware_timestamp,
)

FIRST_HOUR = TimeRange(aware_timestamp(0), aware_timestamp(3600))


def test_time_range_is_inclusive_and_excludes_null_timestamps(spark):
    alerts = make_alerts_df(
        spark,
        [
            alert_row(0, created=created)
            for created in (-1e-6, 0, 3600, 3600.000001, None)
        ],
    )
    assert rows(panels.total_alerts(alerts, FIRST_HOUR)) == [(2, "green")]


def test_tiles_filter_by_insertion_time_and_chart_by_window_start(spark):
    alerts = make_alerts_df(
        spark,
        [alert_row(-30, severity="critical", created=40), alert_row(3600, created=40)],
    )
    assert rows(panels.critical_alerts(alerts, FIRST_HOUR)) == [(1, "orange")]
    assert rows(panels.alerts_over_time(alerts, FIRST_HOUR)) == [
        (at(3600), "medium", 1)
    ]


def test_status_band_thresholds_are_inclusive(spark):
    values = spark.range(60).filter("id IN (9, 10, 49, 50)")
    banded = with_status_band(values, "id", panels.TOTAL_ALERTS_THRESHOLDS)
    assert [status for _, status in rows(banded)] == [
        "green",
        "yellow",
        "yellow",
        "red",
    ]


@pytest.mark.parametrize(("ranked", "worst"), [(False, "medium"), (True, "high")])
def test_top_ips_compares_severities_lexicographically_unless_ranked(
    spark, ranked, worst
):
    alerts = make_alerts_df(
        spark, [alert_row(0, severity="medium"), alert_row(0, severity="high")]
    )
    assert rows(panels.top_ips(alerts, FIRST_HOUR, ranked=ranked), "max_severity") == [
        (worst,)
    ]


def test_panel_rows_are_sorted_in_display_order(spark):
    alerts = make_alerts_df(
        spark,
        [
            alert_row(60, "c", severity="low"),
            alert_row(30, "b"),
            alert_row(0, "a"),
            alert_row(90, "c"),
        ],
    )
    counts = make_counters_df(spark, [counter_row(30, "x", 1), counter_row(0, "y", 5)])

    def get_first_column(panel):
        return [next(iter(record.values())) for record in records(panel)]

    assert get_first_column(panels.top_ips(alerts, FIRST_HOUR, k=2)) == ["c", "a"]
    assert get_first_column(panels.recent_alerts(alerts, FIRST_HOUR, k=2)) == [
        at(90),
        at(60),
    ]
    assert get_first_column(panels.alerts_by_severity(alerts, FIRST_HOUR)) == [
        "medium",
        "low",
    ]
    assert get_first_column(panels.alerts_over_time(alerts, FIRST_HOUR)) == [
        at(0),
        at(30),
        at(60),
        at(90),
    ]
    assert get_first_column(panels.events_over_time(counts, FIRST_HOUR)) == [
        at(0),
        at(30),
    ]
    assert get_first_column(panels.event_volume_by_action(counts, FIRST_HOUR)) == [
        "y",
        "x",
    ]


def test_running_totals_are_summed_unless_deduplicated_first(spark):
    counts = make_counters_df(
        spark,
        [counter_row(0, count=6), counter_row(0, count=11), counter_row(0, count=11)],
    )
    assert rows(panels.total_events(counts, FIRST_HOUR)) == [(28,)]
    assert rows(
        panels.total_events(latest_per_window(counts, EVENT_COUNTS), FIRST_HOUR)
    ) == [(11,)]


def test_pivot_series_returns_null_for_missing_points_and_preserves_zeros(spark):
    points = make_counters_df(
        spark,
        [counter_row(0, "x", 0), counter_row(0, "odd", 2), counter_row(0, None, 3)],
    )
    assert rows(
        pivot_series(points, "window_start", "action", "count", ["x", "y"])
    ) == [(at(0), 0, None, 5)]


def test_refresh_defaults_to_last_hour(spark):
    now = (datetime.now(UTC) - aware_timestamp(0)).total_seconds()
    alerts = make_alerts_df(spark, [alert_row(now - 60), alert_row(now - 3700)])
    panels_by_name = refresh.refresh_panels(alerts, make_counters_df(spark, []))
    assert len(panels_by_name) == 10
    assert rows(panels_by_name["total_alerts"]) == [(1, "green")]
    assert rows(panels_by_name["total_events"]) == [(None,)]


def test_tile_history_counts_distinct_ips_across_overlapping_alerts(spark):
    alerts = make_alerts_df(
        spark, [alert_row(0), alert_row(15, severity="critical"), alert_row(45, "b")]
    )
    assert rows(
        refresh.compute_tile_history(alerts, refresh_seconds=30, range_seconds=60)
    ) == [
        (at(0), 1, 0, 1),
        (at(30), 2, 1, 1),
        (at(60), 3, 1, 2),
        (at(90), 1, 0, 1),
    ]
