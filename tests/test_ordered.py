"""Compare chunked operators with plain Python, using narrow chunks so most rows fall on a chunk boundary."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from doorward.jobs import all_queries
from doorward.operators.distinct import distinct_in_windows
from doorward.operators.ordered import (
    CHUNK_ROWS_SETTING,
    exact_percentiles,
    assign_overlapping_chunks,
    with_preceding_aggregates,
    with_percentile,
    with_previous,
    with_run_start,
)
from doorward.operators.periods import (
    Period,
    count_in_periods,
    count_between_boundaries,
)
from doorward.operators.throttle import throttle
from doorward.plans.messages.delivery import find_offset_gaps
from doorward.schemas import WINDOW_SCHEMA
from doorward.session import default_settings
from doorward.sources.catalog import create_literal_dataframe, read_table
from tests.compare import assert_results_equal, rows, run_reference_query
from tests.samples import at, event, make_events_df

POINT_SCHEMA = {"key": "string", "position": "bigint", "value": "bigint"}


@pytest.fixture
def points():
    rng = Random(7)
    return [
        (rng.choice("aaab"), rng.randint(-60, 60), rng.choice([None, -3, 1, 5, 9]))
        for _ in range(150)
    ]


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_preceding_aggregates_include_only_strictly_earlier_rows(
    spark, points, chunk_width
):
    result = with_preceding_aggregates(
        create_literal_dataframe(spark, points, POINT_SCHEMA),
        ["key"],
        "position",
        sums={"total": "value"},
        maxima={"peak": "value"},
        chunk_width=chunk_width,
    )
    expected = []
    for key, position, value in points:
        preceding_values = [
            v for k, p, v in points if k == key and p < position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
            )
        )
    assert Counter(rows(result)) == Counter(expected)


@pytest.mark.parametrize("chunk_width", [1, 7, 1000])
def test_with_previous_finds_previous_row_across_chunks(spark, points, chunk_width):
    distinct_points = sorted({(key, position, 0) for key, position, _ in points})
    result = with_previous(
        create_literal_dataframe(spark, distinct_points, POINT_SCHEMA),
        ["key"],
        ["position"],
        chunk_width,
    )
    assert rows(result, "key", "position", "previous.position") == [
        (
            key,
            position,
            max(
                (p for k, p, _ in distinct_points if k == key and p < position),
                default=None,
            ),
        )
        for key, position, _ in distinct_points
    ]


def test_running_total_of_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(80_000).select(
        F.lit("hot").alias("key"),
        F.col("id").alias("position"),
        F.lit(1).alias("value"),
    )
    totals = with_preceding_aggregates(
        skewed_df, ["key"], "position", sums={"total": "value"}, chunk_width=100
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = rows(
            totals.filter("total = position").groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(size for (size,) in partition_sizes) == 80_000
    assert max(partition_sizes) < (15_000,)


def test_oversized_chunk_is_spread_across_partitions(spark):
    skewed_df = (
        spark.range(80_000).select(F.lit("hot"), "id", F.lit(1)).toDF(*POINT_SCHEMA)
    )
    with default_settings(
        spark,
        {
            CHUNK_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        totals = with_preceding_aggregates(
            skewed_df, ["key"], "position", sums={"total": "value"}
        ).filter("total = position")
        lagged_df = with_previous(skewed_df, ["key"], ["position"]).filter(
            "coalesce(previous.position, -1) = position - 1"
        )
        for correct_df in (totals, lagged_df):
            partition_sizes = [
                size
                for (size,) in rows(
                    correct_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            ]
            assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize(
    "name",
    [
        "rolling_failed_login_bursts",
        "login_success_after_failures",
        "action_sequence_surprise",
        "beaconing_ips",
    ],
)
def test_query_matches_reference_when_chunks_exceed_row_limit(spark, awkward_dir, name):
    with default_settings(spark, {CHUNK_ROWS_SETTING: "3"}):
        assert_results_equal(
            all_queries()[name](spark, awkward_dir),
            run_reference_query(name, awkward_dir),
        )


@pytest.mark.parametrize(
    ("reach", "chunk_width"), [(0, 5), (3, 10), (10, 10), (25, 10)]
)
def test_overlapping_chunks_include_all_lookback_rows(spark, reach, chunk_width):
    assignments = rows(
        assign_overlapping_chunks(spark.range(-30, 30), "id", reach, chunk_width)
    )
    assert assignments == sorted(
        {
            (row, (row + offset) // chunk_width)
            for row in range(-30, 30)
            for offset in range(reach + 1)
        }
    )


def test_events_keep_exact_timestamps_only_in_slots_split_by_a_boundary(spark):
    events = make_events_df(spark, map(event, [1, 2, 31, 32, 32, 61, 62]))
    boundaries = make_events_df(spark, map(event, [32, 60])).select(
        "ip", F.unix_micros("event_time").alias("at")
    )
    counts = count_between_boundaries(
        events, boundaries, ["ip"], {"events": F.lit(True)}
    )
    assert rows(counts, F.timestamp_micros("at"), "events") == [
        (at(0), 2),
        (at(31), 1),
        (at(32), 2),
        (at(60), 2),
    ]


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_both_percentile_operators_use_nearest_rank(spark, points, percent):
    expected = []
    for key in "ab":
        values = sorted(position for k, position, _ in points if k == key)
        expected.append(
            (key, len(values), values[math.ceil(percent * len(values) / 100) - 1])
        )
    points_df = create_literal_dataframe(spark, points, POINT_SCHEMA)
    histogram = points_df.groupBy("key", "position").agg(F.count("*").alias("weight"))
    from_histogram = with_percentile(histogram, ["key"], "position", percent).select(
        "key", "total", "percentile"
    )
    assert rows(from_histogram.distinct()) == expected
    assert (
        rows(
            exact_percentiles(
                points_df, ["key"], "position", {"found": percent}, chunk_width=8
            )
        )
        == expected
    )


def test_new_run_starts_only_when_gap_after_latest_end_is_exceeded(spark):
    intervals = [(0, 100), (5, 6), (110, 111), (121.000001, 122)]
    intervals_df = create_literal_dataframe(
        spark,
        [(at(a), at(b)) for a, b in intervals],
        {"start": "timestamp", "end": "timestamp"},
    )
    runs = with_run_start(intervals_df, [], "start", "end", gap_seconds=10)
    assert [run_start for _, _, run_start in rows(runs)] == [
        at(0),
        at(0),
        at(0),
        at(121.000001),
    ]


def test_count_in_periods_handles_overlapping_unaligned_and_reversed_periods(spark):
    rng = Random(3)
    times = [
        rng.choice([0, 1e-6, 7, 29.999999]) + 30 * rng.randint(0, 40)
        for _ in range(400)
    ]
    periods = {(rng.choice(times), rng.choice(times)) for _ in range(80)}
    periods_df = create_literal_dataframe(
        spark,
        [(at(a), at(b)) for a, b in periods],
        {"start": "timestamp", "end": "timestamp"},
    )
    counts = count_in_periods(
        periods_df,
        make_events_df(spark, map(event, times)),
        [],
        {"events": Period(F.col("start"), F.col("end"))},
    )
    assert rows(counts) == sorted(
        (at(a), at(b), sum(a <= time < b for time in times)) for a, b in periods
    )


def test_distinct_counts_are_exact_for_overlapping_windows_of_any_length(spark):
    rng = Random(11)
    port_hits = [
        (rng.randint(-90, 400), rng.choice([None, *range(40)])) for _ in range(500)
    ]
    intervals = {
        (start, start + rng.choice([1, 4, 29, 30, 30, 60, 60, 239, 240, 900]))
        for start in range(-100, 300)
    }
    windows = create_literal_dataframe(
        spark,
        [("a", at(a), at(b)) for a, b in intervals] * 2,
        {"ip": "string", **WINDOW_SCHEMA},
    )
    events = make_events_df(
        spark,
        [event(time, port=port) for time, port in port_hits] + [event(1, "b", port=99)],
    )
    assert rows(
        distinct_in_windows(windows, events, ["ip"], "port", "ports")
    ) == sorted(
        (
            "a",
            at(a),
            at(b),
            len({port for time, port in port_hits if a <= time < b} - {None}),
        )
        for a, b in intervals
    )


def test_distinct_in_windows_avoids_join_explosion(spark):
    size = 60_000
    base_df = spark.range(size).withColumn("ip", F.lit("a"))
    window_bounds = [
        F.timestamp_micros(F.col("id") + micros).alias(column)
        for column, micros in zip(WINDOW_SCHEMA, (0, 60_000_000))
    ]
    events = base_df.select(
        "ip", F.col("id").alias("port"), F.timestamp_micros("id").alias("event_time")
    )
    counts = distinct_in_windows(
        base_df.select("ip", *window_bounds), events, ["ip"], "port", "ports"
    )
    assert (
        counts.filter(F.col("ports") == size - F.unix_micros("window_start")).count()
        == size
    )


@pytest.mark.parametrize(
    ("wait", "block_size"), [(1, 4), (5, 1), (5, 3), (5, 16), (20, 2880)]
)
def test_throttle_matches_sequential_scan_per_key(spark, points, wait, block_size):
    slots = sorted({(key, position, 0) for key, position, _ in points})
    expected = []
    for key, slot, _ in slots:
        if expected and expected[-1][0] == key and slot < expected[-1][1] + wait:
            expected[-1][2] += 1
        else:
            expected.append([key, slot, 0])
    result = throttle(
        create_literal_dataframe(spark, slots, POINT_SCHEMA),
        ["key"],
        "position",
        wait,
        block_size,
    )
    assert rows(result) == list(map(tuple, expected))


@pytest.mark.parametrize("block_size", [1, 16])
def test_offset_gaps_do_not_depend_on_block_size(spark, awkward_dir, block_size):
    gaps = find_offset_gaps(
        read_table(spark, awkward_dir, "topic_messages"), block_size
    )
    assert_results_equal(gaps, run_reference_query("topic_offset_gaps", awkward_dir))
