"""Validate sketch-based estimates against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from doorward.operators.bloom import build_filter, filter_definitely_absent
from doorward.plans.messages.queries import approx_delay_quantiles
from doorward.plans.sketches import addresses, queries
from doorward.schemas import ACTIONS
from tests.compare import rows, get_reference_rows


def test_daily_and_weekly_unique_ip_estimates_are_within_five_percent(spark, data_dir):
    ips_by_day = defaultdict(list)
    for event in get_reference_rows("attributable_events", data_dir):
        ips_by_day[event["event_time"].date()].append(event["ip"])
    estimates = rows(queries.approx_unique_ips_rolling(spark, data_dir))
    assert [(day, count) for day, count, _, _ in estimates] == sorted(
        (day, len(ips)) for day, ips in ips_by_day.items()
    )
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_ips = {
            ip
            for days_ago in range(7)
            for ip in ips_by_day.get(day - timedelta(days_ago), [])
        }
        assert daily_estimate == pytest.approx(
            len(set(ips_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_ips), rel=0.05, abs=2)


def test_daily_sketch_stays_small_with_one_million_ips(spark):
    events_df = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("ip"), F.now().alias("event_time")
    )
    sketches_df = addresses.build_daily_sketches(events_df)
    ((size_bytes, estimate),) = rows(
        sketches_df.select(F.length("sketch"), F.hll_sketch_estimate("sketch"))
    )
    assert size_bytes < 20_000
    assert estimate == pytest.approx(1_000_000, rel=0.02)


def test_all_heavy_hitters_are_reported_within_error_bounds(spark, data_dir):
    events = [
        e
        for e in get_reference_rows("archived_events", data_dir)
        if e["ip"] is not None and e["action"] in ACTIONS
    ]
    totals = Counter(e["action"] for e in events)
    counts = Counter((e["action"], e["ip"]) for e in events)
    reported = rows(queries.approx_heavy_hitter_ips(spark, data_dir))
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= {row[:2] for row in reported}
    for action, ip, estimate, total in reported:
        assert total == totals[action]
        assert counts[action, ip] >= 0.004 * total
        assert abs(estimate - counts[action, ip]) <= 0.001 * total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    ip = (
        F.when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .otherwise(F.col("id").cast("string"))
    )
    events_df = spark.range(1_000_000).select(
        ip.alias("ip"), F.lit("connect").alias("action")
    )
    assert rows(addresses.find_heavy_hitters(events_df), "ip", "estimate") == [
        ("just in", pytest.approx(5000, abs=1000))
    ]


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for message in get_reference_rows("decoded_log", data_dir):
        if message["event_time"] is not None:
            hour = message["received_at"].replace(minute=0, second=0, microsecond=0)
            delay = (
                message["received_at"] - message["event_time"]
            ) // timedelta.resolution
            delays[message["msg_partition"], hour].append(delay)
    estimates = rows(approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(delays)
    for partition, hour, count, *quantiles, max_delay in estimates:
        sorted_delays = sorted(delays[partition, hour])
        assert (count, max_delay, quantiles) == (
            len(sorted_delays),
            sorted_delays[-1],
            sorted(quantiles),
        )
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                value
                in sorted_delays[
                    max(math.floor((q - 0.005) * count) - 1, 0) : math.ceil(
                        (q + 0.005) * count
                    )
                ]
            )


def test_unseen_ips_exclude_known_ips_and_have_low_miss_rate(spark, data_dir):
    known_ips = {
        event["ip"] for event in get_reference_rows("archived_events", data_dir)
    } | {None}
    arrival_times = defaultdict(list)
    for message in get_reference_rows("decoded_log", data_dir):
        arrival_times[message["ip"]].append(message["received_at"])
    expected = {
        (ip, len(times), min(times))
        for ip, times in arrival_times.items()
        if ip not in known_ips
    }
    reported = rows(queries.approx_unseen_ips(spark, data_dir))
    assert set(reported) <= expected
    assert 0 <= len(expected) - len(reported) <= max(2, 0.02 * len(expected))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_filter(spark.range(200_000), "id")
    absent_df = filter_definitely_absent(spark.range(400_000), "id", bloom_filter)
    ((min_id, count),) = rows(absent_df.agg(F.min("id"), F.count("*")))
    assert min_id >= 200_000
    assert count >= 0.999 * 200_000
    assert bloom_filter.count() * 64 < 4 * 200_000
