"""Tests for physical plan properties that affect performance at scale."""

import re
import threading
import time
from contextlib import ExitStack
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from doorward.jobs import all_queries
from doorward.operators import rules
from doorward.operators.events import decode_events, filter_plausible_time
from doorward.operators.lookup import BROADCAST_LIMIT_SETTING, lookup
from doorward.plans.history import archive
from doorward.plans.history.replay import ArchiveReplay
from doorward.session import default_settings, get_shared_dir, run_concurrently
from doorward.sources.catalog import read_table, table_path
from tests.compare import get_query_plan, rows
from tests.samples import event, make_events_df, aware_timestamp

QUERIES = all_queries()


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, recorded_dir):
    events = filter_plausible_time(
        decode_events(read_table(spark, recorded_dir, "topic_messages"))
    )
    assert (
        get_query_plan(rules.detect_failed_login_bursts(events)).count("from_json(")
        == 1
    )


def test_burst_rule_pushes_down_filter_and_shuffles_only_partial_counts(
    spark, recorded_dir
):
    plan = get_query_plan(
        rules.detect_failed_login_bursts(
            read_table(spark, recorded_dir, "event_archive")
        )
    )
    assert "EqualTo(action,login_fail)" in plan
    assert "ReadSchema: struct<ip:string,action:string,event_time:timestamp>" in plan
    assert "partial_count" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_replay_of_both_rules_scans_archive_once(spark, recorded_dir):
    replay = ArchiveReplay(spark, table_path(recorded_dir, "event_archive"))
    assert (
        get_query_plan(
            replay.alerts(read_table(spark, recorded_dir, "blacklist"))
        ).count("event_archive.parquet")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("total_alerts", "created_at"),
        ("top_ips", "created_at"),
        ("action_series", "window_start"),
    ],
)
def test_time_range_filter_is_pushed_down(spark, recorded_dir, name, column):
    assert f"GreaterThanOrEqual({column}," in get_query_plan(
        QUERIES[name](spark, recorded_dir)
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_ips", "TakeOrdered"),
        ("recent_alerts", "TakeOrdered"),
        ("daily_top_offenders", "20, Partial"),
    ],
)
def test_top_n_queries_apply_limit_per_partition(spark, recorded_dir, name, step):
    assert step in get_query_plan(QUERIES[name](spark, recorded_dir))


def test_range_read_of_daily_history_prunes_partitions(spark, folder):
    archive.partition_by_day(
        make_events_df(spark, [event(-1), event(0), event(None)]),
        archive.daily_history(spark, folder),
    )
    plan = get_query_plan(
        archive.read_archive(spark, folder, aware_timestamp(0), aware_timestamp(60))
    )
    assert re.search(r"PartitionFilters: .*event_date.*>= 2025-03-31", plan)
    assert "GreaterThanOrEqual(event_time," in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_broadcasts_below_size_limit_and_salts_above_it(spark, how):
    facts = spark.range(200).withColumn(
        "key", F.when(F.col("id") > 0, F.least(F.col("id") % 9, F.lit(5)))
    )
    lookup_df = spark.range(4, 8).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("note")
    )
    for limit, plan_fragment in [("10000", "BroadcastHashJoin"), ("1000", "_salt")]:
        with default_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            joined = lookup(facts, lookup_df, ["key"], how)
        assert plan_fragment in get_query_plan(joined)
        assert rows(joined) == rows(facts.join(lookup_df, ["key"], how))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.doorward.example": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("spark.doorward.example"),
        ) == ("8", "on")
    assert spark.conf.get("spark.doorward.example", None) is None


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.doorward.example"
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(spark, {config_key: "on"}))
        with default_settings(spark, {config_key: "on"}):
            first_context.close()
            assert spark.conf.get(config_key, None) == "on"
    assert spark.conf.get(config_key, None) is None


def test_run_concurrently_runs_jobs_in_parallel_and_preserves_result_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_rows(size):
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, [lambda: count_rows(3), lambda: count_rows(1)]) == [
        3,
        1,
    ]


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed
