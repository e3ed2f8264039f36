"""Check that streaming task memory does not accumulate across state partitions."""

import json

import pytest
from pyspark.sql import functions as F

from doorward.session import applied_settings
from tests.samples import message_row

STATE_PARTITIONS = 16


@pytest.fixture
def peak_memory(spark, tmp_path_factory):
    """Return a function that runs a workload and reads its peak task execution memory from the Spark event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure(workload) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            workload()
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        return max(
            event["Task Metrics"]["Peak Execution Memory"]
            for event in events
            if "Task Metrics" in event
        )

    return measure


@pytest.mark.parametrize(
    "name",
    [
        "detection_service",
        "stream_failed_login_bursts",
        "detection_service_restart",
        "stream_action_counts",
        "stream_blacklist_alerts",
        "stream_health_report",
        "live_dashboard",
    ],
)
def test_tasks_do_not_allocate_a_sort_buffer_per_state_partition(
    spark, job, peak_memory, name
):
    bursts = [
        message_row(30 * window, "bad") for window in range(100) for _ in range(6)
    ]
    single_sort_peak = peak_memory(
        spark.range(0, 9, 1, 1).sortWithinPartitions(F.desc("id")).collect
    )
    with applied_settings(
        spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        job_peak = peak_memory(
            lambda: job(
                name, topic_messages=bursts, blacklist=[("bad", None)]
            ).collect()
        )
    assert job_peak / single_sort_peak < STATE_PARTITIONS / 2
