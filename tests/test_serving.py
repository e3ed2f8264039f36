"""Tests for serving tables backed by Parquet or an embedded database (no network port required)."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from doorward.plans.serving.queries import (
    append_alerts_to_database,
    reload_serving_tables,
)
from doorward.schemas import ALERTS
from doorward.sources import database
from doorward.sources.database import DatabaseTable, get_configured_database
from doorward.sources.serving import LoadReport, ServingStore, reload_tables
from tests.compare import (
    assert_results_equal,
    rows,
    run_reference_query,
    get_reference_rows,
)
from tests.samples import (
    DAY,
    HOUR,
    alert_row,
    make_alerts_df,
    at,
    counter_row,
    make_counters_df,
    aware_timestamp,
)
from tests.test_partitioned import fail_at_move


@pytest.fixture(params=["parquet", "database"])
def store(request, spark, folder):
    return ServingStore(
        spark,
        folder,
        get_configured_database(spark, folder) if request.param == "database" else None,
    )


def test_append_assigns_ids_to_valid_rows_and_quarantines_invalid_rows(spark, store):
    old_alert = alert_row(0, "old", created=None)
    store.alerts.initialize(make_alerts_df(spark, [old_alert]))
    new_alerts = [
        alert_row(0, "😀" * 64, created=None),
        alert_row(0, " padded ", created=1e-6),
        alert_row(0, "x" * 65, count=2**31),
    ]
    assert store.alerts.append(
        make_alerts_df(spark, new_alerts).drop("id"), loaded_at=aware_timestamp(9)
    ) == LoadReport(2, 1)

    existing_row, *inserted_rows = rows(store.alerts.read(), "id", "ip", "created_at")
    assert existing_row == (old_alert[0], "old", None)
    assert [row[0] for row in inserted_rows] == [old_alert[0] + 1, old_alert[0] + 2]
    assert {row[1:] for row in inserted_rows} == {
        ("😀" * 64, at(9)),
        (" padded ", at(1e-6)),
    }
    assert rows(store.alerts.quarantine.read(), "violations") == [
        ("ip:too_long,count:out_of_range",)
    ]


def test_append_retry_is_idempotent_and_keeps_duplicates_within_batch(spark, store):
    batch = make_alerts_df(
        spark, [alert_row(0), alert_row(0), alert_row(0, None)]
    ).drop("id")
    for _ in range(2):
        store.alerts.append(batch, "rule_a-0")
    assert (store.alerts.read().count(), store.alerts.quarantine.read().count()) == (
        2,
        1,
    )
    assert store.alerts.has_write("rule_a-*") and not store.alerts.has_write("rul__a-*")


def test_reload_assigns_consecutive_ids_from_one(spark, store):
    store.event_counts.initialize(make_counters_df(spark, [counter_row(0)]))
    staged_df = make_counters_df(
        spark, [counter_row(0, None if i % 3 else "x") for i in range(90)]
    )
    store.event_counts.replace(staged_df.drop("id").repartition(40))
    store.event_counts.append(make_counters_df(spark, [counter_row(0)]).drop("id"))
    assert rows(store.event_counts.read(), "id") == [
        (row_id,) for row_id in range(1, 32)
    ]


def test_initialize_seeds_only_new_tables(spark, store):
    old_alert = alert_row(0)
    first_counter = counter_row(0)
    store.alerts.initialize(make_alerts_df(spark, [old_alert]))
    for seed_counter in (first_counter, counter_row(30)):
        store.initialize(
            make_alerts_df(spark, [alert_row(30)]),
            make_counters_df(spark, [seed_counter]),
        )
    assert list(map(rows, store.read())) == [[old_alert], [first_counter]]


def test_failed_reload_leaves_both_tables_unchanged(spark, store):
    old_alert = alert_row(0)
    old_counter = counter_row(0)
    store.alerts.initialize(make_alerts_df(spark, [old_alert]))
    store.event_counts.initialize(make_counters_df(spark, [old_counter]))
    failing_df = make_counters_df(spark, [counter_row(30)]).withColumn(
        "action", F.raise_error("boom").cast("string")
    )
    with pytest.raises(Exception, match="boom"):
        reload_tables(
            {
                store.alerts: make_alerts_df(spark, [alert_row(30)]),
                store.event_counts: failing_df,
            }
        )
    assert (rows(store.alerts.read()), rows(store.event_counts.read())) == (
        [old_alert],
        [old_counter],
    )


def assert_failed_reload_preserves_data(spark, store, inject_failure, error_pattern):
    old_alert = alert_row(0)
    old_counter = counter_row(0)
    store.alerts.initialize(make_alerts_df(spark, [old_alert]))
    store.event_counts.initialize(make_counters_df(spark, [old_counter]))
    inject_failure()
    with pytest.raises(Exception, match=error_pattern):
        reload_tables(
            {
                store.alerts: make_alerts_df(spark, [alert_row(30)]),
                store.event_counts: make_counters_df(spark, []),
            }
        )
    assert list(map(rows, store.read())) == [[old_alert], [old_counter]]


@pytest.mark.parametrize("move", [2, 5])
def test_parquet_reload_failure_during_swap_leaves_both_tables_unchanged(
    spark, folder, monkeypatch, move
):
    store = ServingStore(spark, folder)
    assert_failed_reload_preserves_data(
        spark, store, lambda: fail_at_move(monkeypatch, move), "the plug was pulled"
    )


def test_database_reload_failure_on_second_table_rolls_back_both(
    spark, folder, monkeypatch
):
    store = ServingStore(spark, folder, get_configured_database(spark, folder))
    second_table = store.event_counts.stored
    assert_failed_reload_preserves_data(
        spark,
        store,
        lambda: monkeypatch.setattr(second_table, "_move", lambda *_: 1 / 0),
        "division by zero",
    )


def test_read_during_reload_returns_consistent_snapshot(spark, folder, monkeypatch):
    store = ServingStore(spark, folder)
    writer = ServingStore(spark, folder)
    replacements = {
        writer.alerts: make_alerts_df(spark, [alert_row(0)]),
        writer.event_counts: make_counters_df(spark, [counter_row(0)]),
    }
    read_alerts = store.alerts.read

    def read_then_reload(*args):
        alerts = read_alerts(*args)
        reload_tables(replacements)
        return alerts

    monkeypatch.setattr(store.alerts, "read", read_then_reload)
    assert [df.count() for df in (*store.read(), *writer.read())] == [0, 0, 1, 1]


def test_range_read_uses_window_and_creation_times_and_prunes_partitions(spark, store):
    old_alert = alert_row(-9 * DAY)
    late_alert = alert_row(-9 * DAY, created=9 * DAY)
    future_alert = alert_row(HOUR, created=-5 * DAY)
    store.alerts.initialize(
        make_alerts_df(
            spark,
            [old_alert, late_alert, future_alert, alert_row(-3 * DAY, created=None)],
        )
    )
    in_range_df = store.alerts.read(aware_timestamp(0), aware_timestamp(HOUR))
    assert rows(in_range_df) == [late_alert, future_alert]
    assert len(in_range_df.inputFiles()) == (
        0 if isinstance(store.alerts.stored, DatabaseTable) else 2
    )


def test_replace_windows_preserves_ids_timestamps_and_files_outside_range(spark, store):
    out_of_range_alerts = [
        alert_row(-DAY, created=None),
        alert_row(-1),
        alert_row(HOUR + 1, created=None),
    ]
    store.alerts.initialize(
        make_alerts_df(
            spark,
            [
                *out_of_range_alerts,
                alert_row(0, "stale", created=2 * DAY),
                alert_row(HOUR, "stale"),
            ],
        )
    )
    files_before = store.alerts.read(end=aware_timestamp(-1)).inputFiles()
    store.alerts.replace_windows(
        make_alerts_df(spark, [alert_row(30, "new")]).drop("id"),
        aware_timestamp(0),
        aware_timestamp(HOUR),
    )
    *existing_rows, inserted_row = rows(store.alerts.read())
    assert existing_rows == out_of_range_alerts and inserted_row[3] == "new"
    assert store.alerts.read(end=aware_timestamp(-1)).inputFiles() == files_before


def test_concurrent_appends_store_all_rows_with_unique_ids(spark, store):
    def append_batch(writer_id):
        store.alerts.append(
            make_alerts_df(spark, [alert_row(30 * writer_id)] * 150).drop("id"),
            f"writer-{writer_id}",
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_batch, range(8)))
    assert sorted(set(rows(store.alerts.read(), "id"))) == rows(
        store.alerts.read(), "id"
    )
    assert (
        rows(store.alerts.read().groupBy("window_start").count(), "count")
        == [(150,)] * 8
    )


@pytest.mark.parametrize(
    ("state", "failures", "is_stored"),
    [("40XL1", 2, True), ("40XL1", 3, False), ("23505", 1, False)],
)
def test_only_lock_contention_errors_are_retried_up_to_limit(
    spark, folder, monkeypatch, state, failures, is_stored
):
    table = DatabaseTable(spark, get_configured_database(spark, folder), ALERTS)
    original_move = table._move
    remaining_failures = iter(range(failures, -1, -1))

    def flaky_move(*args):
        original_move(*args)
        if next(remaining_failures):
            sql_error = spark._jvm.java.sql.SQLException("made up", state)
            spark._jvm.org.apache.spark.unsafe.Platform.throwException(sql_error)

    monkeypatch.setattr(table, "_move", flaky_move)
    monkeypatch.setattr(database, "RETRY_PAUSES", (0, 0))
    with nullcontext() if is_stored else pytest.raises(Exception, match="made up"):
        table.append_staged(table.stage(make_alerts_df(spark, [alert_row(0)])), "only")
    assert (table.read().count(), table.has_write("only")) == (
        int(is_stored),
        is_stored,
    )


def test_compaction_keeps_latest_rows_and_preserves_retry_idempotency(spark, store):
    first_batch, second_batch = (
        [alert_row(0, count=count), alert_row(30 * count)] for count in (6, 11)
    )
    for batch_id, batch in enumerate([first_batch, second_batch]):
        store.alerts.append(make_alerts_df(spark, batch).drop("id"), f"rule-{batch_id}")
    latest_rows = rows(store.alerts.totals())
    store.alerts.compact()
    store.alerts.append(make_alerts_df(spark, second_batch).drop("id"), "rule-1")
    assert len(latest_rows) == 3
    assert rows(store.alerts.read(), *ALERTS.columns) == latest_rows


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, folder):
    table = DatabaseTable(spark, get_configured_database(spark, folder), ALERTS)
    table.append_staged(
        table.stage(make_alerts_df(spark, [alert_row(0), alert_row(0)] * 2)), "only"
    )
    assert table.read().count() == 2


def test_database_rolls_back_swap_on_duplicate_key(spark, folder):
    table = DatabaseTable(spark, get_configured_database(spark, folder), ALERTS)
    old_alert = alert_row(0)
    table.replace_together({table: table.stage(make_alerts_df(spark, [old_alert]))})
    duplicate_ids_df = make_alerts_df(spark, [alert_row(30), alert_row(60)]).withColumn(
        "id", F.lit(1)
    )
    with pytest.raises(Exception, match="duplicate key"):
        table.replace_together({table: table.stage(duplicate_ids_df)})
    assert rows(table.read()) == [old_alert]


def test_rejects_sql_injection_in_table_name(spark, folder):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(
            spark,
            get_configured_database(spark, folder),
            ALERTS,
            "alerts; DROP TABLE alerts",
        )


def test_staged_alerts_are_appended_after_existing_rows(spark, data_dir):
    result = append_alerts_to_database(spark, data_dir)
    assert_results_equal(
        result.drop("id"), run_reference_query("alerts_after_append", data_dir)
    )
    stored_rows = rows(result)
    existing_rows = sorted(
        tuple(row[column] for column in ALERTS.stored)
        for row in get_reference_rows("stored_alerts", data_dir)
    )
    assert stored_rows[: len(existing_rows)] == existing_rows
    assert set(Counter(row[0] for row in stored_rows).values()) <= {1}


def test_repeated_reload_returns_same_audit(spark, awkward_dir, folder):
    first_audit = rows(reload_serving_tables(spark, awkward_dir, folder))
    assert rows(reload_serving_tables(spark, awkward_dir, folder)) == first_audit
