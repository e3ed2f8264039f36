import re
from pathlib import Path

import pytest

from doorward.cli import main
from doorward.jobs import all_queries
from doorward.sources.serving import ServingStore
from doorward.sources.topic import MessageFolder
from doorward.streaming.companions import COMPANION_JOBS
from tests.compare import rows
from tests.samples import (
    at,
    counter_row,
    make_counters_df,
    event,
    message_row,
    make_messages_df,
    raw_message,
    write_data_dir,
)


def test_publish_and_serve_produce_same_tables_as_replay(spark, tmp_path, capsys):
    events = [event(1, "bad")] * 7 + [event(40, "good", "connect")]
    archive_path = (
        write_data_dir(tmp_path, event_archive=events) + "/event_archive.parquet"
    )
    inbox_dir, live_dir, replay_dir = (
        f"{tmp_path}/{name}" for name in ("inbox", "live", "replayed")
    )
    main(["publish", "--archive", archive_path, "--inbox", inbox_dir])
    main(
        [
            "serve",
            "--inbox",
            inbox_dir,
            "--blocked",
            "bad",
            "--out",
            live_dir,
            "--state",
            f"{live_dir}/state",
            "--until-done",
        ]
    )
    main(
        [
            "replay",
            "--archive",
            f"{live_dir}/archive",
            "--blocked",
            "bad",
            "--out",
            replay_dir,
        ]
    )

    live_store = ServingStore(spark, live_dir)
    replay_store = ServingStore(spark, replay_dir)
    assert rows(live_store.alerts.totals()) == rows(replay_store.alerts.totals())
    assert rows(live_store.event_counts.totals()) == rows(
        replay_store.event_counts.totals()
    )

    capsys.readouterr()
    main(["dashboard", "--out", replay_dir, "--end", "2025-03-31T00:10"])
    stdout = capsys.readouterr().out
    assert re.search(r"\|total_alerts\|status\|\n\S+\n\| +2\| green\|", stdout)
    assert re.search(r"\|total_events\|\n\S+\n\| +8\|", stdout)


def test_serve_runs_companion_jobs_with_same_policy(spark, folder):
    scans = [message_row(1, action="port_scan", port=port) for port in range(12, 23)]
    messages = [
        *scans,
        *[message_row(2)] * 3,
        message_row(3, action="login_ok"),
        raw_message(b""),
    ]
    MessageFolder(spark, f"{folder}/inbox").deliver(
        make_messages_df(spark, messages).coalesce(1)
    )
    path_args = [
        "--inbox",
        f"{folder}/inbox",
        "--out",
        folder,
        "--state",
        f"{folder}/state",
    ]
    main(
        [
            "serve",
            *path_args,
            "--blocked",
            "--until-done",
            "--threshold",
            "2",
            "--also",
            *COMPANION_JOBS,
        ]
    )

    expected_counts = {
        "edition=0/alerts": 1,
        "dead_letters": 1,
        "clean_events": 13,
        "sessions": 1,
        "sliding_bursts": 2,
    }
    expected_counts |= {"port_sweeps": 1, "matches": 1, "notifier/notifications": 1}
    reader = spark.read.option("recursiveFileLookup", True)
    assert {
        table: reader.parquet(f"{folder}/{table}").count() for table in expected_counts
    } == expected_counts


def test_serve_applies_blacklist_updates(spark, folder, tables):
    inbox = MessageFolder(spark, f"{folder}/inbox")
    path_args = [
        "--inbox",
        inbox.folder.path,
        "--out",
        folder,
        "--state",
        f"{folder}/state",
    ]
    updates_dir = tables(
        blacklist_updates=[(1, "old", "remove", at(30)), (2, "new", "add", at(30))]
    )
    for seconds in (0, 30):
        inbox.deliver(
            make_messages_df(
                spark, [message_row(seconds, "old"), message_row(seconds, "new")]
            ).coalesce(1)
        )
        main(
            [
                "serve",
                *path_args,
                "--blocked",
                "old",
                "--until-done",
                "--follow-updates",
            ]
        )
        main(["update", f"{updates_dir}/blacklist_updates.parquet", "--out", folder])
    assert rows(ServingStore(spark, folder).alerts.read(), "window_start", "ip") == [
        (at(0), "old"),
        (at(30), "new"),
    ]


def test_replay_accepts_same_rule_options_as_streaming_job(spark, tmp_path):
    archive_path = (
        write_data_dir(tmp_path, event_archive=[event(1), event(31), event(59)])
        + "/event_archive.parquet"
    )
    rule_args = [
        "--window",
        "60",
        "--threshold",
        "1",
        "--high-above",
        "2",
        "--end",
        "2025-03-31T00:00:10",
    ]
    main(
        [
            "replay",
            "--archive",
            archive_path,
            "--blocked",
            "--out",
            f"{tmp_path}/out",
            *rule_args,
        ]
    )
    assert rows(
        ServingStore(spark, f"{tmp_path}/out").alerts.read(), "count", "severity"
    ) == [(3, "high")]


def test_reload_prints_audit_report(spark, awkward_dir, folder, capsys):
    main(["reload", "--data", awkward_dir, "--out", folder])
    assert re.search(
        rf"alerts\| +{ServingStore(spark, folder).alerts.read().count()}\|",
        capsys.readouterr().out,
    )


def test_sql_command_exposes_changelog_and_current_views(spark, folder, capsys):
    counters_df = make_counters_df(
        spark, [counter_row(0, count=6), counter_row(0, count=11)]
    )
    ServingStore(spark, folder).event_counts.initialize(counters_df)
    for view, expected_total in {
        "event_counts": 17,
        "current_event_counts": 11,
    }.items():
        main(["sql", f"SELECT sum(count) FROM {view}", "--out", folder])
        assert re.search(rf"\| +{expected_total}\|", capsys.readouterr().out)


def test_query_writes_tables_and_result_to_specified_paths(spark, awkward_dir, folder):
    main(
        [
            "query",
            "rollup_counts_hourly",
            "--data",
            awkward_dir,
            "--out",
            folder,
            "--save",
            f"{folder}/result",
        ]
    )
    assert Path(folder, "hourly_counts").is_dir()
    assert spark.read.parquet(f"{folder}/result").count() > 0


def test_query_rejects_time_range_when_unsupported(spark, awkward_dir):
    with pytest.raises(SystemExit, match="takes no start"):
        main(["query", "total_alerts", "--data", awkward_dir, "--start", "2025-03-30"])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_job_catalog_is_up_to_date():
    catalog = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    for name, job in all_queries().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in catalog
