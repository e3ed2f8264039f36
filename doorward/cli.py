"""Detect attacks in login and network events, and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.jobs import all_queries
from doorward.operators import rules
from doorward.operators.events import Blacklist, decode_events
from doorward.plans.blacklists.updates import StoredBlacklist
from doorward.plans.dashboard.panels import TimeRange
from doorward.plans.dashboard.refresh import refresh_panels
from doorward.plans.history.archive import read_archive
from doorward.plans.history.replay import ArchiveReplay
from doorward.plans.models.classifier import ModelRegistry
from doorward.plans.serving.loads import count_table_rows
from doorward.schemas import BLACKLIST_RULE
from doorward.session import build_session
from doorward.sources.catalog import create_literal_dataframe, read_table
from doorward.sources.database import Database
from doorward.sources.serving import ServingStore, reload_tables
from doorward.sources.topic import DEFAULT_TOPIC, KafkaTopic, MessageFolder
from doorward.streaming.companions import COMPANION_JOBS, Site
from doorward.streaming.health import HealthLog
from doorward.streaming.listings import BlacklistMonitor
from doorward.streaming.policy import Policy
from doorward.streaming.runtime import Launcher, await_all
from doorward.streaming.service import OUTPUTS, DetectionService

# Credentials come from the environment, so that they show in no process list.
_CREDENTIALS = {"user": "DOORWARD_JDBC_USER", "password": "DOORWARD_JDBC_PASSWORD"}


def serve(spark: SparkSession, args: Namespace) -> None:
    """Run the live job: archive the events, raise alerts and keep counters."""
    windowing = rules.Windowing(
        args.window, lateness=args.lateness, reports_arrivals=True
    )
    policy = Policy(windowing, args.threshold, args.high_above)
    service = DetectionService(
        spark, args.out, policy, _create_database(args), args.via_archive
    )
    topic = _create_topic(spark, args)
    messages = topic.stream(args.starting_offsets) if args.kafka else topic.stream()
    trigger = (
        {"availableNow": True}
        if args.until_done
        else {"processingTime": f"{args.interval} seconds"}
    )
    health = HealthLog(spark, f"{args.out}/health", None if args.kafka else topic)
    launcher = Launcher(spark, args.state, trigger, counts_state_rows=True)
    blacklist = _load_blacklist(spark, args)
    outputs = [
        name for name in OUTPUTS if not (args.follow_updates and name == BLACKLIST_RULE)
    ]
    queries = service.start(messages, blacklist, launcher, outputs, health.note_write)
    further = [
        COMPANION_JOBS[name](
            Site(messages, blacklist, args.out, launcher, policy)
        ).query
        for name in args.also
    ]
    if args.follow_updates:
        stored = StoredBlacklist(spark, args.out)
        stored.initialize(
            blacklist
            if args.blacklist
            else create_literal_dataframe(spark, zip(blacklist), {"ip": "string"})
        )
        listed_traffic = BlacklistMonitor(
            spark, args.out, stored, policy, service.store.alerts
        )
        further.append(listed_traffic.start(decode_events(messages), launcher))
    await_all(*queries.values(), *further, meanwhile=lambda: health.record(queries))


def update(spark: SparkSession, args: Namespace) -> None:
    """Add updates to the blacklist of a live job that runs with --follow-updates."""
    stored = StoredBlacklist(spark, args.out)
    if stored.listings.is_new():
        raise SystemExit(
            f"{args.out} holds no blacklist. Start serve with --follow-updates first."
        )
    stored.apply(spark.read.parquet(args.updates))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send archived events as messages, to feed them through the live job again."""
    _create_topic(spark, args).publish(
        read_archive(spark, args.archive, args.start, args.end)
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both serving tables from the archive, for a time range or for all of it."""
    store = ServingStore(spark, args.out, _create_database(args))
    history = ArchiveReplay(spark, args.archive, args.start, args.end, args.window)
    alerts = history.alerts(
        _load_blacklist(spark, args), args.threshold, args.high_above
    )
    loads = {store.alerts: alerts, store.event_counts: history.counts()}
    _show(
        count_table_rows(
            {table: history.rebuild(table, rows) for table, rows in loads.items()}
        )
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Replace both serving tables with the valid rows of staged_alerts and staged_counts."""
    store = ServingStore(spark, args.out, _create_database(args))
    staged = {store.alerts: "staged_alerts", store.event_counts: "staged_counts"}
    loads = {
        table: read_table(spark, args.data, name) for table, name in staged.items()
    }
    _show(count_table_rows(reload_tables(loads)))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Drop the superseded running totals from both serving tables. Stop the live job first."""
    store = ServingStore(spark, args.out, _create_database(args))
    store.alerts.compact()
    store.event_counts.compact()


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the ten panels and the alert chart's legend, by default for the last hour."""
    store = ServingStore(spark, args.out, _create_database(args))
    last_hour = TimeRange.last(end=args.end)
    period = TimeRange(args.start or last_hour.start, last_hour.end)
    shown = refresh_panels(
        *store.read(period.start, period.end),
        period,
        not args.every_row,
        with_legend=True,
    )
    for name, panel in shown.items():
        print(name)
        _show(panel, args.rows)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement over alerts, event_counts, current_alerts and current_event_counts."""
    ServingStore(spark, args.out, _create_database(args)).register_views()
    _show(spark.sql(args.statement), args.rows)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed queries on a data folder."""
    job = all_queries()[args.name]
    given = {"out_dir": args.out, "start": args.start, "end": args.end}
    options = {name: value for name, value in given.items() if value is not None}
    if refused := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(refused))}.")
    _output_result(job(spark, args.data, **options), args)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score archived addresses with the model that hostile_ip_classifier saved last."""
    events = read_archive(spark, args.archive, args.start, args.end)
    _output_result(
        ModelRegistry(spark, args.models)
        .score(events)
        .orderBy("score", ascending=False),
        args,
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result, args.rows)


def _show(rows: DataFrame, limit: int = 20) -> None:
    rows.show(limit, truncate=100)


def _create_topic(spark: SparkSession, args: Namespace) -> KafkaTopic | MessageFolder:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, dict(args.kafka_option))
    return MessageFolder(spark, args.inbox)


def _load_blacklist(spark: SparkSession, args: Namespace) -> Blacklist:
    return spark.read.parquet(args.blacklist) if args.blacklist else args.blocked


def _create_database(args: Namespace) -> Database | None:
    given = {
        name: os.environ[variable]
        for name, variable in _CREDENTIALS.items()
        if variable in os.environ
    }
    return Database(args.jdbc_url, given) if args.jdbc_url else None


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    shared_options = [argparse.ArgumentParser(add_help=False) for _ in range(9)]
    topic, listed, rule, store, period, archive, data, rows, save = shared_options
    either = topic.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--kafka", metavar="SERVERS", help="the broker's bootstrap servers"
    )
    either.add_argument(
        "--inbox", metavar="DIR", help="a message folder, in place of a broker"
    )
    topic.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    topic.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for the connector",
    )
    either = listed.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--blacklist", metavar="PATH", help="a Parquet table with an ip column"
    )
    either.add_argument(
        "--blocked", metavar="IP", nargs="*", help="the blacklisted addresses"
    )
    rule.add_argument(
        "--window", type=int, default=rules.WINDOW_SECONDS, help="seconds in a window"
    )
    rule.add_argument(
        "--threshold",
        type=int,
        default=rules.BURST_THRESHOLD,
        help="failures that are no burst yet",
    )
    rule.add_argument(
        "--high-above",
        type=int,
        default=rules.HIGH_SEVERITY_THRESHOLD,
        help="failures that are still medium",
    )
    store.add_argument(
        "--out", metavar="DIR", required=True, help="the folder of the job's tables"
    )
    store.add_argument(
        "--jdbc-url",
        metavar="URL",
        help="keep alerts and event_counts in this database",
    )
    period.add_argument(
        "--start", type=_time, help="ISO time; UTC unless it names a zone"
    )
    period.add_argument("--end", type=_time, help="ISO time, included")
    archive.add_argument(
        "--archive",
        metavar="PATH",
        required=True,
        help="a flat archive or a daily history",
    )
    data.add_argument(
        "--data", metavar="DIR", required=True, help="the folder of the input tables"
    )
    rows.add_argument("--rows", type=int, default=20, help="how many rows to print")
    save.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of printing it",
    )

    parser = argparse.ArgumentParser(prog="doorward", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    live = command(serve, topic, listed, rule, store)
    live.add_argument(
        "--state", metavar="DIR", required=True, help="the folder of the restart state"
    )
    live.add_argument(
        "--starting-offsets",
        default="latest",
        help="where a first run begins in a topic",
    )
    live.add_argument(
        "--interval", type=int, default=0, help="seconds from one batch to the next"
    )
    live.add_argument(
        "--until-done", action="store_true", help="stop once the backlog is read"
    )
    live.add_argument(
        "--via-archive", action="store_true", help="feed the rules from the archive"
    )
    live.add_argument(
        "--also",
        nargs="+",
        default=[],
        choices=COMPANION_JOBS,
        metavar="JOB",
        help="any of: %(choices)s",
    )
    live.add_argument(
        "--lateness",
        type=int,
        default=rules.LATENESS_SECONDS,
        help="seconds to wait for stragglers",
    )
    live.add_argument(
        "--follow-updates",
        action="store_true",
        help="let the update command change the blacklist",
    )
    changes = command(update)
    changes.add_argument(
        "--out", metavar="DIR", required=True, help="the --out folder of the live job"
    )
    changes.add_argument(
        "updates",
        metavar="PATH",
        help="a Parquet table of update_id, ip, op and effective_at",
    )
    command(publish, archive, period, topic)
    command(replay, archive, period, listed, rule, store)
    command(reload, data, store)
    command(compact, store)
    command(dashboard, store, period, rows).add_argument(
        "--every-row", action="store_true", help="count superseded running totals too"
    )
    command(sql, store, rows).add_argument("statement", help="in Spark SQL")
    single = command(query, data, period, rows, save)
    single.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    single.add_argument(
        "--out", metavar="DIR", help="where the query keeps the tables it writes"
    )
    command(score, archive, period, rows, save).add_argument(
        "--models",
        metavar="DIR",
        required=True,
        help="the --out folder of the training run",
    )
    commands.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in all_queries().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("doorward").setLevel(logging.INFO)
    args.run(build_session(), args)
