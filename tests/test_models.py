"""Validate the ML models against NumPy references, held-out data and injected attacks."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from doorward.cli import main
from doorward.plans.models import (
    classifier,
    clusters,
    discovery,
    drift,
    forecast,
    queries,
)
from doorward.schemas import ACTIONS
from doorward.sources.catalog import read_table, table_path
from doorward.sources.tables import ParquetTable
from tests.compare import records, rows, get_reference_rows
from tests.samples import at, make_blacklist_df, event, make_events_df, aware_timestamp

HOUR, DAY = 3600, 86_400


def get_latest_verdicts(spark, data_dir) -> dict[str, tuple[datetime, bool]]:
    verdicts = rows(
        read_table(spark, data_dir, "ip_verdicts").dropna(),
        "reviewed_at",
        "hostile",
        "ip",
    )
    return {ip: (reviewed_at, hostile) for reviewed_at, hostile, ip in verdicts}


def test_classifier_returns_latest_verdict_and_score_for_every_ip(spark, data_dir):
    verdicts = get_latest_verdicts(spark, data_dir)
    scored = rows(queries.hostile_ip_classifier(spark, data_dir))
    assert [row[0] for row in scored] == sorted(
        {e["ip"] for e in get_reference_rows("archived_events", data_dir)} - {None}
    )
    for ip, label, split, score in scored:
        reviewed_at, hostile = verdicts.get(ip, (None, None))
        assert label == hostile
        assert split == (
            "unlabelled"
            if hostile is None
            else "train" if reviewed_at < at(7 * DAY) else "test"
        )
        assert 0 <= score <= 1


def test_saved_classifier_meets_holdout_auc_threshold_and_reproduces_scores(
    spark, recorded_dir, folder
):
    scored = rows(queries.hostile_ip_classifier(spark, recorded_dir, folder))
    hostile_scores, benign_scores = (
        [row[3] for row in scored if row[1:3] == (label, "test")]
        for label in (True, False)
    )
    auc = (
        numpy.sign(numpy.subtract.outer(hostile_scores, benign_scores)).mean() + 1
    ) / 2
    assert auc >= 0.9

    model_dir = f"{folder}/hostile_ip_model/version=1"
    assert rows(spark.read.parquet(f"{model_dir}/quality")) == [
        (len(hostile_scores), len(benign_scores), pytest.approx(auc))
    ]
    features = classifier.build_behaviour_features(
        read_table(spark, recorded_dir, "event_archive")
    )
    rescored = classifier.with_score(features, PipelineModel.load(f"{model_dir}/model"))
    assert rows(rescored, "ip", "score") == [(row[0], row[3]) for row in scored]

    archive_path = table_path(recorded_dir, "event_archive")
    main(
        [
            "score",
            "--models",
            folder,
            "--archive",
            archive_path,
            "--save",
            f"{folder}/scores",
        ]
    )
    assert rows(spark.read.parquet(f"{folder}/scores")) == rows(rescored, "ip", "score")


def test_scores_are_independent_of_test_labels_and_ip_strings(spark, recorded_dir):
    def train_and_score(events, verdicts):
        labelled = classifier.with_labels(
            classifier.build_behaviour_features(events),
            verdicts,
            aware_timestamp(7 * DAY),
        ).cache()
        return dict(
            rows(
                classifier.with_score(labelled, classifier.train(labelled)),
                "ip",
                "score",
            )
        )

    events, verdicts = (
        read_table(spark, recorded_dir, name)
        for name in ("event_archive", "ip_verdicts")
    )
    flipped_verdicts = verdicts.withColumn(
        "hostile",
        F.col("hostile") != (F.col("reviewed_at") >= aware_timestamp(7 * DAY)),
    )
    perturbed_scores = train_and_score(
        *(df.withColumn("ip", F.reverse("ip")) for df in (events, flipped_verdicts))
    )
    assert {ip[::-1]: score for ip, score in perturbed_scores.items()} == pytest.approx(
        train_and_score(events, verdicts), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["recorded_dir", "awkward_dir"])
def test_clustering_converges_with_low_inertia_and_saves_centroids(
    spark, request, folder, tables
):
    data_dir = request.getfixturevalue(tables)
    counts = defaultdict(Counter)
    for e in get_reference_rows("archived_events", data_dir):
        if e["ip"] is not None and e["action"] in ACTIONS:
            counts[e["ip"]][e["action"]] += 1
    result = rows(queries.ip_behaviour_clusters(spark, data_dir, folder))
    assert [row[:5] for row in result] == [
        (ip, *[counts[ip][action] / counts[ip].total() for action in ACTIONS])
        for ip in sorted(counts)
    ]

    points = numpy.array([row[1:5] for row in result])
    cluster_ids = numpy.array([row[5] for row in result])
    centroids = numpy.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4
    saved_centroids = rows(
        ParquetTable(
            spark, f"{folder}/cluster_centres", clusters.CENTROID_SCHEMA
        ).read()
    )
    assert numpy.array(saved_centroids)[:, 1:] == pytest.approx(centroids, abs=0.01)


@pytest.mark.parametrize(
    "actions", [[], ["connect"], ["connect", "connect", "login_ok"]]
)
def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark, actions):
    action_shares = clusters.compute_action_shares(
        make_events_df(
            spark, [event(0, str(ip), action) for ip, action in enumerate(actions)]
        )
    )
    assignments = rows(
        clusters.with_cluster(action_shares, clusters.fit_centroids(action_shares)),
        "cluster",
    )
    assert sorted(Counter(assignments).values()) == sorted(Counter(actions).values())


def test_outlier_scores_are_squared_mahalanobis_distances(spark, data_dir):
    events_by_ip_day = defaultdict(list)
    for e in get_reference_rows("attributable_events", data_dir):
        events_by_ip_day[e["ip"], e["event_time"].date()].append(e)
    result = rows(queries.ip_day_outlier_scores(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(events_by_ip_day[key])) for key in sorted(events_by_ip_day)
    ]
    if not events_by_ip_day:
        return

    def build_feature_vector(events):
        counts = Counter(e["action"] for e in events)
        return [
            *[counts[action] for action in ACTIONS],
            len({e["port"] for e in events} - {None}),
        ]

    vectors = numpy.log1p(
        [
            build_feature_vector(events_by_ip_day[key])
            for key in sorted(events_by_ip_day)
        ]
    )
    centred = vectors - vectors.mean(axis=0)
    precision = numpy.linalg.inv(numpy.cov(vectors.T, bias=True) + 0.001 * numpy.eye(5))
    assert [row[3] for row in result] == pytest.approx(
        (centred @ precision * centred).sum(axis=1), rel=1e-9
    )


def test_forecast_has_one_row_per_action_and_hour(spark, data_dir):
    actual_counts = hourly_counts(data_dir)
    predictions = rows(queries.event_volume_forecast(spark, data_dir))
    expected_keys = [
        (action, at(hour * HOUR))
        for action in sorted(ACTIONS)
        for hour in range(-168, 0)
    ]
    assert [row[:3] for row in predictions] == [
        (*key, actual_counts[key]) for key in expected_keys
    ]
    assert all(0 <= row[3] < float("inf") for row in predictions)


def hourly_counts(data_dir) -> Counter:
    timestamped_events = [
        e
        for e in get_reference_rows("archived_events", data_dir)
        if e["event_time"] is not None
    ]
    return Counter(
        (e["action"], e["event_time"].replace(minute=0, second=0, microsecond=0))
        for e in timestamped_events
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, recorded_dir
):
    counts = hourly_counts(recorded_dir)
    predictions = rows(queries.event_volume_forecast(spark, recorded_dir))
    error = sum(abs(actual - predicted) for _, _, actual, predicted in predictions)
    naive_error = sum(
        abs(actual - counts[action, hour - timedelta(weeks=1)])
        for action, hour, actual, _ in predictions
    )
    assert error < 0.8 * naive_error

    training_events = read_table(spark, recorded_dir, "event_archive").filter(
        F.col("event_time") < queries.FORECAST_WEEK_START
    )
    holdout_predictions = rows(
        forecast.forecast_week(training_events, queries.FORECAST_WEEK_START)
    )
    assert [row[3] for row in holdout_predictions] == [row[3] for row in predictions]


@pytest.mark.parametrize("disturbance", ["attack day", "stamps in 1970"])
def test_forecast_is_robust_to_outlier_days_in_history(
    spark, recorded_dir, disturbance
):
    events = read_table(spark, recorded_dir, "event_archive")
    if disturbance == "attack day":
        day_events = events.filter(
            F.col("event_time").between(
                aware_timestamp(-26 * DAY), aware_timestamp(-25 * DAY)
            )
        )
        outlier_events = day_events.withColumn(
            "copy", F.explode(F.sequence(F.lit(2), F.lit(25)))
        ).drop("copy")
    else:
        outlier_events = make_events_df(
            spark,
            [
                event(day * (DAY + HOUR) - aware_timestamp(0).timestamp())
                for day in range(300)
            ],
        )
    counts = hourly_counts(recorded_dir)
    predictions = rows(
        forecast.forecast_week(
            events.union(outlier_events), queries.FORECAST_WEEK_START
        )
    )
    naive_error = sum(
        abs(actual - counts[action, hour - timedelta(weeks=1)])
        for action, hour, actual, _ in predictions
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in predictions)
        < 0.8 * naive_error
    )


def test_forecast_trains_on_history_of_any_age(spark):
    events = [
        event(hour * HOUR, action="connect") for hour in range(-364 * 24, -350 * 24)
    ] * 4
    predictions = forecast.forecast_week(
        make_events_df(spark, events), aware_timestamp(0)
    )
    assert rows(predictions.filter("forecast > 0"), "hour_start", "forecast") == [
        (at(hour * HOUR), 4) for hour in range(168)
    ]


def test_forecast_captures_day_of_week_seasonality(spark):
    events = [
        event(day * DAY, action="connect")
        for day in range(-21, 7)
        for _ in range(10 + day % 7)
    ]
    predictions = rows(
        forecast.forecast_week(make_events_df(spark, events), aware_timestamp(0)),
        "actual",
        "forecast",
    )
    assert all(actual == predicted for actual, predicted in predictions)


def test_discovery_explains_injected_attacks_without_false_positives(spark):
    def make_normal_traffic(ip, hour):
        actions = ["login_ok"] * 3 + ["connect"]
        return [
            event(hour * HOUR + 40 * step, ip, action)
            for step, action in enumerate(actions)
        ]

    traffic = [
        row
        for subnet in range(40)
        for hour in range(10)
        for row in make_normal_traffic(f"10.0.{subnet}.1", hour)
    ]
    traffic += make_normal_traffic("10.9.9.9", 3) * 200
    traffic += [event(300 * step, "10.1.0.1") for step in range(36)]
    traffic += [event(0, "10.2.0.1", "port_scan", 22)] * 30 + [
        event(0, "10.3.0.1", "port_scan", 22)
    ] * 30
    traffic += [event(0, f"10.4.0.{host}") for host in range(25)]
    traffic += [event(0, "10.5.0.1")] * 30
    episodes = discovery.detect_anomalous_episodes(
        make_events_df(spark, traffic), make_blacklist_df(spark, "10.3.0.1")
    )
    assert rows(
        episodes, "scope", "subject", "episode_start", "episode_end", "events", "signal"
    ) == [
        ("address", "10.1.0.1", at(0), at(3 * HOUR), 36, "failures"),
        ("address", "10.2.0.1", at(0), at(HOUR), 30, "scans"),
        ("network", "10.4.0.0/24", at(0), at(HOUR), 25, "failures"),
    ]
    assert rows(episodes, "subject", "explanation")[0][1].startswith(
        "12 failed logins against 0 successful logins"
    )


def test_top_scoring_episodes_match_analyst_hostile_verdicts(spark, recorded_dir):
    verdicts = get_latest_verdicts(spark, recorded_dir)
    episodes = records(
        queries.novel_attack_discovery(spark, recorded_dir).orderBy(F.desc("score"))
    )
    hostile_labels = [
        verdicts[episode["subject"]][1]
        for episode in episodes
        if episode["subject"] in verdicts
    ]
    assert len(hostile_labels) > 100
    assert numpy.mean(hostile_labels[:50]) >= 0.85
    assert numpy.mean(hostile_labels) >= 2 * numpy.mean(
        [hostile for _, hostile in verdicts.values()]
    )


def test_drift_baseline_uses_same_hour_of_previous_days(spark):
    history = [
        event(-DAY, action="connect"),
        event(-2 * DAY),
        *[event(-DAY + HOUR, action="port_scan")] * 9,
    ]
    live_events = [
        event(1, action=action)
        for action in ("connect", "port_scan", "port_scan", "port_scan")
    ]
    live_df = make_events_df(spark, live_events).withColumn(
        "received_at", F.col("event_time")
    )
    assert rows(
        drift.compute_traffic_drift(live_df, make_events_df(spark, history)),
        "feature",
        "drift",
        "risen",
    ) == [
        ("action", 0.75, "port_scan"),
        ("first_octet", 0, "other"),
        ("port", 0, "22"),
    ]
