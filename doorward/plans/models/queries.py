"""Queries that train and apply models on the event archive in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.operators.events import decode_events
from doorward.plans.models import (
    classifier,
    clusters,
    discovery,
    drift,
    forecast,
    outliers,
)
from doorward.session import new_run_dir, pin
from doorward.sources.catalog import read_table
from doorward.sources.tables import ParquetTable

FORECAST_WEEK_START = datetime(2025, 3, 24, tzinfo=UTC)
TEST_SPLIT_START = datetime(2025, 4, 7, tzinfo=UTC)


def hostile_ip_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on earlier verdicts, evaluate on later ones, and score every archived IP.

    Each run saves its model and test metrics in a new ``hostile_ip_model/version=<n>`` directory.
    """
    features = classifier.build_behaviour_features(
        read_table(spark, data_dir, "event_archive")
    )
    verdicts = read_table(spark, data_dir, "ip_verdicts")
    labelled = pin(classifier.with_labels(features, verdicts, TEST_SPLIT_START))
    model = classifier.train(labelled)
    scored = classifier.with_score(labelled, model)
    registry = classifier.ModelRegistry(spark, out_dir or new_run_dir(spark, "models"))
    registry.add(model, classifier.evaluate_test_split(scored))
    return scored.select("ip", "label", "split", "score")


def ip_behaviour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign IPs to five clusters by their action distribution, and save the centroids."""
    action_shares = pin(
        clusters.compute_action_shares(read_table(spark, data_dir, "event_archive"))
    )
    centroids = clusters.fit_centroids(action_shares)
    run_dir = out_dir or new_run_dir(spark, "models")
    centroid_table = ParquetTable(
        spark, f"{run_dir}/cluster_centres", clusters.CENTROID_SCHEMA
    )
    centroid_table.replace(
        clusters.centroids_to_dataframe(spark, centroids).coalesce(1)
    )
    return clusters.with_cluster(action_shares, centroids)


def ip_day_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each IP and day."""
    return outliers.score_daily_outliers(read_table(spark, data_dir, "event_archive"))


def action_sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean surprisal of each IP's action sequence."""
    return outliers.score_sequence_surprisal(
        read_table(spark, data_dir, "event_archive")
    )


def event_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly volume in the archive's last week with a forecast from the preceding weeks."""
    return forecast.forecast_week(
        read_table(spark, data_dir, "event_archive"), FORECAST_WEEK_START
    )


def novel_attack_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous episodes that raised no alert, each with an explanation."""
    return discovery.detect_anomalous_episodes(
        read_table(spark, data_dir, "event_archive"),
        read_table(spark, data_dir, "blacklist"),
    )


def live_traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly drift of live actions, ports and networks from the archive, as a retraining signal."""
    live = decode_events(read_table(spark, data_dir, "topic_messages"))
    return drift.compute_traffic_drift(
        live, read_table(spark, data_dir, "event_archive")
    )
