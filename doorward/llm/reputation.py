"""Document quality scoring with hierarchical empirical Bayes, combining text features with site priors.

A logistic regression on text metrics gives each document a likelihood ratio. Its prior is estimated from
the other documents under the same path, shrunk towards the host mean, which is shrunk towards the corpus mean.
Shrinkage at each level is estimated from the between-group variance. As a result, the prior mainly affects
borderline pages, and sites with few pages have little influence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.llm.documents import text_of
from doorward.llm.measures import compute_text_metrics
from doorward.operators.lookup import lookup
from doorward.session import pin

MAX_TRAINING_ROWS = 200_000

_COUNTS_PER_WORD = (
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_upper_words",
    "n_letterless_words",
    "n_sentences",
)
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50

# Bounds on prior strength, as a pseudo-count of documents. Groups that differ only by chance get the maximum.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1e6
# Clip priors away from 0 and 1 so that they cannot override strong evidence from the text.
_PRIOR_FLOOR = 0.01


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model of document quality. ``base_rate`` is the fraction of positive labels."""

    weights: Sequence[float]
    intercept: float
    base_rate: float

    def log_odds(self, features: Column) -> Column:
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory. An invalid URL is returned as the host, with a null directory."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    directory = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.coalesce(host, url), F.when(host.isNotNull(), directory)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, four quality probabilities and ``kept`` for each input row.

    ``text_score`` uses only the text, ``host_prior`` and ``path_prior`` use the site's other documents, and
    ``quality_score`` combines them. ``kept`` is true when that score is at least 0.5. The classifier is trained on
    a hash-based sample of at most ``max_training_rows`` rows with ``labels`` (``doc_id``, ``quality`` 0 or 1).
    Site statistics are aggregated over all documents.

    A null text, host or path is treated as an empty string. Rows with a null id are scored but excluded from
    training. Duplicate rows are deduplicated for training, but all count towards site statistics. Null labels
    are ignored, and multiple labels for one id are averaged. Without labels, all scores are 0.5 and all rows are
    kept. Other columns are ignored. Empty input produces empty output.
    """
    features_df = pin(
        docs.select(
            "doc_id",
            F.coalesce(host.cast("string"), F.lit("")).alias("host"),
            F.coalesce(path.cast("string"), F.lit("")).alias("path"),
            compute_text_metrics(
                docs.sparkSession,
                text_of(),
                ["n_words", "word_chars", *_COUNTS_PER_WORD],
            ).alias("measures"),
        )
    )
    features_df = features_df.withColumn("features", _build_features(F.col("measures")))
    classifier = fit_classifier(features_df, labels, max_training_rows)
    log_odds = classifier.log_odds(F.col("features"))
    scored_df = features_df.select(
        "doc_id",
        "host",
        "path",
        log_odds.alias("log_odds"),
        _logistic(log_odds).alias("text_score"),
    )

    prior = F.greatest(
        F.least("path_prior", F.lit(1 - _PRIOR_FLOOR)), F.lit(_PRIOR_FLOOR)
    )
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(classifier.base_rate))
    return (
        with_site_priors(scored_df)
        .withColumn("quality_score", _logistic(_logit(prior) + log_likelihood_ratio))
        .select(
            "doc_id",
            "host",
            "path",
            "text_score",
            "host_prior",
            "path_prior",
            "quality_score",
        )
        .withColumn("kept", F.round("quality_score", 9) >= 0.5)
    )


def _logistic(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _build_features(metrics: Column) -> Column:
    word_count = F.greatest(metrics["n_words"], F.lit(1))
    log_word_length = F.log1p(metrics["word_chars"] / word_count)
    ratios = [
        F.least(metrics[name] / word_count, F.lit(1.0)) for name in _COUNTS_PER_WORD
    ]
    return F.array(
        F.log(word_count),
        1 / F.sqrt(word_count),
        log_word_length,
        log_word_length**2,
        *ratios,
        *map(F.sqrt, ratios),
    )


def fit_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> Classifier:
    """Fit an L2-regularised logistic regression with Newton's method on at most ``max_rows`` labelled rows."""
    targets_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("truth"))
    )
    labelled_df = features_df.select("doc_id", "features").join(targets_df, "doc_id")
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    # Downsample first so that the input to the final top-k stays small regardless of the number of tasks.
    downsampled_df = labelled_df.filter(
        sample_key < 2 * max_rows / max(labelled_df.count(), 1)
    ).distinct()
    sample = downsampled_df.orderBy(sample_key, "features").limit(max_rows).toArrow()
    if len(sample) == 0:
        return Classifier((), 0.0, 0.5)

    targets = sample["truth"].to_numpy()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(targets))])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh((design_matrix @ coefs + base_log_odds) / 2)) / 2
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - predicted) - _L2_PENALTY * coefs
        )
        coefs += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    weights = coefs[:-1] / std
    return Classifier(
        tuple(weights.tolist()),
        float(base_log_odds + coefs[-1] - weights @ mean),
        float(base_rate),
    )


def with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``. Requires non-null ``host``, ``path`` and ``text_score`` columns.

    Both are leave-one-out beta-binomial posterior means, which avoids counting a row's own evidence
    twice. For the same reason, each path is shrunk towards a host estimate that excludes that path.
    """
    score = F.col("text_score")
    path_stats_df = pin(
        scored_df.groupBy("host", "path").agg(
            F.count("*").alias("n"), F.sum(score).alias("good")
        )
    )
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    n, score_sum, host_n, host_score_sum = map(
        F.col, ("n", "good", "host_n", "host_good")
    )

    corpus_stats = scored_df.agg(F.avg(score), F.var_pop(score)).first()
    mean = corpus_stats[0] or 0.0
    variance = corpus_stats[1] or 0.0
    host_strength = _prior_strength(
        host_stats_df, host_n, host_score_sum, F.lit(mean), variance
    )

    def compute_host_posterior(
        excluded_n: Column | int, excluded_score_sum: Column
    ) -> Column:
        return (host_score_sum - excluded_score_sum + host_strength * mean) / (
            host_n - excluded_n + host_strength
        )

    site_stats_df = path_stats_df.join(host_stats_df, "host").withColumn(
        "rest_of_host", compute_host_posterior(n, score_sum)
    )
    path_strength = _prior_strength(
        site_stats_df, n, score_sum, F.col("rest_of_host"), variance
    )
    path_prior = (score_sum - score + path_strength * F.col("rest_of_host")) / (
        n - 1 + path_strength
    )
    return lookup(scored_df, site_stats_df, ["host", "path"]).select(
        *scored_df.columns,
        compute_host_posterior(1, score).alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _prior_strength(
    stats_df: DataFrame,
    n: Column,
    score_sum: Column,
    prior_mean: Column,
    variance: float,
) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, by the method of moments.

    With intraclass correlation ``rho``, the variance of a group's mean around ``prior_mean`` is
    ``variance * (1 + (n - 1) * rho) / n``, and the corresponding beta prior has strength ``1 / rho - 1``.
    """
    excess_variance, dof = (
        stats_df.filter(n > 1)
        .agg(F.sum((score_sum - n * prior_mean) ** 2 / n - variance), F.sum(n - 1))
        .first()
    )
    if not dof or excess_variance <= 0:
        return _MOST_STRENGTH
    return min(
        max(variance * dof / excess_variance - 1, _LEAST_STRENGTH), _MOST_STRENGTH
    )
