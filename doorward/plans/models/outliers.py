"""Outlier scores that compare each IP's daily counts and action sequence with those of all IPs."""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.times import utc_day
from doorward.operators.events import filter_action, filter_has_ip_and_time, is_action
from doorward.operators.ordered import with_chunk
from doorward.schemas import ACTIONS
from doorward.session import pin

# Events with the same timestamp are ordered by action name.
_ORDERED_ACTIONS = sorted(ACTIONS)
TRANSITIONS = [
    f"{source}_to_{target}" for source, target in product(_ORDERED_ACTIONS, repeat=2)
]


def score_daily_outliers(events: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Score each IP and day by its squared Mahalanobis distance from the mean feature vector.

    The features are the log-transformed counts of each action and of distinct ports.
    ``ridge`` is added to the variances so that a constant feature cannot make the covariance singular.
    """
    count_exprs = {action: F.count_if(is_action(action)) for action in ACTIONS}
    count_exprs["ports"] = F.count_distinct("port")
    feature_cols = list(count_exprs)
    daily_features = pin(
        filter_has_ip_and_time(events)
        .groupBy("ip", utc_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("events"),
            *[F.log1p(expr).alias(name) for name, expr in count_exprs.items()],
        )
    )

    index_pairs = list(combinations_with_replacement(range(len(feature_cols)), 2))
    means, covariances = daily_features.agg(
        F.array(*[F.zeroifnull(F.avg(name)) for name in feature_cols]),
        F.array(
            *[
                F.zeroifnull(F.covar_pop(feature_cols[row], feature_cols[column]))
                for row, column in index_pairs
            ]
        ),
    ).first()
    covariance = numpy.zeros((len(feature_cols), len(feature_cols)))
    for (row, column), value in zip(index_pairs, covariances):
        covariance[row, column] = covariance[column, row] = value
    whitening = numpy.linalg.inv(
        numpy.linalg.cholesky(covariance + ridge * numpy.eye(len(feature_cols)))
    )

    centred = [F.col(name) - mean for name, mean in zip(feature_cols, means)]
    score = sum(
        sum(value * weight for value, weight in zip(centred, axis)) ** 2
        for axis in whitening.tolist()
    )
    return daily_features.select("ip", "day", "events", score.alias("score"))


def count_action_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive actions per IP, with one column per entry in ``TRANSITIONS``.

    Transitions are first counted per IP and time chunk. Only these partial counts and each chunk's
    first and last step are then shuffled by IP, to add transitions across chunk boundaries.
    """
    micros = F.unix_micros("event_time").alias("at")
    action = F.coalesce(
        *[F.when(is_action(name), index) for index, name in enumerate(_ORDERED_ACTIONS)]
    )
    counts = (
        filter_action(filter_has_ip_and_time(events), *ACTIONS)
        .groupBy("ip", micros, action.alias("number"))
        .count()
    )
    step = (F.col("at") - F.col("_chunk")) * len(ACTIONS) + F.col("number")
    chunks = (
        with_chunk(counts, ["ip"], "at")
        .select(F.col("_chunk").alias("chunk"), "ip", step.alias("step"), "count")
        .withColumn(
            "previous",
            F.lag("step").over(Window.partitionBy("chunk", "ip").orderBy("step")),
        )
        .withColumns(
            {
                "arrival": _transition_index("previous", "step"),
                "repeat": _transition_index("step", "step"),
            }
        )
        .groupBy("chunk", "ip")
        .agg(
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            *[
                F.sum(
                    _indicator("arrival", index)
                    + _indicator("repeat", index) * (F.col("count") - 1)
                ).alias(name)
                for index, name in enumerate(TRANSITIONS)
            ],
        )
    )
    return (
        chunks.withColumn(
            "previous",
            F.lag("last_step").over(Window.partitionBy("ip").orderBy("chunk")),
        )
        .withColumn("arrival", _transition_index("previous", "first_step"))
        .groupBy("ip")
        .agg(
            *[
                F.sum(_indicator("arrival", index) + F.col(name)).alias(name)
                for index, name in enumerate(TRANSITIONS)
            ]
        )
    )


def _transition_index(source_step: str, target_step: str) -> Column:
    """Return the ``TRANSITIONS`` index for two steps. A step modulo ``len(ACTIONS)`` is its action index."""
    return F.col(source_step) % len(ACTIONS) * len(ACTIONS) + F.col(target_step) % len(
        ACTIONS
    )


def _indicator(column: str, value: int) -> Column:
    return F.when(F.col(column) == value, 1).otherwise(0)


def score_sequence_surprisal(events: DataFrame) -> DataFrame:
    """Compute each IP's mean negative log-probability under a Markov chain fitted on all IPs."""
    ip_transitions = pin(count_action_transitions(events))
    totals = ip_transitions.agg(
        *[F.zeroifnull(F.sum(name)) for name in TRANSITIONS]
    ).first()
    # Laplace (add-one) smoothing gives unseen transitions a non-zero probability.
    smoothed = numpy.reshape(list(totals), (len(ACTIONS), len(ACTIONS))) + 1
    surprisals = -numpy.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    transition_count = sum(map(F.col, TRANSITIONS))
    total_surprisal = sum(
        F.col(name) * surprisal
        for name, surprisal in zip(TRANSITIONS, surprisals.ravel().tolist())
    )
    return ip_transitions.filter(transition_count > 0).select(
        "ip",
        transition_count.alias("transitions"),
        (total_surprisal / transition_count).alias("surprise"),
    )
