"""Seasonal forecast of hourly event volume, based on comparable hours of previous days.

Forecasts use the median to stay robust to spikes from past attacks. The pooling strategy, which defines
comparable hours, is selected per action using the last week of history as a holdout set.

Every day with an event is used for training, regardless of age or volume. Days are weighted by their squared
number of active hours, so empty hours around an outlier timestamp (e.g. in 1970) cannot pull the medians to zero.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import HOUR, floor_div, time_bucket
from doorward.operators.events import filter_action
from doorward.schemas import ACTIONS
from doorward.session import pin

WEEK_HOURS = 7 * 24

# Candidate strategies: (whether to pool days into workday/weekend groups, window radius in hours).
POOLINGS = ((True, 1), (True, 0), (False, 0))


def forecast_week(events: DataFrame, week_start: datetime) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts per known action for the 168 hours from ``week_start``."""
    start_hour = int(week_start.timestamp()) // HOUR
    counts = pin(
        filter_action(events, *ACTIONS)
        .filter(
            F.col("event_time")
            < F.timestamp_seconds(F.lit((start_hour + WEEK_HOURS) * HOUR))
        )
        .groupBy("action", time_bucket("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    past_counts = counts.filter(F.col("hour") < start_hour)
    history = pin(
        _with_actual_counts(_get_training_hours(past_counts), past_counts).filter(
            F.col("hour") < start_hour
        )
    )

    is_holdout = F.col("hour") >= start_hour - WEEK_HOURS
    errors = (
        _predict(history.filter(~is_holdout), history.filter(is_holdout))
        .groupBy("action", "pooling")
        .agg(
            F.sum(F.abs(F.col("actual") - F.col("forecast")) * F.col("weight")).alias(
                "error"
            )
        )
    )
    targets = _with_actual_counts(
        events.sparkSession.range(start_hour, start_hour + WEEK_HOURS).toDF("hour"),
        counts,
    )
    return (
        _predict(history, targets)
        .join(errors, ["action", "pooling"], "left")
        .groupBy(
            "action",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "actual",
        )
        .agg(F.min_by("forecast", F.struct("error", "pooling")).alias("forecast"))
    )


def _get_training_hours(counts: DataFrame) -> DataFrame:
    days = counts.groupBy(floor_div(F.col("hour"), 24).alias("day")).agg(
        F.count_distinct("hour").alias("busy")
    )
    hours = F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)
    return days.select(
        F.explode(hours).alias("hour"), (F.col("busy") * F.col("busy")).alias("weight")
    )


def _with_actual_counts(hours: DataFrame, counts: DataFrame) -> DataFrame:
    grid = hours.withColumn("action", F.explode(F.lit(list(ACTIONS))))
    return grid.join(counts, ["action", "hour"], "left").fillna({"actual": 0})


def _predict(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute a ``forecast`` per target hour and ``pooling`` strategy, or 0 if no history matches."""
    pooling_options = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(index).alias("pooling"),
                    F.lit(pool_days).alias("alike"),
                    F.lit(radius).alias("reach"),
                )
                for index, (pool_days, radius) in enumerate(POOLINGS)
            ]
        )
    )
    seasonal_medians = (
        history.select("*", pooling_options)
        .withColumn("shift", F.explode(F.sequence(-F.col("reach"), F.col("reach"))))
        .groupBy(
            "action",
            "pooling",
            _seasonal_index(F.col("hour") + F.col("shift")).alias("season"),
        )
        .agg(F.percentile("actual", 0.5, F.col("weight")).alias("forecast"))
    )
    expanded_targets = targets.select("*", pooling_options).withColumn(
        "season", _seasonal_index(F.col("hour"))
    )
    return expanded_targets.join(
        seasonal_medians, ["action", "pooling", "season"], "left"
    ).fillna({"forecast": 0.0})


def _seasonal_index(hour: Column) -> Column:
    # The Unix epoch fell on a Thursday, so an offset of 3 makes Monday 0.
    weekday = F.pmod(floor_div(hour, 24) + 3, F.lit(7))
    day_type = F.when(F.col("alike"), (weekday >= 5).cast("int")).otherwise(weekday)
    return day_type * 24 + F.pmod(hour, F.lit(24))
