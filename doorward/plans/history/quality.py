"""Daily data quality metrics for the archive: duplicates, missing values and invalid values."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.functions.network import is_valid_port, looks_like_ip_address
from doorward.functions.times import utc_day
from doorward.schemas import ACTIONS, EVENT_SCHEMA


def quality_by_day(events: DataFrame) -> DataFrame:
    """Count the rows failing each quality check per UTC day. Rows with a null event_time get a null day.

    ``repeats`` counts duplicates, excluding the first occurrence. ``sound_share`` is the fraction of rows
    left after removing duplicates and invalid rows. A sudden drop suggests a broken producer.
    """
    violations = {
        "no_ip": F.col("ip").isNull(),
        "odd_ip": ~looks_like_ip_address(F.col("ip")),
        "no_action": F.col("action").isNull(),
        "odd_action": ~F.col("action").isin(*ACTIONS),
        "no_port": F.col("port").isNull(),
        "odd_port": ~is_valid_port(),
    }
    is_valid = ~reduce(or_, violations.values(), F.col("event_time").isNull())
    row_count = F.col("count")
    return (
        events.groupBy(*EVENT_SCHEMA)
        .count()
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.sum(row_count).alias("events"),
            F.sum(row_count - 1).alias("repeats"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in violations.items()
            ],
            (F.count_if(is_valid) / F.sum(row_count)).alias("sound_share"),
        )
    )
