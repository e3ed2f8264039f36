"""Count distinct values in many, possibly overlapping, time windows without a range join.

Time is divided into buckets no longer than the window, so a window covers a suffix of the bucket it
starts in and a prefix of each later bucket it overlaps. It contains a value if the value was last
seen in the first bucket at or after the window's start, or first seen in a later bucket before the
window's end.

Windows of equal length that start in the same bucket form a cohort. As the start advances through
that bucket, each value exits at most once and enters at most once, and a running sum of these deltas
gives the count at every start. A thousand overlapping windows therefore cost little more than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorward.functions.times import MICROS_PER_SECOND, floor_div, micros_between
from doorward.operators.events import filter_not_null
from doorward.operators.lookup import lookup
from doorward.operators.rules import WINDOW_SECONDS
from doorward.schemas import WINDOW_SCHEMA
from doorward.session import pin

_BUCKET_GROWTH_FACTOR = 8
_COHORT_KEYS = ["length", "width", "home"]


def distinct_in_windows(
    windows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Count the distinct non-null event values for each key and window of positive length."""
    length = micros_between(*WINDOW_SCHEMA)
    bucketed_df = pin(
        windows.filter(length > 0)
        .select(
            *keys, F.unix_micros("window_start").alias("at"), length.alias("length")
        )
        .distinct()
        .withColumn("width", _bucket_width(F.col("length")))
        .withColumn("home", floor_div(F.col("at"), F.col("width")))
    )
    deltas = _count_deltas(
        bucketed_df,
        _first_last_seen_by_bucket(events, bucketed_df, keys, value_col),
        keys,
        value_col,
    )
    preceding = (
        Window.partitionBy(*keys, *_COHORT_KEYS)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.unionByName(deltas, allowMissingColumns=True)
        .withColumn(output_col, F.zeroifnull(F.sum("step").over(preceding)))
        .filter(F.col("step").isNull())
        .select(
            *keys,
            F.timestamp_micros("at").alias("window_start"),
            F.timestamp_micros(F.col("at") + F.col("length")).alias("window_end"),
            output_col,
        )
    )


def _bucket_width(length: Column) -> Column:
    """Scale the width geometrically from the rule window, giving few distinct widths and few buckets per window."""
    base_width = WINDOW_SECONDS * MICROS_PER_SECOND
    exponent = F.floor(F.log(float(_BUCKET_GROWTH_FACTOR), length / base_width))
    return F.least(
        length, F.ceil(F.pow(F.lit(_BUCKET_GROWTH_FACTOR), exponent) * base_width)
    )


def _first_last_seen_by_bucket(
    events: DataFrame, windows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each value's first and last event time per bucket, for every width used by its key's windows."""
    event_micros = F.unix_micros("event_time")
    non_null_events = filter_not_null(events, value_col, "event_time").select(
        *keys, value_col, "event_time"
    )
    return (
        lookup(non_null_events, windows.select(*keys, "width").distinct(), keys)
        .groupBy(
            *keys,
            "width",
            floor_div(event_micros, F.col("width")).alias("slot"),
            value_col,
        )
        .agg(
            F.min(event_micros).alias("first_use"),
            F.max(event_micros).alias("last_use"),
        )
    )


def _count_deltas(
    windows: DataFrame, first_last_seen: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each cohort's distinct count deltas. A ``step`` applies to windows that start after ``at``."""
    start_bucket, width, exits_at, enters_at = (
        F.col(column) for column in ("home", "width", "leaves", "returns")
    )
    end_bucket = floor_div(F.max("at") + F.col("length") - 1, width)
    transitions = (
        windows.groupBy(*keys, *_COHORT_KEYS)
        .agg(F.explode(F.sequence(start_bucket, end_bucket)).alias("slot"))
        .join(first_last_seen, [*keys, "width", "slot"])
        .groupBy(*keys, *_COHORT_KEYS, value_col)
        .agg(
            F.max(F.when(F.col("slot") == start_bucket, F.col("last_use"))).alias(
                "leaves"
            ),
            F.min(
                F.when(
                    F.col("slot") > start_bucket, F.col("first_use") - F.col("length")
                )
            ).alias("returns"),
        )
    )

    def build_delta(condition: Column, time_micros: Column, delta: int) -> Column:
        return F.when(
            condition, F.struct(time_micros.alias("at"), F.lit(delta).alias("step"))
        )

    has_gap = F.ifnull(exits_at < enters_at, F.lit(True))
    deltas = F.array(
        build_delta(exits_at.isNotNull(), start_bucket * width - 1, 1),
        build_delta(has_gap, exits_at, -1),
        build_delta(has_gap, enters_at, 1),
    )
    return filter_not_null(
        transitions.select(*keys, *_COHORT_KEYS, F.inline(deltas)), "at"
    )
