"""Count events in many, possibly overlapping, time periods without a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import HOUR, MICROS_PER_SECOND, floor_div, time_bucket
from doorward.operators.lookup import lookup
from doorward.operators.ordered import with_preceding_aggregates
from doorward.operators.rules import WINDOW_SECONDS

# Hour buckets wrap around every six weeks, which bounds the bucket count for a period of any length.
_HOURS_IN_RING = 6 * 7 * 24


@dataclass(frozen=True)
class Period:
    """A per-row half-open interval [``start``, ``end``); ``where`` filters the events to count."""

    start: Column
    end: Column
    where: Column | None = None


def prefilter_by_period(
    events: DataFrame, df: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Keep all events within the period of a ``df`` row with the same key, allowing a few false positives."""

    def hash_key_and_hour(hour: Column) -> Column:
        return F.xxhash64(*keys, F.pmod(hour, F.lit(_HOURS_IN_RING))).alias("_cell")

    first_hour = time_bucket(period.start, HOUR)
    last_hour = time_bucket(F.greatest(period.start, period.end), HOUR)
    hours = F.sequence(first_hour, F.least(last_hour, first_hour + _HOURS_IN_RING))
    period_buckets = (
        df.withColumn("_hour", F.explode(hours))
        .select(hash_key_and_hour(F.col("_hour")))
        .distinct()
    )
    bucketed_events = events.select(
        "*", hash_key_and_hour(time_bucket("event_time", HOUR))
    )
    return lookup(bucketed_events, period_buckets, ["_cell"], "left_semi").drop("_cell")


def count_in_periods(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    periods: Mapping[str, Period],
    bucket_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Add a column per named period with the key's event count in that period. Rows of ``df`` must be distinct.

    A count is the running total at the period's end minus that at its start, so the cost is linear
    in rows plus events. A period that ends before it starts is empty. Event times must be non-null.
    """
    boundaries = [
        F.unix_micros(boundary)
        for period in periods.values()
        for boundary in (period.start, period.end)
    ]
    probes = df.withColumn("at", F.explode(F.array_distinct(F.array(*boundaries))))
    predicates = {
        name: F.lit(True) if period.where is None else period.where
        for name, period in periods.items()
    }
    event_counts = count_between_boundaries(
        events, probes, keys, predicates, bucket_seconds
    )
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        event_counts, allowMissingColumns=True
    )
    running_totals = with_preceding_aggregates(
        timeline, keys, "at", sums={f"_total_{name}": name for name in periods}
    )

    def get_total_at(boundary: Column, name: str) -> Column:
        return F.max(
            F.when(F.col("at") == F.unix_micros(boundary), F.col(f"_total_{name}"))
        )

    period_counts = [
        F.greatest(
            get_total_at(period.end, name) - get_total_at(period.start, name), F.lit(0)
        ).alias(name)
        for name, period in periods.items()
    ]
    return running_totals.filter("_is_probe").groupBy(*df.columns).agg(*period_counts)


def count_between_boundaries(
    events: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    predicates: Mapping[str, Column],
    bucket_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count events matching each predicate per key and time ``at``, at the granularity ``boundaries`` require.

    Event times are truncated to their bucket start, unless one of the key's boundaries splits the bucket.
    Each event thus stays on the same side of every boundary, and most of a hot key's traffic is aggregated
    before the shuffle. In both ``boundaries`` and the result, ``at`` is in epoch microseconds.
    """
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    split_buckets = (
        boundaries.filter(F.col("at") % bucket_micros != 0)
        .select(
            *keys,
            floor_div(F.col("at"), bucket_micros).alias("_slot"),
            F.lit(True).alias("_is_cut"),
        )
        .distinct()
    )
    bucketed_events = events.select(
        *keys,
        time_bucket("event_time", bucket_seconds).alias("_slot"),
        F.unix_micros("event_time").alias("at"),
        *[predicate.alias(name) for name, predicate in predicates.items()],
    )
    grouping_time = F.when(F.col("_is_cut"), F.col("at")).otherwise(
        F.col("_slot") * bucket_micros
    )
    return (
        lookup(bucketed_events, split_buckets, [*keys, "_slot"], "left")
        .groupBy(*keys, grouping_time.alias("at"))
        .agg(*[F.count_if(name).alias(name) for name in predicates])
    )
