"""Deduplicate a changelog of running totals to get the current value of each alert or counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.schemas import TableSpec


def deduplicate_by_max_count(
    changelog: DataFrame, key: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest count per key, breaking ties by the remaining columns in order.

    Totals only grow within a window, so this drops both superseded totals and retried writes.
    ``extra_aggs`` are additional aggregates computed over all rows of the key.
    """
    other_cols = changelog.drop(*key, "count").columns
    max_row = F.max(F.struct("count", *other_cols))
    aggregates = {
        "count": F.max("count"),
        **{name: max_row[name] for name in other_cols},
        **extra_aggs,
    }
    deduplicated_df = changelog.groupBy(*key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return deduplicated_df.select(*changelog.columns, *extra_aggs)


def latest_per_window(
    stored_df: DataFrame, spec: TableSpec, **extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each alert or counter in a serving table, breaking ties by highest id."""
    return deduplicate_by_max_count(
        stored_df.select(*spec.stored), spec.key, **extra_aggs
    )
