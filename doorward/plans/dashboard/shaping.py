"""Helpers that format query results for tiles and charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_status_band(
    df: DataFrame,
    column: str,
    thresholds: Mapping[int, str],
    default_status: str = "green",
) -> DataFrame:
    """Add a ``status`` column with the label of the highest threshold that ``column`` meets or exceeds."""
    status = F.lit(default_status)
    for threshold in sorted(thresholds):
        status = F.when(F.col(column) >= threshold, thresholds[threshold]).otherwise(
            status
        )
    return df.withColumn("status", status)


def pivot_series(
    df: DataFrame, time_col: str, label_col: str, value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot to one column per label, plus ``other`` for null or unlisted labels. Missing points are null.

    Passing the labels explicitly keeps the output schema fixed and avoids an extra scan to find them.
    """
    conditions = {name: F.col(label_col) == name for name in labels}
    conditions["other"] = F.col(label_col).isNull() | ~F.col(label_col).isin(*labels)
    return df.groupBy(time_col).agg(
        *[
            F.sum(F.when(condition, F.col(value_col))).alias(name)
            for name, condition in conditions.items()
        ]
    )
