"""Analyst verdicts on IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.events import filter_not_null


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per IP, ignoring null decisions and review times. Ties resolve to hostile."""
    return (
        filter_not_null(verdicts, "hostile", "reviewed_at")
        .groupBy("ip")
        .agg(F.max(F.struct("reviewed_at", "hostile")).alias("latest"))
        .select("ip", "latest.*")
    )
