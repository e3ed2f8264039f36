"""Map severities to numeric ranks, since string ordering would rank 'medium' above 'high'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels in ascending order.
SEVERITIES = ("low", "medium", "high", "critical")

_RANKED_SEVERITIES = list(enumerate(SEVERITIES, start=1))


def severity_rank(severity: str = "severity") -> Column:
    """Return the rank from 1 ('low') to 4 ('critical'), or null for an unknown severity."""
    return F.coalesce(
        *[F.when(F.col(severity) == name, rank) for rank, name in _RANKED_SEVERITIES]
    )


def severity_name(rank: Column) -> Column:
    return F.coalesce(
        *[F.when(rank == rank_value, name) for rank_value, name in _RANKED_SEVERITIES]
    )
