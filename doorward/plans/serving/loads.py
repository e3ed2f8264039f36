"""Pre-load validation and post-load auditing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.constraints import check_constraints
from doorward.schemas import ALERTS, EVENT_COUNTS, WINDOW_SCHEMA
from doorward.sources.serving import LoadReport, ServingTable


def check_staged_rows(staged_alerts: DataFrame, staged_counts: DataFrame) -> DataFrame:
    """Return every staged row from both tables with its constraint violations."""
    alerts, counts = (
        check_constraints(df, spec).withColumn("table_name", F.lit(spec.name))
        for df, spec in [(staged_alerts, ALERTS), (staged_counts, EVENT_COUNTS)]
    )
    return alerts.unionByName(counts, allowMissingColumns=True).select(
        "table_name",
        *WINDOW_SCHEMA,
        "ip",
        "rule",
        "action",
        "count",
        "severity",
        "violations",
    )


def count_table_rows(reports: Mapping[ServingTable, LoadReport]) -> DataFrame:
    """Read back each loaded table and return one row of audit metrics per table."""
    summaries = [
        table.read().agg(
            F.lit(table.spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(report.rejected).cast("bigint").alias("rejected_count"),
            F.sum("count").alias("count_sum"),
            F.max("id").alias("max_id"),
        )
        for table, report in reports.items()
    ]
    return reduce(DataFrame.union, summaries)
