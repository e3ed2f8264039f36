"""Catalog of input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorward import schemas
from doorward.schemas import Schema, to_ddl

TABLE_SCHEMAS: dict[str, Schema] = {
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "event_archive": schemas.EVENT_SCHEMA,
    "alerts": schemas.ALERTS.stored,
    "event_counts": schemas.EVENT_COUNTS.stored,
    "staged_alerts": {**schemas.ALERTS.columns, "created_at": "timestamp"},
    "staged_counts": schemas.EVENT_COUNTS.columns,
    "blacklist": schemas.BLACKLIST_SCHEMA,
    "blacklist_updates": schemas.BLACKLIST_UPDATE_SCHEMA,
    "blocked_ranges": schemas.BLOCKED_RANGE_SCHEMA,
    "ip_verdicts": schemas.VERDICT_SCHEMA,
    "account_events": schemas.ACCOUNT_EVENT_SCHEMA,
    "live_blacklist_updates": schemas.BLACKLIST_UPDATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream whose first micro-batch contains all existing rows."""
    # The file stream source rejects a single file path but accepts a glob pattern that matches it.
    return spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as settings or metrics, without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(pyarrow.Table.from_pylist(records, arrow_schema))
