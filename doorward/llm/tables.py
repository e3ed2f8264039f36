"""Access to the corpus tables in a data directory and the tokenizer used by the named jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from doorward.sources.catalog import table_path

TABLES = "documents", "pages", "benchmark", "labels"

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema of its Parquet files, so that a corpus can include extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)
