"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the
last returns the retained rows with the input columns. Null texts, null ids, duplicate rows and empty tables are
handled as documented by each stage's operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.llm import cascade, forest, leaks, lines, packing
from doorward.llm.tables import END_OF_DOCUMENT_ID, read_table, tokenizer_path
from doorward.session import build_session, new_run_dir
from doorward.sources.files import Folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty texts. Duplicate rows get the same result."""
    return cascade.filter_passing(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No rows are dropped."""
    cleaned_df = lines.without_common_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster (nulls last)."""
    return forest.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return leaks.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows and pack the chunks into 4,096-token sequences. Empty text yields only the end-of-document id."""
    return packing.pack_documents(
        docs, tokenizer_path(), END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under ``out_dir`` and read back by the next stage. Pass the
    ``out_dir`` of an interrupted run to resume after the last completed stage.
    """
    folder = Folder(spark, out_dir or new_run_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (folder / name).exists():
            folder.stage(stage(spark, docs, sf_dir)).move_to(folder / name)
        docs = spark.read.parquet((folder / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", metavar="DIR", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--out", metavar="DIR", required=True, help="where each stage writes its result"
    )
    args = parser.parse_args()
    totals = F.count_distinct("sequence_id").alias("sequences"), F.sum("length").alias(
        "tokens"
    )
    run(build_session(), args.data, args.out).agg(*totals).show()
