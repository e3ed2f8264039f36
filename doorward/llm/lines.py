"""Removing boilerplate: long lines that many documents share. Built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.llm.documents import (
    WHITE_SPACE,
    join_by_key,
    row_key,
    unique_column_name,
    text_of,
)
from doorward.operators.lookup import lookup
from doorward.session import pin


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """The documents without their common lines, with ``n_lines`` (before) and ``n_dropped``.

    Texts are split at line feeds, and lines are compared without the ASCII white space at their ends and
    with A to Z in lower case. A line that then has ``min_length`` code points or more, and is in at least
    ``min_documents`` documents, stays only in the one with the largest id, however often it is there.

    Only 128-bit hashes and positions of lines are shuffled for counting, and each text is put together
    again from its own row, in time linear in its length.

    Every input row gives one output row. A null or empty text is one empty line and stays as it is. Rows
    that share an id count as one document. A row with a null id is not counted and keeps no common line.
    Other columns pass through, except the two counts, which are replaced. An empty table stays empty.
    """
    return _reassemble(
        docs,
        _dropped_positions(docs, min_documents, min_length),
        ["text", "n_lines", "n_dropped"],
    )


def without_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """As ``drop_common_lines``, but nothing is added and only ``text`` changes."""
    return _reassemble(
        docs, _dropped_positions(docs, min_documents, min_length), ["text"]
    )


def _dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    lines = pin(_hashed_lines(docs, min_length))
    common = (
        lines.groupBy("hash_high", "hash_low")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        lookup(lines, common, ["hash_high", "hash_low"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )


def _ascii_lower(line: Column) -> Column:
    # Both branches agree on ASCII lines, for which the first is many times faster.
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(
            "doc_id", row_key().alias("key"), F.split(text_of(), "\n").alias("lines")
        )
        .select("doc_id", "key", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .withColumns(
            {
                "hash_high": F.xxhash64("line"),
                "hash_low": F.xxhash64(F.octet_length("line"), "line"),
            }
        )
        .drop("line")
    )


def _reassemble(docs: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    lines = F.col("lines")
    positions = F.col("dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    shortened = F.array_join(F.transform(kept, lambda position: lines[position]), "\n")
    result = F.struct(
        F.when(positions.isNull(), F.col("doc.text"))
        .otherwise(shortened)
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(positions), F.lit(0)).cast("long").alias("n_dropped"),
    )
    outcome = unique_column_name(docs, "outcome")
    return (
        join_by_key(docs, dropped, "left")
        .withColumn("lines", F.split(text_of("doc.text"), "\n"))
        .withColumn(outcome, result)
        .select("doc.*", outcome)
        .withColumns({name: F.col(outcome)[name] for name in columns})
        .drop(outcome)
    )
