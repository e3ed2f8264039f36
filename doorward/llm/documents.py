"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.operators.lookup import lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SIGN_BIT = -(2**63)
_NULL_ID_HEX = "FF" * 9


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> Column:
    """Build a 17-byte key that sorts by id (nulls last), with a content hash to distinguish rows sharing an id.

    It is safe to use as a join key even with null or duplicate ids, and does not cause join fan-out.
    """
    sortable_id = F.lpad(
        F.hex(F.col(id_column).cast("long").bitwiseXOR(_SIGN_BIT)),
        len(_NULL_ID_HEX),
        "0",
    )
    content_hash = F.lpad(F.hex(F.xxhash64(*map(text_of, content_columns))), 16, "0")
    return F.unhex(F.concat(F.coalesce(sortable_id, F.lit(_NULL_ID_HEX)), content_hash))


def extract_id_from_key(key: Column) -> Column:
    """Decode the original id from a key built by ``row_key``."""
    id_hex = F.substring(F.hex(key), 1, len(_NULL_ID_HEX))
    return F.when(
        id_hex != _NULL_ID_HEX,
        F.conv(id_hex, 16, -10).cast("long").bitwiseXOR(_SIGN_BIT),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_corpus_{name}"
    while name in existing_names:
        name += "_"
    return name


def join_by_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join ``lookup_df`` on ``key``, nesting the document columns in a ``doc`` struct to avoid name collisions."""
    return lookup(
        docs.select(row_key().alias("key"), F.struct("*").alias("doc")),
        lookup_df,
        ["key"],
        how,
    )


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document ``text`` to each row by joining on ``key``. Only matching texts are shuffled."""
    keyed_df = docs.select(row_key().alias("key"), text_of().alias("text"))
    return df.join(
        lookup(
            keyed_df, df.select("key").distinct(), ["key"], "left_semi"
        ).dropDuplicates(["key"]),
        "key",
    )


def group_count(docs: DataFrame, group_bytes: int) -> int:
    """Return the number of groups needed to split the documents into about ``group_bytes`` each."""
    row_overhead = 64
    total_bytes = (
        docs.agg(F.sum(F.octet_length(text_of()).cast("long") + row_overhead)).first()[
            0
        ]
        or 0
    )
    return max(1, math.ceil(total_bytes / group_bytes))
