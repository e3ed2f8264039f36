"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.llm.tables import TABLES
from doorward.sources.catalog import create_literal_dataframe, table_path
from doorward.statements import statement

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key doc digest root count group lines line position dropped shard slot kept rejected_by n_words n_lines "
    "notices licenses host path features size order payload draw _corpus_share _corpus_outcome _salt odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, line_words: int = 25) -> str:
    rng = random.Random(str(seed))
    parts = []
    for i in range(1, n_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5)))
        parts.append(word + "." * (i % 9 == 0) + ("\n" if i % line_words == 0 else " "))
    return "".join(parts).strip()


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text and word, duplicate rows, a reused ID and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, generate_text("long", 120_000)),
        (9005, "x" * 300_000),
        (9006, generate_text("twice", 60)),
        (9006, generate_text("twice", 60)),
        (9007, generate_text("version one", 60)),
        (9007, generate_text("version two", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), generate_text("least", 30)),
        (
            2**63 - 2,
            "\0 a\u00a0b \u2028 😀 İ ß \u0085 " + generate_text("greatest", 30),
        ),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_literal_dataframe(
        spark, rows, {"doc_id": "long", "text": "string"}
    ).repartition(n_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )


def preserves_clashing_columns(result_df: DataFrame, *overwritten_columns: str) -> bool:
    passthrough_rows = (
        result_df.select(
            *[
                f"`{name}`"
                for name in CONFLICTING_COLUMN_NAMES
                if name not in overwritten_columns
            ]
        )
        .distinct()
        .collect()
    )
    return {value for row in passthrough_rows for value in row} == {"theirs"}


def recorded(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.execute(
                f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{table_path(data_dir, view)}')"
            )
        return connection.sql(statement(name)).to_arrow_table()
