import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorward.llm import queries, tokens
from doorward.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from doorward.llm.tables import tokenizer_path
from tests.compare import records, rows
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    recorded,
    table,
    with_clashing_columns,
)

TRICKY_TEXT = st.text("aJ\u030c,!Σ's1 .\t\n\x0b\x1c\u0301\u00a0") | st.just(
    "a<|endoftext|> <|ENDOFTEXT|>"
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


def sequence_lengths(chunks_df) -> list[int]:
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == length_by_sequence[sequence_id] and length > 0
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = [bin_index, bin_loads[bin_index]]
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(first_fit_decreasing(sizes, 20).tolist())) == expected


@settings(deadline=None)
@given(texts=st.lists(st.text() | TRICKY_TEXT, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encode, encoder, texts):
    assert encoder.works_by_word
    assert encoder(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_token_ids_are_correct_after_cache_eviction(encode, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    for text in [generate_text(seed % 3, 100) for seed in range(6)]:
        assert encoder(pa.array([text])).to_pylist() == [encode(text)]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = os.path.join(os.path.dirname(tokenizer_path()), "byte_bpe_50k.json")
    encoder = tokens.Encoder(Path(path).read_text(encoding="utf-8"))
    text = "Two  spaces\nand a line."
    assert encoder(pa.array([text])).to_pylist() == [
        Tokenizer.from_file(path).encode(text).ids
    ]


def test_sequence_packing_query_packs_each_token_once_with_little_padding(
    spark, recorded_dir, encode
):
    chunks_df = queries.sequence_packing(spark, recorded_dir)
    expected = []
    for doc_id, text in recorded(recorded_dir, "documents", "doc_id", "text"):
        token_ids = np.array([*encode(text), 2], "<u4")
        chunks = {
            start: token_ids[start : start + 4096]
            for start in range(0, len(token_ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(token_ids))
            for start, chunk in chunks.items()
        ]
    assert rows(
        chunks_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == sorted(expected)
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_grouping_depends_on_seed_not_partitioning(spark):
    input_rows = [(n, generate_text(n, n % 40)) for n in range(200)]

    def run_packing(n_partitions, seed):
        return rows(
            pack_documents(
                table(spark, input_rows, n_partitions),
                tokenizer_path(),
                2,
                64,
                5000,
                seed,
            )
        )

    assert run_packing(1, seed=0) == run_packing(5, seed=0) != run_packing(5, seed=1)


def test_packs_all_edge_case_rows_and_spreads_hot_key_across_groups(spark, encode):
    input_rows = [*edge_case_rows(), *[(5, "hot")] * 300]
    chunks_df = pack_documents(
        with_clashing_columns(table(spark, input_rows)),
        tokenizer_path(),
        2,
        group_bytes=100_000,
    )
    token_counts = Counter(
        (row["doc_id"], token_id)
        for row in records(chunks_df)
        for token_id in np.frombuffer(row["ids"], "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token_id)
        for doc_id, text in input_rows
        for token_id in [*encode(text), 2]
    )
    assert max(sequence_lengths(chunks_df)) == 4096
    assert (
        len(
            {
                sequence_id >> 32
                for (sequence_id,) in rows(
                    chunks_df.filter("doc_id = 5"), "sequence_id"
                )
            }
        )
        > 8
    )
    assert rows(pack_documents(table(spark, []), tokenizer_path(), 2)) == []


@pytest.mark.parametrize("last_text, padding", [("", 0), ("c", 3)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, encode, last_text, padding
):
    chunks_df = pack_documents(
        table(spark, [(1, last_text), (2, "a b")]), tokenizer_path(), 2, capacity=8
    )
    (sequence,) = records(assemble_sequences(chunks_df, pad_id=7, capacity=8))
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [
        *encode("a b"),
        2,
        *encode(last_text),
        2,
        *[7] * padding,
    ]
    assert sequence["offsets"] == [0, 3]
