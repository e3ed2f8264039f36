import re
from collections import Counter

import numpy as np
import pytest

from doorward.llm import queries
from doorward.llm.leaks import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from doorward.llm.simhash import HammingIndex, simhash
from tests.compare import rows
from tests.llm.corpora import (
    apply_random_edits,
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    recorded,
    table,
    with_clashing_columns,
)


def benchmark(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


def folded(text):
    return re.findall(r"[^\W_]+", text.lower())


def max_window_similarity(text, item):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    words = folded(text)
    item_shingles = count_shingles(folded(item))
    window_size = len(folded(item))
    windows = (count_shingles(words[i : i + window_size]) for i in range(len(words)))
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


@pytest.mark.parametrize("radius, blocks", [(0, 3), (3, 4), (11, 4), (17, 6)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(2**64, size=400, dtype=np.uint64)
    group_ids = rng.integers(3, size=400)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(400)
    ]
    query_hashes = indexed_hashes ^ np.array(flip_masks, np.uint64)
    is_near = (np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius) & (
        group_ids[:, None] == group_ids
    )
    matches = HammingIndex(indexed_hashes, group_ids, radius, blocks).search(
        query_hashes, group_ids
    )
    assert (
        list(zip(*matches[:2])) == list(zip(*np.nonzero(is_near)))
        and is_near.sum() >= 200
    )


def test_simhash_sets_each_bit_by_weighted_majority():
    features = np.array([0b011, 0b110, 0b100 + 2**63] * 2, np.uint64)
    assert simhash(
        features, np.array([1, 1, 1, 1, 1, 3]), np.array([3, 3])
    ).tolist() == [0b110, 0b100 + 2**63]


def test_benchmark_leaks_query_flags_exactly_the_contaminated_documents(
    spark, recorded_dir
):
    items = [
        " ".join(folded(text))
        for (text,) in recorded(recorded_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: " ".join(folded(text))
        for doc_id, text in recorded(recorded_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        dict(
            rows(queries.benchmark_leaks(spark, recorded_dir), "doc_id", "contaminated")
        )
        == expected
    )
    assert any(expected.values())


@pytest.mark.parametrize("block_bytes", [2**20, 9000])
def test_edited_items_are_scored_by_max_window_similarity(spark, block_bytes):
    items = {
        n: generate_text(("item", n), 15 + 2 * n, line_words=999) for n in range(50)
    }
    edited_items = [
        apply_random_edits(items[n % 50], n, n // 50).upper() for n in range(200)
    ]
    texts = {
        n: f"{generate_text(n, n % 30)} {item}, {generate_text(-n, n % 3)}"
        for n, item in enumerate(edited_items)
    }
    config = LeakSearchConfig(block_bytes=block_bytes)
    leaks_df = find_leaks(
        table(spark, texts.items()), benchmark(spark, items.items()), config
    )
    scores = [
        (n, n % 50, max_window_similarity(text, items[n % 50]))
        for n, text in texts.items()
    ]
    assert rows(leaks_df, "doc_id", "item_id", "similarity") == [
        score for score in scores if score[2] >= 0.8
    ]


def test_reports_match_position_and_matches_long_lines_individually(spark):
    question = generate_text("question", 13)
    answer = generate_text("answer", 12)
    input_rows = [
        (1, f"one two {question} {answer} end"),
        (2, f"one {question}"),
        (3, answer),
    ]
    leaks_df = find_leaks(
        table(spark, input_rows), benchmark(spark, [(7, f"{question}\n{answer}")])
    )
    assert rows(
        leaks_df, "doc_id", "item_line", "start_word", "n_words", "hamming_distance"
    ) == [
        (1, 0, 2, 25, 0),
        (2, 1, 1, 13, 0),
    ]


def test_ignores_prompt_shared_by_all_items(spark):
    prompt = generate_text("prompt", 60, line_words=999)
    docs_df = table(spark, [(1, f"{prompt} {generate_text('other', 6)}")])
    items = [(n, f"{prompt} {generate_text(n, 6)}") for n in range(100)]
    assert find_leaks(docs_df, benchmark(spark, items[:1])).count() == 1
    assert find_leaks(docs_df, benchmark(spark, items)).isEmpty()


def test_similarity_is_independent_of_benchmark_block_size(spark):
    prompts = [generate_text(("prompt", i), 60, line_words=999) for i in range(2)]
    items = [(n, f"{prompts[n // 4]} {generate_text(n, 6)}") for n in range(8)]
    mixed_prompt_text = " ".join(items[0][1].split()[5:] + prompts[1].split()[:5])
    docs_df = table(
        spark,
        [
            (1, f"{prompts[0]} {generate_text('other', 6)}"),
            (2, mixed_prompt_text),
            (3, items[7][1]),
        ],
    )
    configs = (
        LeakSearchConfig(threshold=0.7, radius=23, block_bytes=size)
        for size in (2**20, 1)
    )
    single_block_matches, multi_block_matches = (
        rows(
            find_leaks(docs_df, benchmark(spark, items), config),
            "doc_id",
            "item_id",
            "similarity",
        )
        for config in configs
    )
    assert single_block_matches == multi_block_matches and [
        match[:2] for match in single_block_matches
    ] == [(2, 0), (3, 7)]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    suffix = generate_text("long", 120_000)[-300:].partition(" ")[2]
    items = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (None, generate_text("no id", 30)),
        (4, suffix),
        *[(5, generate_text("twice", 20))] * 2,
    ]
    docs_df = with_clashing_columns(table(spark, edge_case_rows()))
    items = benchmark(spark, [*items, (6, generate_text("version one", 5))])
    flagged_df = flag_contaminated(docs_df, items)
    assert flagged_df.count() == len(edge_case_rows())
    assert rows(flagged_df.filter("contaminated"), "doc_id", "item_id", "n_items") == [
        (None, None, 1),
        (9004, 4, 1),
        (9006, 5, 1),
        (9006, 5, 1),
        (9007, 6, 1),
    ]
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.count() == len(edge_case_rows()) - 5 and preserves_clashing_columns(
        clean_df
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(
        edge_case_rows()
    )
    assert flag_contaminated(table(spark, []), items).isEmpty()
