from collections import Counter, defaultdict
from itertools import combinations

import pytest

from doorward.llm import forest, queries
from doorward.llm.forest import (
    LshForestConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.compare import rows
from tests.llm.corpora import (
    apply_random_edits,
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    recorded,
    table,
    with_clashing_columns,
    split_words,
)


def brute_force_classes(input_rows):
    def get_shingles(text):
        words = split_words((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    input_rows = sorted(input_rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [get_shingles(text) for _, text in input_rows]
    neighbors = defaultdict(list)
    for a, b in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 5 * intersection_size >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    roots = {}
    for start_node in range(len(input_rows)):
        stack = [start_node]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start_node
                stack += neighbors[node]
    return Counter(
        (input_rows[node][0], input_rows[root][0], len(neighbors[node]))
        for node, root in roots.items()
    )


def spark_classes(docs_df):
    return Counter(
        rows(near_duplicate_classes(docs_df), "doc_id", "class_id", "n_links")
    )


def test_jaccard_join_query_finds_all_links(spark, recorded_dir):
    expected = brute_force_classes(
        recorded(recorded_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.jaccard_join(spark, recorded_dir)) == sorted(
        (*row, row[0] != row[1]) for row in expected
    )


def test_prefix_length_decreases_as_target_recall_increases():
    configs = [
        LshForestConfig(target_recall=recall) for recall in (0.9, 0.99, 0.999, 0.99999)
    ]
    assert [config.shortest_prefix() for config in configs] == [8, 6, 5, 3]
    with pytest.raises(ValueError):
        LshForestConfig(trees=3).shortest_prefix()


def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "_BLOCK_TEXTS", 50)
    chain_words = split_words(generate_text("story", 400))
    banner = generate_text("banner", 60)
    input_rows = [
        *(
            (n, apply_random_edits(generate_text("crowd", 120), n, n % 4))
            for n in range(200)
        ),
        *(
            (
                500 + n,
                apply_random_edits(generate_text("crowd", 120), n // 2, 4)
                + " again" * (n % 2),
            )
            for n in range(60)
        ),
        *((1000 + n, f"{banner} {generate_text(n, 25)}") for n in range(400)),
        *(
            (2000 + n, f"{banner} {generate_text(n, 25)} more".upper())
            for n in range(20)
        ),
        *((3000 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)),
        *(
            (
                4000 + 2 * n + is_extended,
                generate_text(-n, 44 + is_extended * (10 + n % 2), 99),
            )
            for n in range(1, 60)
            for is_extended in (0, 1)
        ),
    ]
    expected = brute_force_classes(input_rows)
    assert spark_classes(table(spark, input_rows)) == expected
    assert rows(drop_near_duplicates(table(spark, input_rows)), "doc_id") == sorted(
        {(root,) for _, root, _ in expected}
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the tile row count of each verification call, using a block size of 50 texts."""
    monkeypatch.setattr(forest, "_BLOCK_TEXTS", 50)
    original_verify = forest._verified_links
    row_counts = []

    def verify_spy(docs_df, tiles_df, config):
        row_counts.append(tiles_df.count())
        return original_verify(docs_df, tiles_df, config)

    monkeypatch.setattr(forest, "_verified_links", verify_spy)
    return row_counts


def test_counting_links_in_two_large_clusters_scales_linearly(spark, tile_rows):
    def make_near_duplicate(n):
        words = split_words(generate_text(f"flood {n % 2}", 120))
        words[n // 2 % 120] = f"visitor{n}"
        return " ".join(words)

    input_rows = [(n, make_near_duplicate(n % 1000)) for n in range(1200)]
    assert spark_classes(table(spark, input_rows)) == Counter(
        (n, n % 2, 599) for n in range(1200)
    )
    assert sum(tile_rows) < LshForestConfig.trees * len(input_rows)


def test_deduplicating_large_cluster_scales_linearly(spark, tile_rows):
    input_rows = [(n, f"{generate_text('flood', 100)} visitor{n}") for n in range(1000)]
    assert rows(drop_near_duplicates(table(spark, input_rows)), "doc_id") == [(0,)]
    assert sum(tile_rows) < 3 * LshForestConfig.trees * len(input_rows)


def test_edge_case_rows_match_brute_force(spark, without_broadcasts):
    input_rows = [
        *edge_case_rows(),
        (1, "a b"),
        (2, "A  b"),
        (3, "b a"),
        (4, apply_random_edits(generate_text("long", 120_000), 0, 99)),
    ]
    assert spark_classes(
        with_clashing_columns(table(spark, input_rows))
    ) == brute_force_classes(input_rows)


def test_keeps_exactly_one_row_per_duplicate_class(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            table(spark, [*edge_case_rows(), (1, generate_text("no id", 61))])
        )
    )
    assert [row[0] for row in rows(deduplicated_df, "doc_id")] == [
        -(2**63),
        1,
        9001,
        9004,
        9005,
        9006,
        9007,
        9007,
        2**63 - 2,
    ]
    assert preserves_clashing_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert spark_classes(table(spark, [])) == Counter()
