import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorward.llm import queries
from doorward.llm.repeats import partition_requests, remove_repeated_passages
from doorward.session import applied_settings
from tests.compare import assert_results_equal, get_query_plan, records, rows
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    run_duckdb_query,
    table,
    with_clashing_columns,
    split_words,
)


def remove_repeats_brute_force(input_rows, window):
    seen, results = set(), Counter()
    for doc_id, text in sorted(
        input_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[
            doc_id, remaining_words, len(words), len(removed), frozenset(removed)
        ] += 1
    return results


def remove_repeats_with_automata(docs, window, **settings):
    def expand_spans(spans):
        return frozenset(
            pos for span in spans for pos in range(span["start"], span["end"])
        )

    return Counter(
        (
            row["doc_id"],
            tuple(split_words(row["text"])),
            row["n_words"],
            row["n_removed"],
            expand_spans(row["removed"]),
        )
        for row in records(remove_repeated_passages(docs, window, **settings))
    )


def test_substring_dedup_matches_duckdb(spark, recorded_dir):
    assert_results_equal(
        queries.substring_dedup(spark, recorded_dir),
        run_duckdb_query("substring_dedup", recorded_dir),
    )


@pytest.mark.parametrize("window", [2, 9, 13])
def test_small_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    input_rows = [
        (n, " ".join(rng.choices(["a", "aa"], k=rng.randrange(80))))
        for n in rng.sample(range(999), 150)
    ]
    assert remove_repeats_with_automata(
        table(spark, input_rows), window
    ) == remove_repeats_brute_force(input_rows, window)


def test_partial_periodic_and_long_repeats_and_edge_cases_match_brute_force(spark):
    passage = split_words(generate_text("passage", 90))
    rng = random.Random(0)
    excerpts = [
        " ".join(passage[rng.randrange(40) : rng.randrange(50, 91)]) for _ in range(80)
    ]
    input_rows = [
        *(
            (n, f"{generate_text(n, n % 7)} {excerpt}\n{generate_text(-n, n % 5)}")
            for n, excerpt in enumerate(excerpts)
        ),
        (100, "go " * 21),
        (101, "one two three " * 40 + "one"),
        (102, " ".join(passage[:19])),
        (10_000, apply_random_edits(generate_text("long", 120_000), 0, 50)),
        *edge_case_rows(),
    ]
    assert remove_repeats_with_automata(
        with_clashing_columns(table(spark, input_rows)), 20
    ) == remove_repeats_brute_force(input_rows, 20)


@pytest.mark.parametrize("audience_shards", [1, 3])
def test_passage_in_every_document_is_deduplicated_across_shard_groups(
    spark, audience_shards
):
    input_rows = [
        (
            n,
            f"{generate_text(n, 5)} {generate_text('notice', 60)} {generate_text(-n, n % 4)}",
        )
        for n in range(200)
    ]
    assert remove_repeats_with_automata(
        table(spark, input_rows), 20, audience_shards=audience_shards
    ) == remove_repeats_brute_force(input_rows, 20)


@pytest.mark.parametrize("crowd", [0, 100, 10**9])
def test_hot_phrase_in_varying_contexts_is_unaffected_by_skew_threshold_and_batching(
    spark, crowd
):
    input_rows = [
        (
            n,
            f"{generate_text(n % 11, 15)} {generate_text('motto', 12)} {generate_text(-(n % 7), 15)}",
        )
        for n in range(200)
    ]
    with applied_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert remove_repeats_with_automata(
            table(spark, input_rows), 20, crowd=crowd
        ) == remove_repeats_brute_force(input_rows, 20)


def test_many_near_duplicates_with_different_edits_match_brute_force(spark):
    original = split_words(generate_text("original", 300))
    rng = random.Random(0)
    edits = [set(rng.sample(range(300), 3)) for _ in range(400)]
    near_duplicates = [
        [f"é{n}" if pos in edits[n] else word for pos, word in enumerate(original)]
        for n in range(400)
    ]
    input_rows = [(n, " ".join(words)) for n, words in enumerate(near_duplicates)]
    assert remove_repeats_with_automata(
        table(spark, input_rows), 20, audience_shards=5
    ) == remove_repeats_brute_force(input_rows, 20)


def test_hot_passage_requests_are_balanced_across_partitions(spark):
    passage_columns = {"origin_order": F.lit(1), "block": F.lit(0)}
    requests = partition_requests(
        spark.range(100_000).toDF("shard").withColumns(passage_columns),
        audience_shards=500,
    )
    partition_sizes = rows(requests.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 8 and max(partition_sizes) < (25_000,)


def test_preserves_remaining_whitespace_and_shuffles_text_once(spark):
    result = remove_repeated_passages(
        table(spark, [(1, "a b c"), (2, " x\n\na\tb  c y\r\nz a b c\n")]), window=3
    )
    assert {row["doc_id"]: row["text"] for row in records(result)} == {
        1: "a b c",
        2: " x\n\ny\r\nz ",
    }
    assert len(re.findall(r"\) ReusedExchange", get_query_plan(result))) == 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats_with_automata(table(spark, []), 20) == Counter()
