import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorward.llm import queries
from doorward.llm.cascade import (
    RULES,
    Rule,
    RuleProfile,
    apply_rules,
    first_failed_rule,
    filter_passing,
    order_rules,
    profile_rules,
)
from doorward.llm.measures import TextMetrics
from tests.compare import get_query_plan, rows
from tests.llm.corpora import (
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    recorded,
    table,
    with_clashing_columns,
    split_words,
)

BASIC_METRICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
REPETITIVE_TEXT = st.lists(
    st.sampled_from(["a ", "a ", "a\n", "é😀# ", "\n", "\r\n"]), max_size=40
).map("".join)


def basic_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXT, min_size=1))
def test_batch_metrics_match_brute_force(texts):
    metrics = TextMetrics(pa.array(texts))
    assert list(
        zip(*(getattr(metrics, name).tolist() for name in BASIC_METRICS))
    ) == list(map(basic_counts, texts))
    assert all(len(rule.rejects(metrics)) == len(texts) for rule in RULES)


def test_quality_rules_query_matches_reference_counts_and_labels(spark, recorded_dir):
    result_df = queries.quality_rules(spark, recorded_dir)
    counts = {
        doc_id: basic_counts(text)
        for doc_id, text in recorded(recorded_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, *n, n[0] < 20 or 100 * n[4] > 30 * n[0])
        for doc_id, n in sorted(counts.items())
    ]
    assert rows(result_df, "doc_id", *BASIC_METRICS, "base_failed") == expected
    assert result_df.filter(
        "base_failed AND kept"
    ).isEmpty() and "Exchange" not in get_query_plan(result_df)
    passed_by_id = dict(rows(result_df, "doc_id", "kept"))
    labels = recorded(recorded_dir, "labels", "doc_id", "quality")
    assert sum(
        passed_by_id[doc_id] == bool(quality) for doc_id, quality in labels
    ) > 0.97 * len(labels)


def test_each_rule_rejects_matching_low_quality_text():
    # Synthetic text, deliberately corrupted for this test.
    words = split_words(generate_text("clean", 100))
    text_by_rule = {
        None: " ".join(words[:20]),
        "too_short": " ".join(words[:19]),
        "repeated_phrases": " ".join(words[:84] + words[:16]),
        "repeated_lines": "\n".join(f"{word}\nmenu\nhome" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": "### ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(100, 200))),
        "word_length": " ".join(word * 5 for word in words),
    }
    assert first_failed_rule(
        pa.array(text_by_rule.values()), RULES
    ).to_pylist() == list(text_by_rule)
    assert first_failed_rule(
        pa.array([" ".join(words[:85] + words[:15])]), RULES
    ).to_pylist() == [None]


def test_rejected_text_skips_later_rules():
    seen_word_counts = []
    spy_rule = Rule(
        "watching",
        lambda text: seen_word_counts.extend(text.n_words) or text.n_words < 0,
    )
    first_failed_rule(
        pa.array(["short", generate_text(0, 30), ""]), [RULES[0], spy_rule]
    )
    assert seen_word_counts == [30]


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("idle", "dear", "overlapping", "cheap")]
    outcomes = {
        frozenset({"cheap", "overlapping", "dear"}): 30,
        frozenset({"dear"}): 40,
        frozenset(): 30,
    }
    profile = RuleProfile(
        {"idle": 3.0, "dear": 10.0, "overlapping": 2.0, "cheap": 1.0}, outcomes
    )
    assert [rule.name for rule in order_rules(rules, profile)] == [
        "cheap",
        "dear",
        "overlapping",
        "idle",
    ]


def test_profile_rules_measures_cost_and_selectivity(spark):
    slow_rule = Rule("slow", lambda text: text.n_words < 20 + 0 * sum(range(5_000_000)))
    profile = profile_rules(
        table(spark, [(n, generate_text(n, n)) for n in range(50)]),
        [slow_rule, RULES[0]],
    )
    assert profile.outcomes == {frozenset({"slow", "too_short"}): 20, frozenset(): 30}
    assert order_rules([slow_rule, RULES[0]], profile) == [RULES[0], slow_rule]


def test_edge_case_rows_are_evaluated_independently(spark):
    docs_df = with_clashing_columns(table(spark, edge_case_rows()))
    evaluated_df = apply_rules(docs_df)
    passing_df = filter_passing(docs_df)
    expected = Counter(
        (doc_id, len(split_words(text)) >= 20) for doc_id, text in edge_case_rows()
    )
    assert Counter(rows(evaluated_df, "doc_id", "kept")) == expected
    assert rows(passing_df, "doc_id", "text") == rows(
        evaluated_df.filter("kept"), "doc_id", "text"
    )
    assert preserves_clashing_columns(
        evaluated_df, "kept", "rejected_by"
    ) and preserves_clashing_columns(passing_df)
    assert rows(apply_rules(table(spark, []))) == []
