"""Apply quality rules as a short-circuit cascade, ordered by rejections per unit of CPU time."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.llm.documents import text_of
from doorward.llm.measures import TextMetrics
from doorward.llm.workers import make_text_udf, ship_code, text_slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 2000

_PROFILING_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` returns a boolean mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


RULES = (
    Rule("too_short", lambda metrics: metrics.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda metrics: 100 * metrics.n_repeat_words
        > MAX_REPEAT_PERCENT * metrics.n_words,
    ),
    Rule("repeated_lines", lambda metrics: metrics.n_dup_lines > 0.5 * metrics.n_lines),
    Rule("stuttering", lambda metrics: metrics.n_stutters > 0.3 * metrics.n_words),
    Rule("symbols", lambda metrics: metrics.n_symbols > 0.2 * metrics.n_words),
    Rule("shouting", lambda metrics: metrics.n_upper_words > 0.4 * metrics.n_words),
    Rule(
        "few_letters",
        lambda metrics: metrics.n_letterless_words > 0.4 * metrics.n_words,
    ),
    Rule(
        "word_length",
        lambda metrics: (metrics.word_chars < 2 * metrics.n_words)
        | (metrics.word_chars > 15 * metrics.n_words),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: CPU seconds per rule and text counts per set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Run and time every rule on the executors, using a uniform sample of about ``sample_rows`` texts."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in text_slices(batch["text"])
        ):
            seconds, rejection_masks = [], []
            for rule in rules:
                start_time = time.thread_time()
                rejection_masks.append(rule.rejects(TextMetrics(texts)).tolist())
                seconds.append(time.thread_time() - start_time)
            yield pa.record_batch({"seconds": [seconds], "verdicts": [rejection_masks]})

    ship_code(docs.sparkSession)
    sample_df = docs.select(text_of().alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profile_df = sample_df.repartition(_PROFILING_TASKS).mapInArrow(
        profile_partition, "seconds array<double>, verdicts array<array<boolean>>"
    )
    names = [rule.name for rule in rules]
    seconds = Counter(dict.fromkeys(names, 0.0))
    outcomes = Counter()
    for result in profile_df.collect():
        seconds.update(dict(zip(names, result.seconds)))
        outcomes.update(
            frozenset(name for name, failed in zip(names, row) if failed)
            for row in zip(*result.verdicts)
        )
    return RuleProfile(seconds, outcomes)


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by the number of remaining texts they reject per second.

    Rules overlap, so each is scored only on texts that passed the preceding rules. Ties are broken by
    lowest cost, then by input order.
    """
    pending, remaining, ordered = list(rules), dict(profile.outcomes), []

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = max(profile.seconds[rule.name], 1e-9)
        return (
            sum(
                count
                for failed_rules, count in remaining.items()
                if rule.name in failed_rules
            )
            / cost,
            -cost,
        )

    while pending:
        ordered.append(best := max(pending, key=score_rule))
        pending.remove(best)
        remaining = {
            failed_rules: count
            for failed_rules, count in remaining.items()
            if best.name not in failed_rules
        }
    return ordered


def first_failed_rule(texts: pa.Array, rules: Sequence[Rule]) -> pa.Array:
    """Return the name of the first rule each text fails, or null if all pass. Rejected texts skip later rules."""
    names = np.full(len(texts), None, object)
    passing_indices = np.arange(len(texts))
    metrics = TextMetrics(texts)
    for rule in rules:
        if len(passing_indices) and (is_rejected := rule.rejects(metrics)).any():
            names[passing_indices[is_rejected]] = rule.name
            passing_indices = passing_indices[~is_rejected]
            metrics = TextMetrics(texts.take(passing_indices))
    return pa.array(names, pa.string())


def _rejected_by(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> Column:
    ordered = order_rules(rules, profile_rules(docs, rules, sample_rows))
    return make_text_udf(
        docs.sparkSession, lambda texts: first_failed_rule(texts, ordered), pa.string()
    )(text_of())


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add the columns ``rejected_by`` (the first failed rule) and ``kept`` (true if all rules pass).

    Sampling affects only the rule order, so ``kept`` is deterministic. For a text that fails several rules,
    ``rejected_by`` may vary between runs with the measured timings.

    Each row is evaluated independently on its full text, without a shuffle, so null ids and duplicate rows
    have no effect. Null or empty text has zero words. Input columns are preserved, except the two above,
    which are overwritten. Empty input produces empty output.
    """
    evaluated_df = docs.withColumn(
        "rejected_by", _rejected_by(docs, rules, sample_rows)
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def filter_passing(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass all rules, unchanged. See ``apply_rules``."""
    return docs.filter(_rejected_by(docs, rules, sample_rows).isNull())
