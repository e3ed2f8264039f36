"""Approximate matching of a reference text by word-level edit distance, with a diff of the best match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class Alignment:
    """The matched span ``words[first:last]``, with an (expected, actual) pair of word lists for each difference."""

    first: int
    last: int
    equal_words: int
    edits: int
    differences: list[tuple[list[str], list[str]]]


def find_best_alignment(reference: Sequence[str], words: Sequence[str]) -> Alignment:
    """Find the span of ``words`` with the smallest Levenshtein distance to ``reference``."""
    is_mismatch = np.array(reference, object)[:, None] != np.array(words, object)
    insertion_costs = np.arange(len(words) + 1)
    distances = np.zeros((len(reference) + 1, len(insertion_costs)), np.int64)
    for row in range(1, len(distances)):
        distances[row, 0] = row
        distances[row, 1:] = np.minimum(
            distances[row - 1, :-1] + is_mismatch[row - 1], distances[row - 1, 1:] + 1
        )
        distances[row] = (
            np.minimum.accumulate(distances[row] - insertion_costs) + insertion_costs
        )

    row = len(reference)
    col = int(distances[-1].argmin())
    end, pairs = col, []
    while row:
        is_diagonal = (
            col > 0
            and distances[row, col]
            == distances[row - 1, col - 1] + is_mismatch[row - 1, col - 1]
        )
        is_deletion = (
            not is_diagonal and distances[row, col] == distances[row - 1, col] + 1
        )
        expected = reference[row := row - 1] if is_diagonal or is_deletion else None
        pairs.append((expected, None if is_deletion else words[col := col - 1]))
    runs = groupby(reversed(pairs), lambda pair: pair[0] == pair[1])
    diff_spans = [list(run) for is_equal, run in runs if not is_equal]
    differences = [
        tuple([word for word in side if word] for side in zip(*span))
        for span in diff_spans
    ]
    return Alignment(
        col,
        end,
        len(pairs) - sum(map(len, diff_spans)),
        int(distances[-1, end]),
        differences,
    )
