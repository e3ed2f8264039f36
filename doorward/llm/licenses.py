"""Detect license notices using conditional compression.

A block of text compresses better when its wording is in the compressor's dictionary. Each block around a license
keyword is therefore compressed with every template as a raw zstandard dictionary, and templates are ranked by bytes
saved. Compression cannot distinguish version 2 from version 3, so the top candidates are then aligned word by word.

The scan requires no shuffle, and only texts containing a keyword are passed to Python.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.llm.documents import text_of
from doorward.llm.notices import TEMPLATES, Template
from doorward.llm.wording import Alignment, find_best_alignment
from doorward.llm.workers import make_text_udf

# Every template contains one of these keywords. The regex behaves the same in Java and Python.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights|copyright|permission|redistribut|released"
)

# Words whose presence or absence changes the license terms. The same applies to version numbers.
_DECISIVE_WORDS = frozenset(
    "no not never without only later lesser affero nc nd sa noncommercial noderivatives sharealike".split()
)
# A negation immediately before a notice, separated from it only by whitespace and comment markers.
_NEGATION_PATTERN = re.compile(r"(?i)\b(not|never|no\s+longer|\w+n['’]t)[\s*#/]+\Z")
_NEGATION_LOOKBACK = 64
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
# A negative level leaves literals uncompressed, so savings reflect matched text rather than Huffman table differences.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    -1, source_size=4096, min_match=4
)
# Savings are noisy by a few bytes, so all templates within this ratio of the best are treated as tied.
_MIN_RATIO_TO_BEST = 0.7

_NOTICE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("saved_bytes", pa.int32()),
        (
            "differences",
            pa.list_(pa.struct([("expected", pa.string()), ("found", pa.string())])),
        ),
        ("confirmed", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates and match thresholds for license detection.

    A template is a candidate for a block if it saves more than ``min_saving`` of what a verbatim copy would save.
    The best match is confirmed if the fraction of changed words is at most ``max_changed`` and none of them affects
    the license terms. Otherwise it is reported as altered, provided that fraction is at most ``max_altered``.
    """

    templates: tuple[Template, ...] = TEMPLATES
    cues: str = LICENSE_KEYWORD_PATTERN
    min_saving: float = 0.4
    max_changed: float = 0.1
    max_altered: float = 0.3

    def __post_init__(self):
        if undetectable_licenses := [
            template.license
            for template in self.templates
            if not re.search(self.cues, template.text)
        ]:
            raise ValueError(
                f"These templates hold no cue and could never be found: {undetectable_licenses}"
            )


def scan_licenses(
    docs: DataFrame, scan: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Add the ``notices`` found anywhere in each text, and the sorted ``licenses`` of the confirmed ones.

    Each notice has a ``license``, ``start`` and ``end`` offsets in code points, the ``saved_bytes`` used for ranking,
    its ``differences`` from the template, and a ``confirmed`` flag. Case, punctuation and line breaks are ignored.
    When notices overlap, the one with the best word alignment is kept, with ties broken by bytes saved. A negation
    just before a notice, as in "not licensed under", is recorded as a difference and leaves the notice unconfirmed.

    Rows are scanned independently, so null ids and duplicate rows have no effect. A null or empty text has no
    notices. Existing ``notices`` and ``licenses`` columns are overwritten; all others pass through. Empty input
    produces an empty result.
    """

    def find_notices(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(scan)
        return pa.array(
            [scanner.notices(text) for text in texts.to_pylist()], pa.list_(_NOTICE)
        )

    candidate_text = F.when(text_of().rlike(scan.cues), text_of()).otherwise("")
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    scanned = docs.withColumn(
        "notices",
        make_text_udf(docs.sparkSession, find_notices, pa.list_(_NOTICE))(
            candidate_text
        ),
    )
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct(confirmed["license"]))
    )


def _normalize_word(word: re.Match) -> str:
    return word[0].lower().replace("licenc", "licens")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(compression_params=_COMPRESSION, dict_data=raw_dict)


def _as_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _TemplateDictionary:
    """A license template prepared as a compression dictionary."""

    def __init__(
        self, template: Template, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.wording = [_normalize_word(word) for word in _WORD.finditer(template.text)]
        text = _as_bytes(self.wording)
        self.compress = _compressor(text).compress
        self.full_saving = len(baseline_compressor.compress(text)) - len(
            self.compress(text)
        )


@dataclass(frozen=True)
class _TemplateMatch:
    dictionary: _TemplateDictionary
    saved_bytes: int
    fit: Alignment

    @property
    def merit(self) -> tuple[int, int]:
        return self.fit.equal_words - 2 * self.fit.edits, self.saved_bytes


class _Scanner:
    def __init__(self, scan: LicenseScanConfig):
        self._scan = scan
        self._cues = re.compile(scan.cues)
        self._plain = _compressor(b"")
        # Short notices are hard to detect in a long block, so group templates by their maximum span in words.
        self._by_reach: dict[int, list[_TemplateDictionary]] = defaultdict(list)
        for template in scan.templates:
            dictionary = _TemplateDictionary(template, self._plain)
            self._by_reach[
                2 ** int(len(dictionary.wording) * (1 + scan.max_altered)).bit_length()
            ].append(dictionary)

    def notices(self, text: str) -> list[tuple]:
        tokens = list(_WORD.finditer(text))
        is_covered, notices = bytearray(len(tokens)), []
        matches = self._readings(list(map(_normalize_word, tokens)))
        for match in sorted(
            matches, key=lambda candidate: candidate.merit, reverse=True
        ):
            alignment = match.fit
            if not any(is_covered[alignment.first : alignment.last]):
                is_covered[alignment.first : alignment.last] = [True] * (
                    alignment.last - alignment.first
                )
                span = tokens[alignment.first].start(), tokens[alignment.last - 1].end()
                differences = [
                    (" ".join(expected), " ".join(found))
                    for expected, found in alignment.differences
                ]
                if negation := _NEGATION_PATTERN.search(
                    text, max(span[0] - _NEGATION_LOOKBACK, 0), span[0]
                ):
                    differences.insert(0, ("", negation[1].lower()))
                match_details = (
                    match.saved_bytes,
                    differences,
                    not negation and self._holds(match),
                )
                notices.append((match.dictionary.license, *span, *match_details))
        return sorted(notices, key=lambda notice: notice[1])

    def _holds(self, match: _TemplateMatch) -> bool:
        changed_words = [
            word
            for difference in match.fit.differences
            for side in difference
            for word in side
        ]
        has_version = any(word[0].isdigit() for word in match.dictionary.wording)
        alters_terms = any(
            word in _DECISIVE_WORDS or (has_version and word[0].isdigit())
            for word in changed_words
        )
        return not alters_terms and match.fit.edits <= self._scan.max_changed * len(
            match.dictionary.wording
        )

    def _readings(self, words: list[str]) -> Iterator[_TemplateMatch]:
        """Yield template matches from the blocks around each license keyword.

        Blocks are twice their templates' maximum span and overlap by half, so every notice fits entirely in one.
        """
        keyword_positions = [
            pos for pos, word in enumerate(words) if self._cues.search(word)
        ]
        for max_span, dictionaries in self._by_reach.items():
            for start in sorted(
                {
                    max(pos // max_span - lookback, 0) * max_span
                    for pos in keyword_positions
                    for lookback in (0, 1)
                }
            ):
                block = words[start : start + 2 * max_span]
                while match := self._winner(block, dictionaries):
                    alignment = match.fit
                    block[alignment.first : alignment.last] = [""] * (
                        alignment.last - alignment.first
                    )
                    yield replace(
                        match,
                        fit=replace(
                            alignment,
                            first=start + alignment.first,
                            last=start + alignment.last,
                        ),
                    )

    def _winner(
        self, block: list[str], dictionaries: list[_TemplateDictionary]
    ) -> _TemplateMatch | None:
        """Return the best template match in the block, or None. Candidates are aligned in order of bytes saved."""
        text = _as_bytes(block)
        baseline_size = len(self._plain.compress(text))
        min_saving = self._scan.min_saving
        savings = [
            (baseline_size - len(dictionary.compress(text)), dictionary)
            for dictionary in dictionaries
        ]
        candidates = [
            (saved, entry)
            for saved, entry in savings
            if saved > max(min_saving * entry.full_saving, 0)
        ]
        candidates.sort(key=lambda candidate: -candidate[0])
        while candidates:
            top_candidates = [
                (saved, entry)
                for saved, entry in candidates
                if saved >= _MIN_RATIO_TO_BEST * candidates[0][0]
            ]
            matches = [
                _TemplateMatch(entry, saved, find_best_alignment(entry.wording, block))
                for saved, entry in top_candidates
            ]
            best_match = max(
                matches, key=lambda match: (self._is_recognizable(match), match.merit)
            )
            if self._is_recognizable(best_match):
                return best_match
            candidates = candidates[len(top_candidates) :]
        return None

    def _is_recognizable(self, match: _TemplateMatch) -> bool:
        max_edits = self._scan.max_altered * len(match.dictionary.wording)
        return match.fit.equal_words > 0 and match.fit.edits <= max_edits


@lru_cache(maxsize=1)
def _get_scanner(scan: LicenseScanConfig) -> _Scanner:
    return _Scanner(scan)
