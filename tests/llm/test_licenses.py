import textwrap
from collections import Counter

import pytest

from doorward.llm import queries
from doorward.llm.licenses import LicenseScanConfig, scan_licenses
from doorward.llm.notices import TEMPLATES, Template
from doorward.llm.wording import Alignment, find_best_alignment
from tests.compare import get_query_plan, records, rows
from tests.llm.corpora import (
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    recorded,
    table,
    with_clashing_columns,
)


def notices(spark, texts, config=LicenseScanConfig()):
    scanned_df = scan_licenses(table(spark, enumerate(texts)), config).orderBy("doc_id")
    return [row["notices"] for row in records(scanned_df)]


def test_best_alignment_lists_each_difference():
    alignment = find_best_alignment(
        "a b c d e f g h i".split(), "x a b new c d other f g i y".split()
    )
    assert (
        alignment.edits == 3
        and alignment.first == 1
        and alignment.differences[:2] == [([], ["new"]), (["e"], ["other"])]
    )
    assert find_best_alignment(["a", "b"], ["b", "a", "b", "a"]) == Alignment(
        1, 3, 2, 0, []
    )


def test_license_scan_query_finds_exactly_the_declared_licenses(spark, recorded_dir):
    license_by_phrase = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = {
        doc_id: [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase.lower() in text.lower()
        ]
        for doc_id, text in recorded(recorded_dir, "documents", "doc_id", "text")
    }
    result_df = queries.license_scan(spark, recorded_dir)
    assert dict(rows(result_df, "doc_id", "licenses")) == expected and any(
        expected.values()
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_distinguishes_similar_templates_at_any_offset(spark):
    cases = [
        (template, generate_text((template, n), 37 * n))
        for template in TEMPLATES
        for n in range(5)
    ]
    texts = [
        f"{prefix}\n{textwrap.fill(template.text.upper(), 50, subsequent_indent=' * ')}\n{prefix[::-1]}"
        for template, prefix in cases
    ]
    for (template, prefix), matches in zip(cases, notices(spark, texts), strict=True):
        summary = [
            (
                notice["license"],
                notice["start"],
                notice["differences"],
                notice["confirmed"],
            )
            for notice in matches
        ]
        assert summary == [(template.license, len(prefix) + 1, [], True)]


def test_confirms_minor_rewording_but_not_material_changes(spark):
    # Notices deliberately altered for the test.
    permissive_text = TEMPLATES[0].text
    texts = [
        permissive_text.replace("any person", "anybody"),
        permissive_text.replace("hereby granted", "not granted"),
        "Licensed under the Apache License, Version 1.1",
    ]
    reworded, negated_grant, other_version = (
        notice for (notice,) in notices(spark, texts)
    )
    assert reworded["confirmed"] and reworded["differences"] == [
        {"expected": "any person", "found": "anybody"}
    ]
    assert not negated_grant["confirmed"] and negated_grant["differences"] == [
        {"expected": "hereby", "found": "not"}
    ]
    assert not other_version["confirmed"] and other_version["license"] == "Apache-2.0"


def test_notice_negated_in_same_sentence_is_not_confirmed(spark):
    prefixes = [
        "This file is NOT\n * ",
        "It is no longer ",
        "It isn't ",
        "Like it or not. ",
        "A tale of a knot ",
    ]
    matches = [
        notice
        for (notice,) in notices(
            spark, [f"{prefix}licensed under CC BY 4.0" for prefix in prefixes]
        )
    ]
    assert [notice["confirmed"] for notice in matches] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert matches[0]["differences"] == [{"expected": "", "found": "not"}]


def test_finds_multiple_notices_and_ignores_unrelated_license_mentions(spark):
    notices_text = "All rights reserved. All rights reserved. Licenced under CC BY-SA 4.0. Released under the MIT License."
    unrelated_text = (
        "She lost her driving license, and the rights of all passengers were under review. "
        * 500
    )
    matches, unrelated_matches = notices(spark, [notices_text, unrelated_text])
    assert [
        notices_text[notice["start"] : notice["end"]] for notice in matches
    ] == notices_text[:-1].split(". ")
    assert unrelated_matches == []


def test_custom_templates_require_matching_cue_pattern(spark):
    custom_templates = (
        Template("House-Rules", "Shared for study within the house only."),
    )
    with pytest.raises(ValueError):
        LicenseScanConfig(custom_templates)
    assert notices(
        spark,
        [custom_templates[0].text],
        LicenseScanConfig(custom_templates, cues="(?i)study"),
    )[0][0]["confirmed"]


def test_edge_case_rows_are_scanned_without_truncation(spark):
    input_rows = [
        *edge_case_rows(),
        (1, generate_text("long", 120_000) + " Released under the MIT License"),
    ]
    scanned_df = scan_licenses(with_clashing_columns(table(spark, input_rows)))
    actual = Counter(
        (doc_id, *licenses)
        for doc_id, licenses in rows(scanned_df, "doc_id", "licenses")
    )
    assert actual == Counter(
        [*((doc_id,) for doc_id, _ in edge_case_rows()), (1, "MIT")]
    )
    assert preserves_clashing_columns(scanned_df, "notices", "licenses")
    assert notices(spark, []) == []
