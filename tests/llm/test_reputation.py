import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorward.llm import queries
from doorward.llm.reputation import score_quality, parse_site, with_site_priors
from doorward.llm.tables import read_table
from doorward.sources.catalog import create_literal_dataframe
from tests.compare import records, rows
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    recorded,
    table,
    with_clashing_columns,
)


def labels(spark, label_rows):
    return create_literal_dataframe(
        spark, label_rows, {"doc_id": "long", "quality": "int"}
    )


def get_undecided_priors(spark, scored_rows):
    scored_df = create_literal_dataframe(
        spark, scored_rows, {"host": "string", "path": "string", "text_score": "double"}
    )
    undecided_df = with_site_priors(scored_df).filter("text_score = 0.5")
    return {
        (host, path): prior
        for host, path, prior in rows(undecided_df, "host", "path", "path_prior")
    }


def make_site_rows(host, path, num_pages, positive_rate):
    rng = random.Random(f"{host}/{path}")
    return [
        (host, path, float(rng.random() < positive_rate)) for _ in range(num_pages)
    ] + [(host, path, 0.5)]


def test_predicts_held_out_labels(spark, recorded_dir):
    docs = read_table(spark, recorded_dir, "documents")
    label_rows = recorded(recorded_dir, "labels", "doc_id", "quality")
    scored_df = score_quality(
        docs,
        labels(spark, label_rows[::2]),
        F.col("source"),
        F.col("lang"),
        max_training_rows=180,
    )
    predictions = dict(rows(scored_df, "doc_id", "kept"))
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            predictions[doc_id] == quality
            for doc_id, label in label_rows[1::2]
            if label == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_quality_classifier_scores_every_document(spark, recorded_dir):
    scored_rows = records(queries.quality_classifier(spark, recorded_dir))
    doc_sites = sorted((row["doc_id"], row["host"], row["path"]) for row in scored_rows)
    assert doc_sites == sorted(
        recorded(recorded_dir, "documents", "doc_id", "source", "lang")
    )
    assert all(
        0 <= row["quality_score"] <= 1 and row["kept"] == (row["quality_score"] >= 0.5)
        for row in scored_rows
    )


def test_priors_match_observed_rate_for_large_sites_and_shrink_for_sparse_sites(spark):
    positive_rates = [0.25, 0.45, 0.55, 0.75] * 10
    background_rows = [
        row
        for n, rate in enumerate(positive_rates)
        for row in make_site_rows(f"h{n // 2}", f"p{n}", 50, rate)
    ]
    scored_rows = [
        *background_rows,
        *make_site_rows("farm", "spam", 200, 0),
        *make_site_rows("farm", "new", 0, 0),
        *make_site_rows("farm", "wiki", 60, 1),
    ]
    priors = get_undecided_priors(
        spark,
        [
            *scored_rows,
            *make_site_rows("tiny", "", 1, 0),
            *make_site_rows("alone", "", 0, 0),
        ],
    )
    assert priors["farm", "spam"] < 0.03 and priors["farm", "wiki"] > 0.9
    assert priors["farm", "new"] == pytest.approx(60 / 260, abs=0.02)
    assert priors["alone", ""] == pytest.approx(0.47, abs=0.03)
    # The prior has a pseudo-count of at least one document, so one low-quality page can at most halve it.
    assert 0.49 < priors["tiny", ""] / priors["alone", ""] < 1


def test_sites_differing_only_by_sampling_noise_share_global_prior(spark):
    priors = get_undecided_priors(
        spark, [row for n in range(100) for row in make_site_rows(f"h{n}", "", 10, 0.7)]
    )
    assert list(priors.values()) == pytest.approx([0.68] * 100, abs=0.1)


def test_borderline_text_is_classified_by_site_prior(spark):
    # Synthetic, deliberately corrupted text. Lightly corrupted documents are labeled low quality half of the time.
    def make_noisy_text(seed, num_symbols):
        return generate_text(seed, 60).replace(" ", "# ", num_symbols)

    clean = [(n, make_noisy_text(n, 0)) for n in range(100)]
    noisy = [(-n, make_noisy_text(n, 60)) for n in range(1, 100)]
    borderline = [
        (sign * n, make_noisy_text("same", 20))
        for n in range(100, 110)
        for sign in (1, -1)
    ]
    label_rows = [(doc_id, int(doc_id >= 0)) for doc_id, _ in clean + noisy] + [
        (n, n % 2) for n, _ in borderline
    ]
    docs = table(spark, [*clean, *noisy, *borderline])
    scored_df = score_quality(
        docs, labels(spark, label_rows), F.col("doc_id") >= 0, F.lit(None)
    )
    assert all(
        is_kept == (doc_id >= 0)
        for doc_id, is_kept in rows(scored_df, "doc_id", "kept")
    )


def test_parse_site_extracts_host_and_path_from_url(spark):
    urls_df = table(
        spark,
        enumerate(
            ["https://WWW.A.example/en/x/1?q", "http://b.example/page", "crawl 7", None]
        ),
    )
    assert rows(urls_df.select("doc_id", *parse_site(F.col("text")))) == [
        (0, "a.example", "en"),
        (1, "b.example", ""),
        (2, "crawl 7", None),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(9004, 1)],
        [(9001, 0), (9006, 1), (9006, 0), (9007, None), (None, 1), (77, 1)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, known):
    docs = with_clashing_columns(table(spark, edge_case_rows()))
    result = score_quality(docs, labels(spark, known), F.lit(None), F.col("doc_id") % 2)
    scored_rows = rows(result, "doc_id", "quality_score")
    assert Counter(doc_id for doc_id, _ in scored_rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(
        0 < score < 1 if known else score == pytest.approx(0.5)
        for _, score in scored_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            score_quality(
                table(spark, []), labels(spark, [(1, 1)]), F.lit("a"), F.lit("b")
            )
        )
        == []
    )
