from collections import Counter

from doorward.llm import queries
from doorward.llm.lines import drop_common_lines
from tests.compare import assert_results_equal, get_query_plan, rows
from tests.llm.corpora import (
    preserves_clashing_columns,
    edge_case_rows,
    run_duckdb_query,
    table,
    with_clashing_columns,
)

BANNER = "Subscribe to our newsletter for more, é!"


def run_drop_common_lines(spark, input_rows):
    return rows(
        drop_common_lines(table(spark, input_rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_line_dedup_query_matches_reference_sql(spark, recorded_dir):
    result_df = queries.line_dedup(spark, recorded_dir)
    assert_results_equal(result_df, run_duckdb_query("line_dedup", recorded_dir))
    assert "Python" not in get_query_plan(result_df)


def test_keeps_common_line_only_in_last_document(spark, without_broadcasts):
    assert len(BANNER) == 40
    ascii_upper_banner = BANNER.upper().replace("É", "é")
    input_rows = [
        (1, BANNER),
        (2, f"a\n \t{BANNER}\r\n\nb\n"),
        (3, f"{ascii_upper_banner}\nc\n{BANNER}"),
        (4, f"d\n{BANNER}"),
        (5, f"{BANNER}\n{ascii_upper_banner}"),
        (6, BANNER.upper()),
        (7, f"\u00a0{BANNER}"),
        (None, BANNER),
    ]
    assert run_drop_common_lines(spark, input_rows) == [
        (None, "", 1, 1),
        (1, "", 1, 1),
        (2, "a\n\nb\n", 5, 1),
        (3, "c", 3, 2),
        (4, "d", 2, 1),
        (*input_rows[4], 2, 0),
        (*input_rows[5], 1, 0),
        (*input_rows[6], 1, 0),
    ]


def test_keeps_lines_just_below_length_or_frequency_threshold(spark):
    short_line_rows = [(n, BANNER[1:]) for n in range(10, 20)]
    rare_line_rows = [
        (doc_id, f"{BANNER}\n{BANNER}") for doc_id in (1, 2, 3, 4, 4, None)
    ]
    assert {
        row[3] for row in run_drop_common_lines(spark, short_line_rows + rare_line_rows)
    } == {0}


def test_reassembles_document_with_many_common_lines(spark):
    input_rows = [
        (0, f"{BANNER}\nkept\n" * 50_000),
        *((n, BANNER) for n in range(1, 5)),
    ]
    assert run_drop_common_lines(spark, input_rows)[0] == (
        0,
        "kept\n" * 50_000,
        100_001,
        50_000,
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    result_df = drop_common_lines(with_clashing_columns(table(spark, edge_case_rows())))
    expected = Counter(
        (doc_id, text, (text or "").count("\n") + 1, 0)
        for doc_id, text in edge_case_rows()
    )
    assert (
        Counter(rows(result_df, "doc_id", "text", "n_lines", "n_dropped")) == expected
    )
    assert preserves_clashing_columns(result_df, "n_lines")
    assert run_drop_common_lines(spark, []) == []
