import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from doorward.sources.catalog import table_path
from tests.compare import rows
from tests.llm.corpora import (
    apply_random_edits,
    preserves_clashing_columns,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 12)


@pytest.fixture
def corpus_dir(tmp_path):
    texts = {
        **{n: f"{generate_text(n, 200)}\n{FOOTER}" for n in range(1, 6)},
        6: "too short",
        7: apply_random_edits(generate_text(1, 200), 0, 1),
        8: generate_text(2, 200),
        9: f"{generate_text(9, 90)} {ITEM} and more",
        10: generate_text(10, 3000),
    }
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": "made up",
            "n_chars": len(text),
        }
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(documents), table_path(tmp_path, "documents"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), table_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_skips_completed_stages(
    spark, corpus_dir, monkeypatch
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
    stage_outputs = {
        name: spark.read.parquet(f"{corpus_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    dropped_ids = [
        set(range(1, 11)) - {doc_id for (doc_id,) in rows(df, "doc_id")}
        for df in stage_outputs.values()
    ]
    assert dropped_ids == [{6}, {6}, {6, 7, 8}, {6, 7, 8, 9}, {6, 7, 8, 9}]
    clean_df = stage_outputs["decontamination"]
    assert (
        clean_df.schema
        == spark.read.parquet(table_path(corpus_dir, "documents")).schema
    )
    assert rows(clean_df.filter(clean_df.text.contains(FOOTER)), "doc_id") == [(5,)]
    assert clean_df.filter("n_chars != length(text)").isEmpty()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in stage_outputs]
    )
    assert rows(corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")) == rows(
        packed_df
    )


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality_rules", 8),
        ("line_dedup", 13),
        ("jaccard_join", 9),
        ("decontamination", 13),
    ],
)
def test_filter_stage_handles_edge_cases_and_preserves_columns(
    spark, corpus_dir, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_clashing_columns(table(spark, edge_case_rows()))
    filtered_df = stage(spark, docs, corpus_dir)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == rows_left
        and preserves_clashing_columns(filtered_df)
    )
    assert rows(stage(spark, docs.limit(0), corpus_dir)) == []


def test_packing_stage_handles_edge_cases(spark, corpus_dir):
    docs = with_clashing_columns(table(spark, edge_case_rows()))
    assert corpus_pipeline.pack_sequences(spark, docs, corpus_dir).filter(
        "start = 0"
    ).count() == len(edge_case_rows())
    assert rows(corpus_pipeline.pack_sequences(spark, docs.limit(0), corpus_dir)) == []
