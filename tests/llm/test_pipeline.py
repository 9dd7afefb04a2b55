"""Tests that each pipeline stage processes the previous stage's output. All texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from valence.scratch import materialize
from valence.sources.tables import table_path, write_table

SCHEMA = "doc_id long, text string, source string"


def _write_and_load_documents(spark, data_dir, rows, labels):
    write_table(table(spark, labels, "doc_id long, toxic int"), data_dir, "labels")
    with_conflicting_columns(table(spark, rows, SCHEMA)).write.parquet(
        table_path(data_dir, "documents")
    )
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_removes_only_toxic_and_duplicate_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 80)) for n in range(100, 300)]
    toxic = [(n, generate_text(n, 80) + " zorch" * 4) for n in range(300, 340)]
    duplicates = [
        (400, generate_text(100, 80).replace("a", "A")),
        (401, generate_text(101, 79)),
    ]
    texts = clean + toxic + duplicates + edge_case_documents()
    rows = [
        (doc_id, text, f"s{doc_id % 3}" if doc_id else None) for doc_id, text in texts
    ]
    labels = [(n, int(n >= 300)) for n in range(150, 330)]
    docs_df = _write_and_load_documents(spark, str(tmp_path), rows, labels)

    columns = docs_df.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        doc_level_df = docs_df.filter("piece = 0") if name == "packing" else docs_df
        id_counts_by_stage.append(
            Counter(
                doc_id
                for (doc_id,) in collect_sorted_rows(doc_level_df.select("doc_id"))
            )
        )

    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert raw - non_toxic == Counter(range(300, 340))
    assert non_toxic - exact_deduped == Counter([100, 1, 8, None])
    assert exact_deduped - near_deduped == Counter([401])
    assert mixed <= near_deduped + near_deduped and mixed.total() > near_deduped.total()
    assert packed == mixed


def test_empty_input(spark, tmp_path):
    _write_and_load_documents(spark, str(tmp_path), [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
