"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df
from touchline.sources.tables import table_path


def test_each_stage_produces_expected_output(spark, folder):
    clean_rows = [
        document(doc_id, generate_text(doc_id, 120, 10), f"site{doc_id % 3}")
        for doc_id in range(30)
    ]
    dirty_rows = [
        document(100, "too short"),
        document(101, "again and again " * 40),
        document(102, clean_rows[0]["text"]),
        document(103, clean_rows[1]["text"].replace("\n", " ")),
        document(104, f"{generate_text(104, 100, 10)}\n{clean_rows[2]['text']}"),
    ]
    docs_df = create_corpus_df(
        spark, clean_rows + dirty_rows + make_edge_case_documents()
    )
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_fn(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        stage_outputs.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert filtered == Counter(
        [*range(30), 102, 103, 104, 9003, 9004, 9005, 9005, 9006, 9006, None, None]
    )
    assert filtered - line_deduped == Counter([102])
    assert (
        next(row.n_chars for row in stage_outputs[1] if row.doc_id == 104)
        < dirty_rows[-1]["n_chars"]
    )
    assert line_deduped - near_deduped == Counter([103, 9005])
    assert (
        all(count <= 2 * near_deduped[doc_id] for doc_id, count in mixed.items())
        and mixed.total() > near_deduped.total()
    )
    assert encoded == mixed
    assert all(row.round_trip and row.n_tokens for row in stage_outputs[-1])


def test_empty_input_returns_no_rows(spark, folder):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        table_path(folder, "documents")
    )
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "token_ids", "round_trip"],
        0,
    )
