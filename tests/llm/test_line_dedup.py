"""Tests that line chunk deduplication keeps first occurrences and is safe against hash collisions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, transform

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    document,
    numbered,
    make_edge_case_documents,
    generate_text,
    uses_python_workers,
    load_supplied_documents,
)
from touchline.llm import line_dedup, queries
from touchline.llm.line_dedup import line_chunks, remove_repeated_chunks

PASSAGE = generate_text(700, 600, 6)


def reference_split_lines(text: str) -> list[str]:
    lines = []
    for line in text.split("\n"):
        if lines and not line.encode().strip():
            lines[-1] += "\n" + line
        else:
            lines.append(line)
    return lines


def reference_dedup(spark, rows: list[dict]) -> Counter:
    """Deduplicate chunks sequentially in document order, tracking seen chunks in a set."""
    chunks_by_text = dict(
        create_corpus_df(spark, rows).select("text", line_chunks(col("text"))).collect()
    )
    seen, results = set(), {}
    distinct_docs = {(row["doc_id"], row["text"]) for row in rows if row["text"]}
    for doc_id, text in sorted(
        distinct_docs, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        lines = reference_split_lines(text)
        retained_chunks = []
        for start, n_lines, _ in chunks_by_text[text]:
            chunk = "\n".join(lines[start : start + n_lines])
            if n_lines < 2 or chunk not in seen:
                retained_chunks.append(chunk)
            seen.add(chunk)
        results[doc_id, text] = "\n".join(retained_chunks)
    return Counter(
        (row["doc_id"], results.get((row["doc_id"], row["text"]), row["text"]))
        for row in rows
    )


def test_chunks_partition_text_and_are_shift_resistant(spark):
    rows = numbered(
        f"{generate_text(shift, 5 * shift, 5)}\n{PASSAGE}\n{generate_text(50 + shift, 9, 3)}"
        for shift in range(1, 6)
    )
    chunks_per_doc = [
        row[0]
        for row in create_corpus_df(spark, rows)
        .select(line_chunks(col("text")))
        .collect()
    ]
    for row, chunks in zip(rows, chunks_per_doc):
        assert [line for start, n, _ in chunks for line in range(start, start + n)] == [
            *range(len(reference_split_lines(row["text"])))
        ]
        assert min(chunk.n_lines for chunk in chunks) >= 2
    common_chunks = set.intersection(
        *(
            {(chunk.digest, chunk.n_lines) for chunk in chunks}
            for chunks in chunks_per_doc
        )
    )
    assert sum(n_lines for _, n_lines in common_chunks) >= 88


def test_dedup_matches_sequential_reference(spark, plans_behind):
    rng = random.Random(5)
    parts = [generate_text(seed, rng.randint(3, 60), 3) for seed in range(25)] + [
        "",
        " \t",
    ]
    rows = (
        numbered("\n".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(80))
        + make_edge_case_documents()
    )
    rows += [
        document(None, PASSAGE),
        document(100, f"{PASSAGE}\n{PASSAGE}"),
        document(101, "same\n" * 9),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduped_df = remove_repeated_chunks(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert (
        to_multiset(deduped_df, "doc_id", "text")
        == reference_dedup(spark, rows)
        != to_multiset(docs_df, "doc_id", "text")
    )
    assert deduped_df.filter(col("n_chars") != length("text")).count() == 0
    assert not uses_python_workers(plans_behind(deduped_df))


def test_keeps_first_occurrence_and_all_single_line_documents(spark):
    rows = numbered([PASSAGE] * 200 + ["one line", "one line", None], first_id=7)
    actual = to_multiset(
        remove_repeated_chunks(create_corpus_df(spark, rows), drop_emptied=True),
        "doc_id",
        "text",
    )
    assert actual == Counter(
        [(7, PASSAGE), (207, "one line"), (208, "one line"), (209, None)]
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_identical_lines_collapse_to_first_chunk(spark, min_lines):
    deduped_df = remove_repeated_chunks(
        create_corpus_df(spark, numbered(["\n".join(["same"] * 1200)])), min_lines
    )
    assert deduped_df.first().text.split("\n") == ["same"] * min_lines


def test_embedded_identical_lines_collapse_to_first_and_boundary_chunks(spark):
    texts = [
        f"{generate_text(n, 20, 5)}\n"
        + f"same {n}\n" * (100 + n)
        + generate_text(50 + n, 20, 5)
        for n in range(20)
    ]
    for row in remove_repeated_chunks(
        create_corpus_df(spark, numbered(texts))
    ).collect():
        line = f"same {row.doc_id}\n"
        assert 2 <= row.text.count(line) <= 7
        assert row.text.replace(line, "") == texts[row.doc_id].replace(line, "")


def test_splits_repeating_pattern_shorter_than_min_chunk_size(spark):
    chunks = (
        create_corpus_df(spark, numbered(["one\nother\n" * 500]))
        .select(line_chunks(col("text"), 3))
        .first()[0]
    )
    assert sum(chunk.n_lines for chunk in chunks) == 1000
    assert all(3 <= chunk.n_lines <= 7 for chunk in chunks)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def colliding_line_chunks(*args):
        return transform(
            line_chunks(*args), lambda chunk: chunk.withField("digest", lit(0))
        )

    monkeypatch.setattr(line_dedup, "line_chunks", colliding_line_chunks)
    deduped_df = remove_repeated_chunks(
        create_corpus_df(spark, numbered(["a\nb", "a\nB", "a\nb ", "a\nb"]))
    )
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [(0, "a\nb"), (1, "a\nB"), (2, "a\nb "), (3, "")]
    )


def test_query_counts_removed_lines(spark, supplied_dir):
    rows = load_supplied_documents(supplied_dir)
    results_by_id = {
        row.doc_id: row
        for row in queries.line_chunk_dedup(spark, supplied_dir).collect()
    }
    assert Counter(
        (row.doc_id, row.text) for row in results_by_id.values()
    ) == reference_dedup(spark, rows)
    for row in rows:
        result = results_by_id[row["doc_id"]]
        assert len(reference_split_lines(row["text"])) == result.n_removed_lines + (
            len(reference_split_lines(result.text)) if result.text else 0
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_corpus_df(spark, [])).count() == 0
