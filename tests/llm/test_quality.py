"""Tests that quality signals match a reference implementation and boilerplate is detected per host."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    document,
    numbered,
    make_edge_case_documents,
    generate_text,
    uses_python_workers,
    load_supplied_documents,
    split_words,
)
from touchline.llm import queries
from touchline.llm.quality import QualityRules, filter_quality, quality_report

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FOOTER = generate_text(500, 40)


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_boilerplate_documents() -> list[dict]:
    """Return six pages sharing a footer (case and page number vary), one mostly footer, plus control documents."""
    pages = [
        document(page, f"{generate_text(page, 60)}\n\n- {FOOTER.title()} ({page})\n---")
        for page in range(5)
    ]
    duplicates = [document(page, generate_text(20, 60)) for page in range(20, 30)]
    low_content_pages = [
        document(5, f"{FOOTER}\n{generate_text(5, 15)}"),
        document(6, f"{FOOTER}\n{generate_text(6, 15)}", None),
    ]
    return [*pages, pages[0], *low_content_pages, *duplicates]


def test_signals_match_reference(spark, plans_behind):
    rng = random.Random(4)
    parts = [
        "a ",
        "b ",
        "a\n",
        "B\t",
        "#1 ",
        "<é> ",
        "\n",
        " \n",
        "a\x01 ",
        "\U0001f600 ",
        "a\r\n",
        "1 ",
    ]
    rows = (
        numbered("".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(150))
        + make_edge_case_documents()
    )
    report_df = quality_report(create_corpus_df(spark, rows))
    assert to_multiset(report_df, "doc_id", *SIGNAL_COLUMNS) == Counter(
        (row["doc_id"], *reference_signals(row["text"])) for row in rows
    )
    assert not uses_python_workers(plans_behind(report_df))


def test_rejects_boilerplate_heavy_document(spark):
    actual = to_multiset(
        quality_report(create_corpus_df(spark, make_boilerplate_documents())),
        "doc_id",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
    )
    expected = [(page, False, True, 1) for page in (0, 0, 1, 2, 3, 4)] + [
        (5, False, False, 1),
        (6, False, True, 0),
    ]
    assert actual == Counter(
        expected + [(page, False, True, 0) for page in range(20, 30)]
    )


@pytest.mark.parametrize(
    ("limit", "verdicts"), [(6, {(True, 0)}), (5, {(True, 0), (True, 1), (False, 1)})]
)
def test_line_is_boilerplate_only_above_document_frequency_limit(
    spark, limit, verdicts
):
    rules = QualityRules(max_line_documents=limit)
    assert (
        set(
            to_multiset(
                quality_report(
                    create_corpus_df(spark, make_boilerplate_documents()), rules
                ),
                "kept",
                "n_boilerplate_lines",
            )
        )
        == verdicts
    )


def test_detects_boilerplate_in_small_fraction_of_large_host(spark):
    clean_pages = [
        document(page, generate_text(page, 60)) for page in range(1000, 2000)
    ]
    docs_df = create_corpus_df(spark, make_boilerplate_documents() + clean_pages)
    flagged_df = quality_report(docs_df).filter("n_boilerplate_lines > 0 OR NOT kept")
    expected = [(page, True, 1) for page in (0, 0, 1, 2, 3, 4)] + [(5, False, 1)]
    assert to_multiset(flagged_df, "doc_id", "kept", "n_boilerplate_lines") == Counter(
        expected
    )
    filtered = to_multiset(
        filter_quality(docs_df).filter("doc_id <= 5"), "doc_id", "text"
    )
    assert filtered == Counter(
        (page, f"{generate_text(page, 60)}\n\n---") for page in (0, 0, 1, 2, 3, 4)
    )


def test_filter_removes_boilerplate_and_preserves_schema(spark, plans_behind):
    rows = make_boilerplate_documents() + make_edge_case_documents()
    docs_df = create_corpus_df(spark, rows)
    filtered_df = filter_quality(docs_df)
    expected = [
        (row["doc_id"], re.sub(r"\n- .*", "", row["text"]))
        for row in rows
        if row["doc_id"] != 5 and not reference_signals(row["text"])[-1]
    ]
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "text", "n_chars", "key") == Counter(
        (*doc, len(doc[1]), "key") for doc in expected
    )
    assert not uses_python_workers(plans_behind(filtered_df))


def test_query_keeps_documents_passing_quality_rules(spark, supplied_dir):
    signals_by_id = {
        row["doc_id"]: reference_signals(row["text"])
        for row in load_supplied_documents(supplied_dir)
    }
    expected = Counter(
        (doc_id, *signals, not signals[-1]) for doc_id, signals in signals_by_id.items()
    )
    assert (
        to_multiset(
            queries.quality_rules(spark, supplied_dir),
            "doc_id",
            *SIGNAL_COLUMNS,
            "kept",
        )
        == expected
    )


def test_empty_input_returns_empty_report(spark):
    assert quality_report(create_corpus_df(spark, [])).count() == 0
