"""Tests that the license scan matches a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    lower_ascii,
    numbered,
    make_edge_case_documents,
    generate_text,
    uses_python_workers,
    load_supplied_documents,
)
from touchline.llm import queries
from touchline.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from touchline.llm.licenses import find_matching_blocks, scan_licenses


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def reference_mentions(text: str | None) -> tuple:
    words = tokenize(lower_ascii(text))
    mentions = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def reference_matches(row: dict, threshold: float) -> list[tuple]:
    blocks = re.split(r"(?<=[.!?])\r?\n|\n[ \t\r]*\n", (row["text"] or "").lower())
    matches = []
    for block_index, block in enumerate(blocks):
        block_words = set(tokenize(block))
        for template_index, (label, text) in enumerate(LICENSE_TEMPLATES):
            template_words = set(tokenize(text.lower()))
            if Fraction(
                len(block_words & template_words), len(template_words)
            ) >= Fraction(str(threshold)):
                matches.append(
                    (
                        row["doc_id"],
                        block_index,
                        template_index,
                        label,
                        len(block_words & template_words) / len(template_words),
                    )
                )
    return matches


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(3)

    def generate_noisy_notice() -> str:
        words = [
            word
            for word in rng.choice(LICENSE_TEMPLATES)[1].split()
            if rng.random() < 0.85
        ]
        words += (
            rng.choice(LICENSE_TEMPLATES)[1].split()[:3]
            + generate_text(rng.randrange(99), rng.randrange(20)).split()
        )
        return " ".join(rng.sample(words, len(words))) + rng.choice(
            [".\n", "\n", "\n\n", ".\r\n"]
        )

    rows = (
        numbered("".join(generate_noisy_notice() for _ in range(3)) for _ in range(150))
        + make_edge_case_documents()
    )
    expected = Counter(
        match for row in rows for match in reference_matches(row, threshold)
    )
    matches_df = find_matching_blocks(
        create_corpus_df(spark, rows), threshold=threshold
    )
    assert len(expected) > 100
    assert to_multiset(matches_df, *matches_df.columns) == expected


def test_labels_mentions_and_template_matches(spark, plans_behind):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are allowed provided that the following conditions are met:"
    )
    texts = [
        f"{generate_text(1, 40)}.\n{wrapped_notice}",
        "MIT License; mit-license, CC BY-NC and the GNU General\nPublic License",
        "MİT license, commit license, mit licensed, mit\u00a0license, cc",
        "All rights reserved.",
    ]
    rows = numbered(texts) + make_edge_case_documents()
    scan_df = scan_licenses(create_corpus_df(spark, rows))
    actual = scan_df.collect()
    assert Counter((*row[:5], ",".join(row.named)) for row in actual) == Counter(
        (row["doc_id"], *reference_mentions(row["text"])) for row in rows
    )
    labelled = {
        row.doc_id: (row.labels, row.score) for row in actual if row.labels or row.score
    }
    assert labelled == {
        0: (["bsd"], 18 / 19),
        1: (["cc-by", "cc-by-nc", "gpl", "mit"], 1.0),
        3: (["all-rights-reserved"], 1.0),
    }
    assert not uses_python_workers(plans_behind(scan_df))


def test_query_preserves_mention_labels(spark, supplied_dir):
    expected = {}
    for row in load_supplied_documents(supplied_dir):
        mentions, matches = reference_mentions(row["text"]), reference_matches(row, 0.8)
        labels = {
            *filter(None, mentions[-1].split(",")),
            *(match[3] for match in matches),
        }
        expected[row["doc_id"]] = (
            *mentions,
            ",".join(sorted(labels)),
            max((match[4] for match in matches), default=0),
        )
    assert {
        row.doc_id: tuple(row)[1:]
        for row in queries.license_scan(spark, supplied_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_corpus_df(spark, [])).count() == 0


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(create_corpus_df(spark, []), [("none", "...")])
