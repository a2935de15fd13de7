"""Verify that deduplication with fixed-block anchors removes the same words as a brute-force sliding window."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    numbered,
    make_edge_case_documents,
    generate_text,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows
from touchline.llm import definitions, queries
from touchline.llm.substring_dedup import remove_repeated_substrings


def reference_dedup(rows: list[dict], length: int) -> Counter:
    texts = [tuple(split_words(row["text"])) for row in rows]
    ngram_counts = Counter(
        words[start : start + length]
        for words in texts
        for start in range(len(words) - length + 1)
    )
    results = Counter()
    for row, words in zip(rows, texts):
        starts = [
            start
            for start in range(len(words) - length + 1)
            if ngram_counts[words[start : start + length]] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        results[
            row["doc_id"],
            " ".join(w for pos, w in enumerate(words) if pos not in removed),
            frozenset(removed),
        ] += 1
    return results


@pytest.mark.parametrize("length", [1, 6, 35])
def test_deduplication_matches_brute_force(spark, length):
    rng = random.Random(length)
    shared_words = generate_text(800, 400).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(shared_words))
        filler = generate_text(rng.getrandbits(40), rng.randrange(40)).split()
        words = shared_words[start : start + length + rng.randint(-2, 3)] + filler
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    texts = [sample_excerpt() + sample_excerpt() for _ in range(120)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(9)]
    rows = (
        numbered(
            [
                *texts,
                "la " * length,
                "lo " * (length + 1),
                *[generate_text(801, 60)] * 70,
            ]
        )
        + make_edge_case_documents()
    )
    documents_df = create_corpus_df(spark, rows)
    deduplicated_df = remove_repeated_substrings(documents_df, length, report="spans")
    assert deduplicated_df.dtypes[:-1] == documents_df.dtypes
    actual = Counter(
        (
            doc_id,
            " ".join(split_words(text)),
            frozenset(pos for start, n in spans for pos in range(start, start + n)),
        )
        for doc_id, text, spans in deduplicated_df.select(
            "doc_id", "text", "spans"
        ).collect()
    )
    assert actual == reference_dedup(rows, length)


def test_removes_only_repeats_meeting_min_length_at_every_alignment(spark):
    def embed_substring(seed: int, offset: int, substring: str) -> str:
        return f"{generate_text(seed, offset)}\n{substring} end{seed}"

    texts, expected = [], []
    for offset in range(36):
        for length in (34, 35):
            substring = generate_text(100 * length + offset, length)
            for doc_offset in (offset, offset // 2):
                texts.append(embed_substring(len(texts), doc_offset, substring))
                expected.append(
                    texts[-1].replace(f"{substring} ", "")
                    if length == 35
                    else texts[-1]
                )
    deduplicated_df = remove_repeated_substrings(
        create_corpus_df(spark, numbered([*texts, None]))
    )
    assert to_multiset(deduplicated_df, "doc_id", "text", "n_chars") == Counter(
        (row["doc_id"], row["text"], row["n_chars"])
        for row in numbered([*expected, None])
    )


def test_query_matches_reference_sql(spark, supplied_dir):
    expected = run_reference_sql(
        definitions.REPEATED_SUBSTRINGS_SQL, supplied_dir, "documents"
    )
    assert_same_rows(queries.repeated_substrings(spark, supplied_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_corpus_df(spark, [])).count() == 0
