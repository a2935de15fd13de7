"""Tests for shift-resistant chunk fingerprints and length-weighted containment."""

from collections import Counter

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    numbered,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df
from touchline.llm.fingerprints import (
    fingerprint_to_hex,
    chunks,
    containment,
    containment_in_corpus,
    fingerprint,
    with_fingerprint,
)

GEAR_TABLE = [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)]


def reference_chunks(text: bytes) -> list[bytes]:
    """Split ``text`` using a byte-by-byte implementation of normalised gear-hash chunking."""
    result, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(text, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**32
        size = end - start
        zero_bits = 7 if size <= 64 else 5
        if (
            size >= 32
            and rolling_hash >> 32 - zero_bits == 0
            or size == 256
            or end == len(text)
        ):
            result.append(text[start:end])
            start = end
    return result


def reference_chunk_set(text: str | None) -> set[bytes]:
    return set(reference_chunks((text or "").encode()))


def reference_containment(inner: set[bytes], outer: set[bytes]) -> float:
    return sum(map(len, inner & outer)) / sum(map(len, inner)) if inner else 0.0


@settings(deadline=None)
@given(st.binary(max_size=300), st.integers(0, 400), st.integers(0, 600))
def test_chunks_match_reference(prefix, n_words, n_repeats):
    text = prefix + generate_text(n_words, n_words).encode() + b"a" * n_repeats
    assert list(chunks(text, 64)) == reference_chunks(text)


def test_containment_is_shift_resistant(spark):
    text = generate_text(1, 2000)
    pairs = [
        (text, text),
        (
            text,
            f"{generate_text(2, 7)} {text[:7000]}!{text[7000:]} {generate_text(3, 5000)}",
        ),
        (text, text[: len(text) // 2] + generate_text(4, 1000)),
        (text, generate_text(5, 2000)),
        (None, ""),
        ("", text),
        (text, None),
    ]
    pairs_df = create_df(
        spark,
        "one string, other string",
        ({"one": left, "other": right} for left, right in pairs),
    )
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    actual = [
        row[0] for row in fingerprints_df.select(containment("one", "other")).collect()
    ]
    assert actual[:4] == [
        reference_containment(reference_chunk_set(left), reference_chunk_set(right))
        for left, right in pairs[:4]
    ]
    assert actual == pytest.approx([1, 1, 0.5, 0, 1, 0, 0], abs=0.04)


def test_fingerprint_covers_full_text_of_every_row(spark):
    rows = make_edge_case_documents()
    actual = (
        with_fingerprint(create_corpus_df(spark, rows))
        .select("text", "fingerprint", fingerprint_to_hex("fingerprint"))
        .collect()
    )
    assert len(actual) == len(rows)
    for text, chunk_ids, hex_string in actual:
        assert sorted(chunk_id % 2**16 for chunk_id in chunk_ids) == sorted(
            map(len, reference_chunk_set(text))
        )
        assert hex_string == "".join(
            f"{chunk_id % 2**64:016x}" for chunk_id in sorted(chunk_ids)
        )


def test_corpus_containment_uses_union_of_chunks(spark):
    corpus_rows = numbered(
        [
            generate_text(1, 500),
            generate_text(2, 500),
            generate_text(2, 500),
            generate_text(9005, 80, 8),
            None,
        ]
    )
    rows = (
        numbered(
            [
                f"{generate_text(1, 500)} {generate_text(2, 500)}",
                f"{generate_text(3, 500)} {generate_text(2, 500)}",
            ]
        )
        + make_edge_case_documents()
    )
    corpus_chunks = set().union(
        *(reference_chunk_set(row["text"]) for row in corpus_rows)
    )
    expected = Counter(
        (
            row["doc_id"],
            reference_containment(reference_chunk_set(row["text"]), corpus_chunks),
        )
        for row in rows
    )
    assert (
        to_multiset(
            containment_in_corpus(
                create_corpus_df(spark, rows), create_corpus_df(spark, corpus_rows)
            ),
            "doc_id",
            "containment",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        containment_in_corpus(
            create_corpus_df(spark, []), create_corpus_df(spark, [])
        ).count()
        == 0
    )
