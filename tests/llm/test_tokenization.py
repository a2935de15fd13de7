"""Verify that lattice tokenization produces the same token IDs as ``sentencepiece`` and that decoding round-trips."""

import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
import sentencepiece

from tests.llm.corpus import (
    create_corpus_df,
    numbered,
    make_edge_case_documents,
    load_supplied_documents,
)
from tests.support import create_df
from touchline.llm import queries
from touchline.llm.pieces import DEFAULT_MODEL, SPACE_MARK, PieceModel
from touchline.llm.tokenization import decode, encode

EDGE_CASE_TEXTS = [
    "Hello, world!",
    "  leading, double  and trailing spaces   ",
    *(" " * n + suffix for n in (1, 15, 16, 17, 33) for suffix in ("", "x", "7")),
    "def f(x):\r\n\treturn {'a': x};\r\n",
    "日本語のテキスト, русский текст, ελληνικά, \U0001f9ec\U0001f9ec ",
    "<s> </s> <unk> <0x0A>",
    f"a{SPACE_MARK}b",
    "a" * 3001 + "ab" * 700,
    "=" * 70 + "-" * 129 + "." * 11,
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def package(model_path) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def make_texts_from_pieces(model: PieceModel, n_texts: int) -> list[str]:
    """Generate texts covering the full vocabulary, with each piece adjacent to potential merge candidates."""
    pieces = random.Random(6).sample(list(model.pieces), len(model.pieces))
    return ["".join(pieces[start::n_texts]) for start in range(n_texts)]


def make_adversarial_model(alphabets: list[str], by_merges: bool) -> PieceModel:
    """Build a synthetic model with a vocabulary per alphabet, tied scores and pieces that may outscore their parts."""
    rng, scores = random.Random(8), {" ": -1.0}
    for alphabet in alphabets:
        vocab, n_scores = list(alphabet), rng.choice([2, 5, 50])
        for _ in range(rng.randint(5, 40)):
            vocab.append((rng.choice(vocab) + rng.choice(vocab))[:6])
        scores |= {piece: -float(rng.randint(1, n_scores)) for piece in vocab}
    pieces = {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(scores.items())
    }
    return PieceModel(
        pieces, [0] * 256, [piece.encode() for piece in pieces], 0, by_merges
    )


def merged_one_by_one(text: str, model: PieceModel) -> list[str]:
    symbols, pieces = list(text), model.pieces
    while merges := [
        (-pieces[a + b][1], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in pieces
    ]:
        pos = min(merges)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


def best_scoring(text: str, model: PieceModel) -> list[str]:
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        matches = [
            (best_paths[start], text[start:end])
            for start in range(end)
            if text[start:end] in model.pieces
        ]
        candidates = [
            (total + model.pieces[piece][1], [*path, piece])
            for (total, path), piece in matches
        ]
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@pytest.mark.parametrize(
    "by_merges, segment", [(True, merged_one_by_one), (False, best_scoring)]
)
def test_encode_matches_reference_on_adversarial_vocabularies(
    spark, by_merges, segment
):
    rng = random.Random(9)
    alphabets = [
        "".join(chr(0x4E00 + 3 * i + offset) for offset in range(1 + i % 3))
        for i in range(150)
    ]
    model = make_adversarial_model(alphabets, by_merges)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 30)))
        for alphabet in alphabets * 20
    ]
    texts += ["".join(rng.choices(alphabet, k=900)) for alphabet in alphabets[:6]]
    actual = encode(
        create_corpus_df(spark, numbered(texts)).select("doc_id", "text"), model
    ).collect()
    assert len(actual) == len(texts)
    for _, text, ids in actual:
        assert ids == [model.pieces[piece][0] for piece in segment(" " + text, model)]


def test_encode_matches_sentencepiece(spark, model, package):
    rows = (
        numbered(EDGE_CASE_TEXTS + make_texts_from_pieces(model, 200))
        + make_edge_case_documents()
    )
    documents_df = create_corpus_df(spark, rows)
    encoded_df = encode(documents_df, model, frequent_words=500)
    assert encoded_df.columns == [*documents_df.columns, "token_ids"]
    actual = encoded_df.select(
        "text", "token_ids", decode("token_ids", model)
    ).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == (None if text is None else package.encode(text))
        assert decoded == (text and text.replace(SPACE_MARK, " "))


def test_unigram_model_selects_highest_scoring_path(spark, model, model_path, folder):
    # Build a synthetic unigram model: patch the model type field that precedes the vocabulary size, and shrink the
    # magnitude of whitespace-run scores so that sentencepiece's float32 sums can still distinguish paths.
    path = Path(folder, "unigram.model")
    patched_bytes = (
        Path(model_path)
        .read_bytes()
        .replace(b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01")
    )
    path.write_bytes(
        patched_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    unigram = PieceModel.load(str(path))
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert model.by_merges and not unigram.by_merges
    texts = [
        "the internationalisation of understatements",
        "another stretch of mathematics",
        "withstanding thereafter",
    ]
    encoded_df = encode(
        create_corpus_df(spark, numbered(texts)), unigram, frequent_words=0
    )
    for text, ids in encoded_df.select("text", "token_ids").collect():
        assert ids == processor.encode(text)


def test_decode_matches_sentencepiece_on_edge_case_ids(spark, model, package):
    space_id = model.pieces[" "][0]
    word_id = model.pieces[" the"][0]
    valid_ids = [
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_id, word_id],
        [model.byte_ids[0xC3], word_id],
        [model.byte_ids[32], word_id],
    ]
    ids_df = create_df(
        spark,
        "ids array<int>",
        ({"ids": ids} for ids in [*valid_ids, [-1, 10**6, None], None]),
    )
    actual = [row[0] for row in ids_df.select(decode("ids", model)).collect()]
    assert actual == [*map(package.decode, valid_ids), package.decode([0, 0, 0]), None]


def test_query_round_trips_every_document(spark, supplied_dir, package):
    expected = {
        row["doc_id"]: package.encode(row["text"])
        for row in load_supplied_documents(supplied_dir)
    }
    actual = queries.piece_encoding(spark, supplied_dir).collect()
    assert {row.doc_id: row.token_ids for row in actual} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in actual)


def test_empty_input_returns_no_rows(spark, model):
    assert encode(create_corpus_df(spark, []), model).count() == 0
