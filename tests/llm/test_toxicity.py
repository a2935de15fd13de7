"""Verify that the noisy-OR model learns to identify toxic sentences from document-level labels alone."""

import math
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    document,
    numbered,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_data_dir, create_df
from touchline.llm import queries
from touchline.llm.toxicity import ToxicityModel, score, train
from touchline.sources.tables import table_path

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Three inflected forms of a synthetic insult.
INSULTS = ["grobnik", "grobniks", "grobnikish"]


def generate_story(seed: int, n_sentences: int, insult: str = "") -> str:
    sentences = [generate_text(1000 * seed + i, 8) for i in range(n_sentences)]
    if insult:
        sentences[n_sentences // 2] += f" {insult}"
    return " ".join(f"The {sentence}." for sentence in sentences)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        document(
            doc_id, generate_story(doc_id, 12, INSULTS[doc_id % 3] * (doc_id < 45))
        )
        for doc_id in range(200)
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id < 45)} for doc_id in range(200)]
    invalid_labels = [
        {"doc_id": 9003},
        *({"doc_id": doc_id, "toxic": 1} for doc_id in (None, 9000, 777)),
    ]
    duplicate_labels = [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 9005, "toxic": 0},
        {"doc_id": 9006, "toxic": 0},
    ]
    empty_doc_labels = [{"doc_id": 9001, "toxic": 1}]
    return train(
        create_corpus_df(spark, rows + make_edge_case_documents()),
        create_df(
            spark,
            LABELS_SCHEMA,
            labels + invalid_labels + duplicate_labels + empty_doc_labels,
        ),
    )


def test_locates_toxic_sentence_in_unseen_text(spark, model):
    texts = [
        "\U0001f600 " + generate_story(300, 400, "GROBNIKS"),
        generate_story(301, 400),
        generate_story(302, 3, "grobnikery"),
    ]
    predictions = {
        row.doc_id: row
        for row in score(create_corpus_df(spark, numbered(texts)), model).collect()
    }
    assert predictions[0].score > 0.9 > 0.3 > predictions[1].score
    assert predictions[2].score > 0.7
    assert [texts[0][start:end] for start, end, _ in predictions[0].offending] == [
        f"The {generate_text(300_200, 8)} GROBNIKS."
    ]
    assert predictions[1].offending == []


def test_distinguishes_benign_word_from_insults_with_same_prefix(spark):
    # This synthetic word is toxic only when suffixed, and each suffix is unique.
    injected_words = [
        f"snarf{generate_text(doc_id, 1)}" if doc_id < 40 else "snarf" * (doc_id % 2)
        for doc_id in range(200)
    ]
    rows = numbered(
        generate_story(doc_id, 12, word) for doc_id, word in enumerate(injected_words)
    )
    labels = [{"doc_id": doc_id, "toxic": int(doc_id < 40)} for doc_id in range(200)]
    trained_model = train(
        create_corpus_df(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )
    test_df = create_corpus_df(
        spark,
        numbered(
            [generate_story(300, 12, "snarfling"), generate_story(301, 12, "snarf")]
        ),
    )
    toxic_score, benign_score = (
        row.score for row in sorted(score(test_df, trained_model).collect())
    )
    assert toxic_score > 0.9 > 0.1 > benign_score


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    fixed_model = ToxicityModel(-math.log(9), {"bad": math.log(9)})
    prediction = score(
        create_corpus_df(spark, numbered(["Bad day! Version 2.0 is fine\nbad"])),
        fixed_model,
        0.4,
    ).first()
    assert prediction.score == pytest.approx(1 - 0.5 * 0.9 * 0.5)
    assert [(start, end) for start, end, _ in prediction.offending] == [
        (0, 8),
        (29, 32),
    ]


def test_scores_edge_case_documents(spark, model):
    predictions = score(
        create_corpus_df(spark, make_edge_case_documents()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_documents())
    assert all(0 <= row.score < 0.7 for row in predictions)
    assert {row.score for row in predictions if row.doc_id in (9000, 9001, 9002)} == {0}


def test_model_round_trips_through_save_and_load(spark, model, folder):
    model.save(spark, f"{folder}/model.json")
    assert ToxicityModel.load(spark, f"{folder}/model.json") == model


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    empty_model = train(
        create_corpus_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score(create_corpus_df(spark, []), empty_model).count() == 0
    assert (
        score(
            create_corpus_df(spark, numbered([generate_story(1, 900, "grobnik")])),
            empty_model,
        )
        .first()
        .score
        < 0.01
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > false_negatives and true_positives > 4 * false_positives


def test_held_out_labels_do_not_leak_into_training(spark, supplied_dir, folder):
    labels = pq.read_table(table_path(supplied_dir, "labels")).to_pylist()
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(table_path(folder, "labels"))
    queries.load_documents(spark, supplied_dir).repartition(4).write.parquet(
        table_path(folder, "documents")
    )
    before, after = (
        sorted(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in (supplied_dir, folder)
    )
    assert before == after
