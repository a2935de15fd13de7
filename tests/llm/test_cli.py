"""Tests that each CLI command passes its options to its operator and writes the result."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import DOCUMENTS_SCHEMA, document, generate_text
from tests.support import create_df, values
from touchline.llm import cli
from touchline.llm.pieces import DEFAULT_MODEL

TEXTS = [
    generate_text(0, 30, 5),
    generate_text(0, 30, 5),
    "Released under the MIT License",
]


@pytest.fixture
def documents(spark, folder) -> str:
    rows = map(document, range(3), TEXTS, ["web", "web", "code"])
    create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1).write.parquet(
        f"{folder}/documents"
    )
    return f"{folder}/documents"


def run(command: str, source: str) -> str:
    name, *options = command.split()
    cli.main([name, *options, "--input", source, "--output", f"{source}-{name}"])
    return f"{source}-{name}"


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("quality --min-words 10", "doc_id", [0, 1]),
        ("line-dedup --drop-emptied", "doc_id", [0, 2]),
        ("near-dedup --max-distance 0", "doc_id", [0, 2]),
        ("substring-dedup --min-words 30", "text", ["", "", TEXTS[2]]),
        ("licenses --threshold 1", "labels", [[], [], ["mit"]]),
        ("containment --corpus {documents}", "containment", [1, 1, 1]),
        ("mix --weights code=1 --max-epochs 3", "doc_id", [2, 2, 2]),
    ],
)
def test_command_applies_operator(spark, documents, command, column, expected):
    result = spark.read.parquet(run(command.format(documents=documents), documents))
    assert [value for (value,) in values(result, column, by="doc_id")] == expected


def test_encode_decode_round_trip(spark, documents):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    decoded_path = run(
        f"decode --model {model_path}", run(f"encode --model {model_path}", documents)
    )
    assert values(spark.read.parquet(decoded_path), "doc_id", "text") == list(
        enumerate(TEXTS)
    )


def test_trained_toxicity_model_scores_documents(spark, documents, folder):
    create_df(
        spark, "doc_id bigint, toxic int", [{"doc_id": 0, "toxic": 0}]
    ).write.parquet(f"{folder}/labels")
    model_path = run(f"train-toxicity --labels {folder}/labels", documents)
    assert (
        spark.read.parquet(run(f"toxicity --model {model_path}", documents))
        .filter("score < 0.01")
        .count()
        == 3
    )


def test_warc_round_trips_and_rejects_overwrite(spark, folder):
    pages_path = f"{folder}/pages"
    create_df(
        spark,
        "page_id bigint, url string, html string",
        [{"page_id": 1, "html": "<p>"}],
    ).write.parquet(pages_path)
    output_dir = run("read-warc", run("write-warc --no-compress", pages_path))
    assert values(
        spark.read.parquet(f"{output_dir}/records"), "page_id", "payload"
    ) == [(1, b"<p>")]
    assert spark.read.parquet(f"{output_dir}/gaps").isEmpty()
    with pytest.raises(AnalysisException):
        run("write-warc", pages_path)
