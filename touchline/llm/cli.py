"""CLI for the corpus operators. Each command reads ``--input`` and writes ``--output``, which must not exist yet."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import (
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from touchline.llm.pieces import PieceModel
from touchline.llm.resources import stage
from touchline.llm.tokenization import decode, encode
from touchline.plans.staging import staging_scope
from touchline.session import build_session


def _run_operator(
    operator: Callable[..., DataFrame],
    spark: SparkSession,
    source: str,
    output: str,
    **options,
) -> None:
    operator(spark.read.parquet(source), **options).write.parquet(output)


def _filter_quality(documents: DataFrame, **limits) -> DataFrame:
    return quality.filter_quality(documents, quality.QualityRules(**limits))


def _containment(documents: DataFrame, corpus: str, **options) -> DataFrame:
    return fingerprints.containment_in_corpus(
        documents, documents.sparkSession.read.parquet(corpus), **options
    )


def _mix(
    documents: DataFrame, weights: list[tuple[str, float]], **options
) -> DataFrame:
    return mixing.mix(documents, dict(weights), **options)


def _parse_source_weight(pair: str) -> tuple[str, float]:
    source, weight = pair.rsplit("=", 1)
    return source, float(weight)


def _encode(documents: DataFrame, model: str) -> DataFrame:
    return encode(documents, PieceModel.load(model)).drop("text")


def _decode(encoded: DataFrame, model: str) -> DataFrame:
    return encoded.withColumn("text", decode("token_ids", PieceModel.load(model))).drop(
        "token_ids"
    )


def _train_toxicity(
    spark: SparkSession, source: str, output: str, labels: str, **options
) -> None:
    toxicity.train(
        spark.read.parquet(source), spark.read.parquet(labels), **options
    ).save(spark, output)


def _score_toxicity(documents: DataFrame, model: str, **options) -> DataFrame:
    return toxicity.score(
        documents, toxicity.ToxicityModel.load(documents.sparkSession, model), **options
    )


def _write_warc(spark: SparkSession, source: str, output: str, **options) -> None:
    warc.write_archives(spark.read.parquet(source), output, **options)


def _read_warc(spark: SparkSession, source: str, output: str) -> None:
    entries = stage(warc.read_archives(spark, source))
    warc.select_records(entries).write.parquet(f"{output}/records")
    warc.select_gaps(entries).write.parquet(f"{output}/gaps")


def _add_options_from_signature(
    options: argparse.ArgumentParser, func: Callable
) -> argparse.ArgumentParser:
    """Add a CLI option for each parameter of ``func`` with a numeric, boolean or string default."""
    for name, parameter in inspect.signature(func).parameters.items():
        if isinstance(default := parameter.default, int | float | str):
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if isinstance(default, bool)
                else {"type": type(default)}
            )
            options.add_argument(
                "--" + name.replace("_", "-"),
                default=default,
                help=f"default: {default}",
                **kwargs,
            )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "touchline.llm", description="Prepare text corpora for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, description: str, handler: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", dest="source", required=True, metavar="PATH")
        for flag in (*path_flags, "--output"):
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    def add_operator(
        name: str, description: str, operator: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        return _add_options_from_signature(
            add_command(
                name, description, partial(_run_operator, operator), *path_flags
            ),
            operator,
        )

    quality_parser = add_operator(
        "quality",
        "Reject poor documents and strip each host's boilerplate.",
        _filter_quality,
    )
    _add_options_from_signature(quality_parser, quality.QualityRules)
    add_operator(
        "line-dedup",
        "Keep only the first of each repeated run of lines.",
        line_dedup.remove_repeated_chunks,
    )
    add_operator(
        "near-dedup",
        "Keep one document of each group of near duplicates.",
        simhash.drop_near_duplicates,
    )
    add_operator(
        "substring-dedup",
        "Remove long runs of words that occur twice.",
        substring_dedup.remove_repeated_substrings,
    )
    add_operator(
        "licenses",
        "Label the licenses that each document names or quotes.",
        licenses.scan_licenses,
    )
    containment_parser = add_operator(
        "containment",
        "Measure how much of each document another corpus holds.",
        _containment,
        "--corpus",
    )
    _add_options_from_signature(containment_parser, fingerprints.containment_in_corpus)
    train_parser = add_command(
        "train-toxicity",
        "Learn a toxicity model from document labels.",
        _train_toxicity,
        "--labels",
    )
    _add_options_from_signature(train_parser, toxicity.train)
    score_parser = add_operator(
        "toxicity",
        "Score documents and locate their offending sentences.",
        _score_toxicity,
        "--model",
    )
    _add_options_from_signature(score_parser, toxicity.score)
    mix_parser = _add_options_from_signature(
        add_operator("mix", "Mix sources to target weights.", _mix), mixing.mix
    )
    mix_parser.add_argument(
        "--weights",
        type=_parse_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_operator(
        "encode", "Replace each text by its SentencePiece ids.", _encode, "--model"
    )
    add_operator(
        "decode", "Turn SentencePiece ids back into texts.", _decode, "--model"
    )
    _add_options_from_signature(
        add_command("write-warc", "Archive web pages as WARC files.", _write_warc),
        warc.write_archives,
    )
    add_command(
        "read-warc",
        "Salvage the records of WARC files and list their damaged gaps.",
        _read_warc,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its staging tables afterwards."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    with staging_scope():
        handler(build_session(), **options)
