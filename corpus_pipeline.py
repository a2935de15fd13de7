"""Corpus pipeline that filters, deduplicates, mixes and encodes raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input schema. Every stage accepts an empty table; see the operators' docstrings for how nulls and
duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import line_dedup, mixing, quality, queries, simhash
from touchline.llm.pieces import PieceModel
from touchline.plans.staging import new_staging_path, staging_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and boilerplate-heavy documents, and strip per-source boilerplate from the rest."""
    return quality.filter_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that become empty."""
    return line_dedup.remove_repeated_chunks(docs, drop_emptied=True)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Duplicate rows share a cluster, as do all texts without words."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, to reach the target source weights."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.BUDGET_SHARE, queries.MAX_EPOCHS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify that they decode to the input text."""
    return queries.encode_and_verify(docs, PieceModel.load())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
    recomputes at most part of one stage. A stage's staging tables are deleted as soon as its result is written.
    """
    docs = queries.load_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        path = new_staging_path(spark, name)
        with staging_scope():
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
