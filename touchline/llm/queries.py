"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
)

from touchline.llm import (
    licenses,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    tokenization,
    toxicity,
    warc,
)
from touchline.llm.expressions import total, words
from touchline.llm.pieces import PieceModel
from touchline.llm.resources import stage
from touchline.plans.staging import new_staging_path
from touchline.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.7
MIN_REPEAT_WORDS = 35


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        load_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions by name (the base labels) and those whose notices it quotes."""
    return licenses.scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        col("n_mentions").alias("n_base"),
        "first_word",
        "last_word",
        array_join("named", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mixture 1.5 times the corpus size."""
    documents = load_documents(spark, data_dir)
    plan = mixing.plan_mixture(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, per-source boilerplate metrics and whether it passes the filter."""
    return quality.quality_report(load_documents(spark, data_dir))


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, and return each document's text and removal counts."""
    documents = load_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(documents, report="removed").select(
        "doc_id",
        size("removed").cast("long").alias("n_removed_chunks"),
        total("removed", lambda chunk: chunk["n_lines"]).alias("n_removed_lines"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out a third of the labels from training."""
    documents = load_documents(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = toxicity.train(
        documents, spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_and_verify(load_documents(spark, data_dir), PieceModel.load())


def encode_and_verify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` (null for a null text) and ``round_trip`` for each row."""
    return tokenization.encode_and_decode(documents, model).select(
        "doc_id",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in long repeated substrings and a digest of the remaining words."""
    documents = load_documents(spark, data_dir).select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_substrings(
        documents, MIN_REPEAT_WORDS, report="removed"
    )
    n_removed = total("removed", lambda span: span["n_words"])
    return cleaned.select(
        "doc_id", words("text").alias("kept"), n_removed.alias("n_removed")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, with revisit records for duplicate payloads, and list the records read back."""
    archive_dir = new_staging_path(spark, "archives")
    warc.write_archives(
        spark.read.parquet(table_path(data_dir, "pages")),
        archive_dir,
        min_revisit_bytes=0,
    )
    entries = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    index = stage(entries.drop("url", "date", "http_header", "payload"))
    if first_gap := warc.select_gaps(index).first():
        raise OSError(f"an archive was damaged as soon as it was written: {first_gap}")
    return warc.resolve_revisits(
        warc.select_records(index), "page_id", "payload_bytes"
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
