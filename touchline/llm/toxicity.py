"""Toxicity scoring with multiple-instance learning: train on document labels and score individual sentences.

A document is toxic if any of its sentences is, so its score is the noisy-or of theirs (Viola, Platt and Zhang, 2005).
A sentence's features (*cues*) are its lowercased words and their stems, so that inflected forms share weight.
A stem matches only words longer than itself, since the stem on its own may be a harmless word.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    sqrt,
    try_divide,
    xxhash64,
)

from touchline import filesystem
from touchline.llm.expressions import null_to_empty
from touchline.llm.noisy_or import fit_noisy_or
from touchline.llm.resources import (
    get_shuffle_partitions,
    stage,
    limit_arrow_batch_size,
)
from touchline.plans.staging import release

# A sentence ends at the end of the line, or at terminal punctuation followed by whitespace.
_SENTENCE_PATTERN = re.compile(r"\S[^.!?\n]*(?:[.!?](?=\S)[^.!?\n]*)*[.!?]?")
_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 8)
# Minimum z-score for a candidate feature: standard deviations by which its toxic document count exceeds chance.
_MIN_SURPRISE = 3.0
_WORD_CACHE_SIZE = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """Models the log-odds that a sentence is toxic as ``bias`` plus the ``weights`` of its words' features."""

    bias: float
    weights: dict[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        filesystem.create_text_atomically(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(filesystem.read_text(spark, path)))


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_cues: int = 4096,
    prior_scale: float = 0.08,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses a seeded sample of at most ``max_training_rows`` labelled ids, and the ``max_cues`` features most
    associated with its toxic documents. The prior scale of each weight is ``prior_scale`` times the feature's squared
    z-score, so a well-supported stem outweighs its rare forms. Null ids, texts and labels are ignored. Duplicate ids
    are deduplicated by taking the maximum text, and count as toxic if any of their labels is. Without toxic
    examples, the model classifies nothing as toxic.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
    )
    examples = stage(texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
    repartitioned = examples.repartition(get_shuffle_partitions(spark), "doc_id")
    features = _select_candidate_features(
        repartitioned, examples.agg(avg("label")).first()[0] or 0.0, max_cues
    )
    bags = (
        repartitioned.select("doc_id", "label", _to_feature_bag(features).alias("bag"))
        .select("doc_id", "label", "bag.*")
        .toArrow()
    )
    release(examples)
    bias, weights = fit_noisy_or(
        bags.sort_by("doc_id"), prior_scale * np.square(list(features.values()))
    )
    return ToxicityModel(
        bias,
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight
        },
    )


def score(
    documents: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``offending`` sentences for each row, without a shuffle.

    Offending sentences score at least ``min_sentence_score``. Each has ``start`` and ``end`` (zero-based code point
    offsets, end exclusive) and ``score``. Scores depend only on the text; null text or text without sentences scores 0.
    """
    limit_arrow_batch_size(documents.sparkSession)
    span_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
    )

    @arrow_udf(
        "struct<score double, offending array<struct<start int, end int, score double>>>"
    )
    def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_WORD_CACHE_SIZE)
        def get_word_weight(word: str) -> float:
            return sum(
                model.weights.get(feature, 0.0) for feature in _extract_features(word)
            )

        def score_text(text: str) -> tuple[float, list]:
            sentences = list(_SENTENCE_PATTERN.finditer(text))
            logits = [
                sum(map(get_word_weight, _tokenize(sentence[0])), model.bias)
                for sentence in sentences
            ]
            hazards = np.logaddexp(0, logits)
            scores = -np.expm1(-hazards)
            offending = np.flatnonzero(scores >= min_sentence_score)
            return -np.expm1(-hazards.sum()), [
                (*sentences[i].span(), scores[i]) for i in offending
            ]

        for texts in batches:
            results = list(map(score_text, texts.to_pylist()))
            yield pa.array(
                results,
                pa.struct({"score": pa.float64(), "offending": pa.list_(span_type)}),
            )

    return documents.select(
        "doc_id", score_toxicity(_valid_utf8_text()).alias("verdict")
    ).select("doc_id", "verdict.*")


def _valid_utf8_text() -> Column:
    return make_valid_utf8(null_to_empty("text"))


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_features(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "-" for length in _STEM_LENGTHS if length < len(word)],
    ]


def _select_candidate_features(
    examples: DataFrame, toxic_fraction: float, max_cues: int
) -> dict[str, float]:
    """Return the features most associated with toxic documents, mapped to their z-scores."""

    @arrow_udf("array<string>")
    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        features = [
            list(set(chain.from_iterable(map(_extract_features, set(_tokenize(text))))))
            for text in texts.to_pylist()
        ]
        return pa.array(features, pa.list_(pa.string()))

    expected = count("*") * toxic_fraction
    z_score = try_divide(
        F.sum("label") - expected, sqrt(expected * (1 - toxic_fraction))
    )
    ranked_features = (
        examples.select(
            "label", explode(extract_distinct_features(_valid_utf8_text())).alias("cue")
        )
        .groupBy("cue")
        .agg(F.sum("label").alias("n_toxic"), z_score.alias("surprise"))
        .filter((col("n_toxic") > 1) & (col("surprise") >= _MIN_SURPRISE))
        .orderBy(desc("surprise"), "cue")
    )
    return {row.cue: row.surprise for row in ranked_features.take(max_cues)}


def _to_feature_bag(features: Iterable[str]) -> Column:
    """Build each text's training input: its sentence count and the feature ids of each sentence that has any."""
    feature_ids = {feature: i for i, feature in enumerate(features)}

    @arrow_udf("struct<n_sentences int, cued array<array<int>>>")
    def build_bags(texts: pa.Array) -> pa.Array:
        @lru_cache(_WORD_CACHE_SIZE)
        def to_ids(word: str) -> tuple[int, ...]:
            return tuple(
                feature_ids[feature]
                for feature in _extract_features(word)
                if feature in feature_ids
            )

        def build_bag(text: str) -> tuple[int, list]:
            id_lists = [
                list(chain.from_iterable(map(to_ids, _tokenize(s))))
                for s in _SENTENCE_PATTERN.findall(text)
            ]
            return len(id_lists), list(filter(None, id_lists))

        bags = list(map(build_bag, texts.to_pylist()))
        return pa.array(
            bags,
            pa.struct(
                {"n_sentences": pa.int32(), "cued": pa.list_(pa.list_(pa.int32()))}
            ),
        )

    return build_bags(_valid_utf8_text())
