"""Mix sources to target weights by sampling whole documents whose sizes add up to each source's target.

Each source is repeated for as many full epochs as fit into its target. Filling the remainder is a subset-sum
problem over the source's *histogram* of exact document sizes, which stays small however large the source is.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from touchline.llm.documents import (
    sort_merge_join,
    document_key,
    deduplicate_by_key,
    pack_documents,
    unpack_documents,
)
from touchline.llm.expressions import word_count
from touchline.llm.knapsack import fit_budget
from touchline.llm.resources import stage
from touchline.plans.relational import join_null_safe

Weights = DataFrame | Mapping[str | None, float]

_STRATUM_KEY = ["source", "size"]


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each document.

    The budget is ``budget_share`` times the corpus size, split across sources by ``weights`` (a mapping or a DataFrame
    of ``source`` and ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight.

    Null is treated as a regular source. Sources without a positive weight and texts without words are never sampled.
    Rows are deduplicated on id, source and text. Sampling among documents of the same size depends only on the seed
    and their content, so it is deterministic across reruns and retries.
    """
    plan = _build_mixture_plan(documents, weights, budget_share, max_epochs, seed)
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return each document, with all its columns, once per copy assigned by :func:`plan_mixture`."""
    plan = _build_mixture_plan(documents, weights, budget_share, max_epochs, seed)
    with_copies = sort_merge_join(
        deduplicate_by_key(pack_documents(documents, "source")),
        stage(plan.select("key", "copies")),
        how="inner",
    )
    return unpack_documents(
        with_copies.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, ordered by name with nulls last."""
    ordered = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = stage(
        ordered.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sources.groupBy("part").agg(
        count("*").alias("rows"), F.max("serial").alias("last_serial")
    )
    partition_ends = partition_stats.withColumn(
        "rows_so_far", F.sum("rows").over(Window.orderBy("part"))
    )
    row_index = col("rows_so_far") - 1 - (col("last_serial") - col("serial"))
    weight = lit([float(value) for value in pattern])[
        (row_index % len(pattern)).cast("int")
    ]
    return sources.join(partition_ends, "part").select("source", weight.alias("weight"))


def _build_mixture_plan(
    documents: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = documents.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
    sizes = stage(
        documents.select(
            document_key("source"), "source", word_count("text").alias("size")
        ).distinct()
    )
    histogram = sizes.groupBy(*_STRATUM_KEY).agg(count("*").alias("n_documents"))
    strata = join_null_safe(
        histogram,
        _compute_source_targets(sizes, weights, budget_share, max_epochs),
        ["source"],
    )
    return _sample_by_quota(sizes, stage(_with_quotas(strata, seed)), seed)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = stage(
        join_null_safe(totals, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        corpus_size, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget_share * corpus_size - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return sources.select(
                "source",
                "source_size",
                least(cap.cast("double"), level * weight).alias("target"),
            )
        level = next_level


def _with_quotas(strata: DataFrame, seed: int) -> DataFrame:
    """Add ``epochs`` (full passes over the source) and ``quota`` (documents per stratum that get one extra copy)."""

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        epochs, remainder = divmod(
            round(histogram["target"][0].as_py()),
            max(1, histogram["source_size"][0].as_py()),
        )
        sizes = histogram["size"].to_numpy()
        counts = histogram["n_documents"].to_numpy()
        has_words = sizes > 0
        quotas = np.zeros_like(counts)
        quotas[has_words] = fit_budget(
            sizes[has_words], counts[has_words], remainder, np.random.default_rng(seed)
        )
        return histogram.append_column(
            "epochs", pa.array(epochs * has_words)
        ).append_column("quota", pa.array(quotas))

    schema = strata.withColumns(
        {"epochs": col("size"), "quota": col("size")}
    ).schema.toNullable()
    return strata.groupBy("source").applyInArrow(compute_quotas, schema)


def _sample_by_quota(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Sample each stratum's quota using a seeded hash of the document key.

    To avoid skew, the n documents of a stratum are hashed into sqrt(n) buckets and ranked bucket by bucket. No window
    partition holds much more than sqrt(n) rows, even if a third of the corpus has the same size.
    """
    sample_hash = xxhash64(lit(seed), "key")
    bucketed = join_null_safe(sizes, quotas, _STRATUM_KEY).withColumn(
        "slice", pmod(sample_hash, ceil(sqrt("n_documents")))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("slice")
    )
    bucket_offsets = (
        bucketed.groupBy(*_STRATUM_KEY, "slice")
        .count()
        .withColumn("ahead", running_count - col("count"))
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*_STRATUM_KEY, "slice").orderBy(sample_hash, "key")
    )
    copies = col("epochs") + (rank <= col("quota")).cast("int")
    return join_null_safe(
        bucketed, bucket_offsets, [*_STRATUM_KEY, "slice"]
    ).withColumn("copies", copies.cast("int"))
