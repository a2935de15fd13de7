"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from touchline.llm.anchors import find_similar_fingerprints
from touchline.llm.components import connected_components
from touchline.llm.documents import (
    document_key,
    deduplicate_by_key,
    pack_documents,
    unpack_documents,
)
from touchline.llm.expressions import null_to_empty
from touchline.llm.resources import stage, limit_arrow_batch_size

SHINGLE_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit fingerprint: the bits that are set in more than half of its shingles' XXH64 hashes.

    Shingles are word n-grams joined by single spaces, with A-Z lowercased. A text with too few words forms a single
    shingle, and one that is null or has no words hashes to 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return fingerprint(null_to_empty(text).cast("binary"))


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id``
    is the smallest id in the connected component. All texts without words share a component. Duplicate rows are
    preserved, and ``component_id`` is null only if every member's id is null.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    return members.join(_select_representatives(members), "component").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken by content.
    """
    representatives = _select_representatives(
        _assign_components(documents, shingle_words, max_distance)
    ).select(col("leader").alias("key"))
    return unpack_documents(
        deduplicate_by_key(pack_documents(documents)).join(representatives, "key")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    limit_arrow_batch_size(documents.sparkSession)
    fingerprints = stage(
        documents.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        find_similar_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return stage(members.groupBy("component").agg(F.min("key").alias("leader")))
