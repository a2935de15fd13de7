"""Document fingerprints and containment scores based on content-defined chunking.

Texts are split by normalised gear-hash chunking (FastCDC; Xia et al., 2016). A chunk boundary depends on the preceding
32 bytes, so an edit changes the chunks it touches and leaves the rest intact, however far their offsets shift.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    collect_set,
    explode,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from touchline.llm.documents import sort_merge_join, document_key
from touchline.llm.expressions import null_to_empty, total
from touchline.llm.resources import stage, limit_arrow_batch_size

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_LENGTH_MASK = 2**16 - 1
# The boundary probability is divided by this factor below the target chunk size and multiplied by it above. A higher
# value would give more uniform sizes, but boundaries would take longer to resynchronise after an edit.
_NORMALISATION_LEVEL = 2


def fingerprint(text: Column | str, chunk_bytes: int = 64) -> Column:
    """Return a text's sorted, distinct chunk hashes, each a 48-bit digest followed by a 16-bit length in bytes.

    Every chunk but the last is between half and four times ``chunk_bytes``. Null or empty text has no chunks.
    """
    if not 64 <= chunk_bytes <= _LENGTH_MASK // 4:
        raise ValueError(f"chunk_bytes must be from 64 to {_LENGTH_MASK // 4}")

    @arrow_udf("array<long>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_chunks(text, chunk_bytes) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def _hash_chunks(text: bytes, chunk_bytes: int) -> np.ndarray:
    digests = {
        xxhash.xxh3_64_intdigest(chunk) & ~_LENGTH_MASK | len(chunk)
        for chunk in chunks(text, chunk_bytes)
    }
    return np.sort(np.fromiter(digests, np.uint64).view(np.int64))


def chunks(text: bytes, target_size: int) -> Iterator[bytes]:
    """Split text into content-defined chunks of roughly ``target_size`` bytes."""
    # The gear hash is h = 2 * h + gear[byte]. Doubling the window five times vectorises it across all positions.
    hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for span in (1, 2, 4, 8, 16):
        hashes[span:] += hashes[:-span] << span
    strict_boundaries = (
        hashes < 2**32 // target_size // _NORMALISATION_LEVEL
    ).tobytes()
    loose_boundaries = (hashes < 2**32 // target_size * _NORMALISATION_LEVEL).tobytes()
    start = 0
    while start < len(text):
        end = (
            strict_boundaries.find(1, start + target_size // 2 - 1, start + target_size)
            + 1
            or loose_boundaries.find(1, start + target_size, start + 4 * target_size)
            + 1
            or start + 4 * target_size
        )
        yield text[start:end]
        start = end


def fingerprint_to_hex(chunk_hashes: Column | str) -> Column:
    """Encode a fingerprint as a hex string, with 16 digits per chunk."""
    return lower(
        array_join(
            transform(chunk_hashes, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of the ``query`` fingerprint's chunks that also occur in ``reference``.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    ratio = try_divide(
        total(array_intersect(query, reference), _chunk_length),
        total(query, _chunk_length),
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def _chunk_length(chunk: Column) -> Column:
    return chunk.bitwiseAND(_LENGTH_MASK)


def with_fingerprint(
    df: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    chunk_bytes: int = 64,
) -> DataFrame:
    """Add or replace ``output_column`` with the :func:`fingerprint` of ``text_column``."""
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(output_column, fingerprint(text_column, chunk_bytes))


def containment_in_corpus(
    documents: DataFrame, corpus: DataFrame, chunk_bytes: int = 64
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``containment`` in ``corpus`` as a whole.

    Use this to measure how much of a new crawl is already in the corpus. The join is on deduplicated corpus chunks,
    so documents are never compared pairwise. Null or empty text scores 0, and duplicate input rows are preserved.
    """
    fingerprints = stage(
        with_fingerprint(documents, chunk_bytes=chunk_bytes).select(
            document_key(), "fingerprint"
        )
    )
    corpus_chunks = stage(
        corpus.select(
            explode(fingerprint("text", chunk_bytes)).alias("chunk")
        ).distinct()
    )
    matched_bytes = (
        fingerprints.select("key", explode("fingerprint").alias("chunk"))
        .join(corpus_chunks, "chunk", "left_semi")
        .groupBy("key")
        .agg(total(collect_set("chunk"), _chunk_length).alias("bytes_found"))
    )
    ratio = coalesce(
        try_divide("bytes_found", total("fingerprint", _chunk_length)), lit(0.0)
    )
    return sort_merge_join(fingerprints, stage(matched_bytes)).select(
        "key.doc_id", ratio.alias("containment")
    )
