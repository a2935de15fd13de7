"""Remove every long word sequence that occurs more than once in a corpus, using fixed-block anchors.

When a text is split into blocks of b words, any sequence of 2b - 1 words covers a whole block. Every repeat therefore
produces a hit when the blocks are indexed and probed with a sliding window. Hits are then extended in both directions.

Hits are not extended pairwise, since a passage in a million documents would produce a trillion pairs. Instead, each
hit is expanded into the runs of ``min_words`` words that contain it, and all runs are grouped by a 128-bit digest of
their words. Runs that share a digest are repeats, and overlapping ones are merged into maximal repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    xxhash64,
)

from touchline.llm.block_index import find_anchor_hits
from touchline.llm.documents import sort_merge_join, unpack_documents, with_text
from touchline.llm.expressions import null_to_empty
from touchline.llm.resources import stage, limit_arrow_batch_size
from touchline.plans.staging import release

_SPANS_TYPE = "array<struct<first int, n_words int>>"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_substrings(
    documents: DataFrame, min_words: int = 35, report: str | None = None
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs at another position, preserving all columns.

    All occurrences are removed, including the first, and repeats within one text count. Runs are compared word by word,
    ignoring whitespace; the remaining text keeps its whitespace. Every row is a separate document regardless of id, so
    duplicate rows count as repeats of each other. Null and shorter texts are unchanged. ``report`` names an optional
    output column listing the ``first`` word index (zero-based) and ``n_words`` of each removed span.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    limit_arrow_batch_size(documents.sparkSession)
    # Hits are only candidates and are verified later, so rows with the same id can safely share them.
    join_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("tag")
    anchor_hits = find_anchor_hits(
        documents.select(join_key, _to_utf8_bytes("text")), _block_words(min_words)
    )
    hits = stage(
        anchor_hits.groupBy("tag").agg(
            sort_array(collect_set("position")).alias("hits")
        )
    )
    joined = sort_merge_join(
        documents.select(join_key, struct("*").alias("row")), hits, "tag"
    )
    with_row_ids = stage(
        joined.select(monotonically_increasing_id().alias("serial"), "row", "hits")
    )
    release(hits)

    candidates = with_row_ids.filter(isnotnull("hits"))
    with_unmatched = sort_merge_join(
        candidates, stage(_find_unmatched_runs(candidates, min_words)), "serial"
    )
    deduplicated = with_unmatched.select("row", _remove_repeats(min_words).alias("cut"))
    updated = with_text(
        deduplicated, nullif(col("cut.text").cast("string"), null_to_empty("row.text"))
    )
    unchanged = with_row_ids.filter(isnull("hits")).select(
        "row", array().cast(_SPANS_TYPE).alias("report")
    )
    return unpack_documents(
        unchanged.unionByName(updated.select("row", col("cut.spans").alias("report"))),
        report,
    )


def _to_utf8_bytes(text_col: str) -> Column:
    return null_to_empty(text_col).cast("binary").alias("text")


def _block_words(min_words: int) -> int:
    return (min_words + 1) // 2


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within any interval of ``length`` that begins at one of ``starts``."""
    start_counts, end_counts = (
        np.bincount(np.clip(bounds, 0, size), minlength=size + 1)
        for bounds in (starts, starts + length)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _candidate_run_mask(
    hits: pa.ListScalar, n_words: int, min_words: int
) -> np.ndarray:
    """Return a mask marking which runs of ``min_words`` words in a text contain a hit."""
    max_offset = min_words - _block_words(min_words)
    return _coverage_mask(
        hits.values.to_numpy() - max_offset,
        max_offset + 1,
        max(0, n_words - min_words + 1),
    )


def _find_unmatched_runs(candidates: DataFrame, min_words: int) -> DataFrame:
    """Return ``serial`` and ``unmatched``: the starts of candidate runs that occur only once, where extension stops.

    Such a run is the only row in its group, so the aggregate gives its position and no hot key is joined back.
    """
    runs = candidates.select("serial", _to_utf8_bytes("row.text"), "hits").mapInArrow(
        partial(_extend_hits, min_words=min_words),
        "high long, low long, serial long, start int",
    )
    return (
        runs.groupBy("high", "low")
        .agg(
            count("*").alias("places"),
            F.min("serial").alias("serial"),
            F.min("start").alias("start"),
        )
        .filter(col("places") == 1)
        .groupBy("serial")
        .agg(collect_list("start").alias("unmatched"))
    )


def _extend_hits(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        starts, digests = [], []
        for text, hits in zip(batch["text"].to_pylist(), batch["hits"]):
            words = text.split()
            normalised = b" ".join(words)
            offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
            run_starts = np.flatnonzero(
                _candidate_run_mask(hits, len(words), min_words)
            )
            bounds = zip(
                offsets[run_starts].tolist(),
                (offsets[run_starts + min_words] - 1).tolist(),
            )
            starts.append(run_starts.astype(np.int32))
            digests.append(
                b"".join(
                    [
                        xxhash.xxh3_128_digest(normalised[start:end])
                        for start, end in bounds
                    ]
                )
            )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_ids = np.repeat(batch["serial"].to_numpy(), list(map(len, starts)))
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "serial": row_ids,
                "start": np.concatenate(starts),
            }
        )


def _remove_repeats(min_words: int) -> Column:
    span_type = pa.struct({"first": pa.int32(), "n_words": pa.int32()})

    @arrow_udf(f"struct<text binary, spans {_SPANS_TYPE}>")
    def remove_repeats_udf(
        texts: pa.Array, hits: pa.Array, unmatched: pa.Array
    ) -> pa.Array:
        results = [
            _remove_repeated_spans(*row, min_words)
            for row in zip(texts.to_pylist(), hits, unmatched.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"text": pa.binary(), "spans": pa.list_(span_type)})
        )

    return remove_repeats_udf(_to_utf8_bytes("row.text"), "hits", "unmatched")


def _remove_repeated_spans(
    text: bytes, hits: pa.ListScalar, unmatched: list[int] | None, min_words: int
) -> tuple[bytes, list]:
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(offsets) - 1
    is_repeated = _candidate_run_mask(hits, n_words, min_words)
    is_repeated[unmatched or []] = False
    is_removed = _coverage_mask(np.flatnonzero(is_repeated), min_words, n_words)
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    retained_bounds = [0, *offsets[span_bounds].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end]
        for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
    )
    return remaining_text, [
        (start, end - start) for start, end in span_bounds.reshape(-1, 2).tolist()
    ]
