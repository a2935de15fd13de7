"""Deduplicate multi-line chunks using only built-in DataFrame functions.

Texts are split into chunks at local minima of a rolling hash over their line hashes (Bjørner, Blass and
Gurevich, 2010). A boundary depends only on nearby lines, so a passage is chunked the same way wherever it appears.
Runs of tied minima, such as identical consecutive lines, are split into minimum-size chunks from the start of the run.
Digests identify candidate duplicates, and only those candidates are compared byte for byte.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from touchline.llm.documents import (
    sort_merge_join,
    document_key,
    pack_documents,
    unpack_documents,
    with_text,
)
from touchline.llm.expressions import indexes_where, let, null_to_empty
from touchline.llm.resources import stage
from touchline.plans.staging import release

# Blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_chunks(
    documents: DataFrame,
    min_lines: int = 2,
    window_lines: int = 2,
    drop_emptied: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Remove chunks that are exact duplicates of an earlier chunk, preserving all document columns.

    The first occurrence in the document with the smallest id (nulls last) is kept. Rows with the same id and text
    count as one document and get the same result. Null texts and texts with fewer than ``min_lines`` lines are
    unchanged. If ``drop_emptied`` is set, documents that lose all their lines are dropped. ``report`` names an
    optional output column listing the ``first`` line and ``n_lines`` of each removed chunk.
    """
    if min_lines < 2 or window_lines < 1:
        raise ValueError(
            "a chunk needs at least two lines and the rolling hash at least one"
        )
    chunk_array = line_chunks(col("text"), min_lines, window_lines)
    chunks = stage(
        documents.select(document_key(), "text")
        .select("key", inline(chunk_array))
        .filter(col("n_lines") >= min_lines)
    )
    duplicate_digests = stage(
        chunks.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidates = (
        sort_merge_join(chunks, duplicate_digests, "digest", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("first", "n_lines"))).alias("suspects"))
    )
    annotated_docs = stage(
        sort_merge_join(pack_documents(documents), stage(candidates))
    )
    release(chunks, duplicate_digests)

    candidate_docs = annotated_docs.filter(isnotnull("suspects"))
    deduplicated_docs = _remove_duplicate_chunks(
        sort_merge_join(candidate_docs, stage(_find_first_occurrences(candidate_docs))),
        drop_emptied,
    )
    unchanged_docs = annotated_docs.filter(isnull("suspects")).select(
        "row", coalesce("suspects", array()).alias("report")
    )
    return unpack_documents(
        unchanged_docs.unionByName(deduplicated_docs.select("row", "report")), report
    )


def split_lines(text: Column | str) -> Column:
    """Split text into lines, keeping blank lines attached to the preceding line."""
    return split(null_to_empty(text), _LINE_BREAK_PATTERN)


def line_chunks(text: Column, min_lines: int = 2, window_lines: int = 2) -> Column:
    """Return a text's chunks as structs of ``first`` (zero-based line number), ``n_lines`` and ``digest``.

    Chunks have at least ``min_lines`` lines, unless the whole text is shorter, and about twice that on average.
    """

    def compute_rolling_hash(hashes: Column, line: Column) -> Column:
        window = (
            shiftleft(coalesce(get(hashes, line - lag), lit(0)), lag)
            for lag in range(window_lines)
        )
        return reduce(lambda acc, value: acc.bitwiseXOR(value), window)

    def find_chunk_starts(rolling_hashes: Column) -> Column:
        def is_local_minimum(value: Column, line: Column) -> Column:
            neighbour_min = least(
                *(
                    get(rolling_hashes, line + offset)
                    for offset in range(1 - min_lines, min_lines)
                    if offset
                )
            )
            return (line == 0) | line.between(
                min_lines, size(rolling_hashes) - min_lines
            ) & (value <= neighbour_min)

        return let(
            indexes_where(rolling_hashes, is_local_minimum),
            lambda minima: _select_chunk_boundaries(minima, min_lines),
        )

    def build_chunks(hashes: Column, starts: Column) -> Column:
        def build_chunk(first: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(hashes))
            digest = xxhash64(
                transform(sequence(first, end - 1), lambda line: hashes[line])
            )
            return struct(
                first.alias("first"),
                (end - first).alias("n_lines"),
                digest.alias("digest"),
            )

        return transform(starts, build_chunk)

    def split_into_chunks(hashes: Column) -> Column:
        starts = let(
            transform(hashes, lambda _, line: compute_rolling_hash(hashes, line)),
            find_chunk_starts,
        )
        return let(starts, lambda chunk_starts: build_chunks(hashes, chunk_starts))

    return let(
        transform(split_lines(text), lambda line: xxhash64(line)), split_into_chunks
    )


def _select_chunk_boundaries(minima: Column, min_lines: int) -> Column:
    """Place a boundary every ``min_lines`` lines in each run of tied minima (those less than ``min_lines`` apart)."""

    def find_run_endpoints(direction: int) -> Column:
        return F.filter(
            minima,
            lambda line, index: coalesce(
                F.abs(get(minima, index + direction) - line) >= min_lines, lit(True)
            ),
        )

    run_starts = find_run_endpoints(-1)
    run_ends = find_run_endpoints(1)
    return flatten(
        zip_with(
            run_starts,
            run_ends,
            lambda first, last: sequence(first, last, lit(min_lines)),
        )
    )


def _line_numbers(chunk: Column) -> Column:
    return sequence(chunk["first"], chunk["first"] + chunk["n_lines"] - 1)


def _joined(lines: Column, line_numbers: Column) -> Column:
    return array_join(
        transform(line_numbers, lambda line_number: lines[line_number]), "\n"
    )


def _find_first_occurrences(candidate_docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``staying``, the indexes of candidate chunks that are the first occurrence of their content.

    Finding the one occurrence to keep, rather than all those to remove, avoids a skewed join on frequent chunks.
    """
    contents = let(
        split_lines("row.text"),
        lambda lines: transform(
            "suspects",
            lambda chunk: _joined(lines, _line_numbers(chunk)).cast("binary"),
        ),
    )
    return (
        candidate_docs.select("key", posexplode(contents).alias("suspect", "content"))
        .groupBy("content")
        .agg(F.min(struct("key", "suspect")).alias("earliest"))
        .groupBy("earliest.key")
        .agg(collect_list("earliest.suspect").alias("staying"))
    )


def _remove_duplicate_chunks(
    candidate_docs: DataFrame, drop_emptied: bool
) -> DataFrame:
    duplicate_indexes = array_except(
        sequence(lit(0), size("suspects") - 1), coalesce("staying", array())
    )
    docs_with_report = candidate_docs.withColumn(
        "report", transform(duplicate_indexes, lambda index: col("suspects")[index])
    )
    removed_lines = flatten(transform("report", _line_numbers))
    if drop_emptied:
        docs_with_report = docs_with_report.filter(
            size(removed_lines) < size(split_lines("row.text"))
        )

    def join_remaining_lines(lines: Column) -> Column:
        return _joined(
            lines, array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        )

    return with_text(
        docs_with_report, let(split_lines("row.text"), join_remaining_lines)
    )
