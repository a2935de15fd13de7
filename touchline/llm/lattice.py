"""Segment words into subword pieces with a relational lattice, using only built-in DataFrame functions.

Each word is exploded into its substrings up to the maximum piece length. An equi-join with the piece table yields
the edges of the word's lattice. Edges are grouped by word, and a higher-order ``aggregate`` runs the Viterbi recursion
over them, ordered by end position and then length. An edge is pruned unless it is preferred to the shorter edges
with the same end, and the path is recovered by backtracking through the last retained edge at each position.

The pruning rule depends on the model. A unigram model prefers the edge that ends the highest-scoring path. A BPE
model prefers the edge produced by applying the merges in order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from touchline.llm.expressions import nested_literal, let
from touchline.llm.piece_table import END_SHIFT, LENGTH_SHIFT, build_piece_table
from touchline.llm.pieces import PieceModel

_CHARACTERS_PER_TASK = 400_000
_BLOCK_SIZES = (32_768, 256)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each ``word``. Rows must have a unique ``word_id`` of type long.

    Each word either consists of characters in the model's vocabulary or is encoded with byte fallback.
    """
    spark = words.sparkSession
    piece_table = build_piece_table(model)
    max_length = max(map(len, model.pieces))
    n_chars = words.agg(F.sum(length("word"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_chars // _CHARACTERS_PER_TASK
    )
    # Repartition by word before exploding, so grouping the edges needs no further shuffle.
    substrings = _explode_substrings(
        words.select("word_id", "word").repartition(n_partitions, "word_id"), max_length
    )
    # The piece table is safe to broadcast: its size depends on the model, not the corpus.
    edges = substrings.join(
        broadcast(spark.createDataFrame(piece_table)), "piece"
    ).select("word_id", _build_edge(model))
    lattices = edges.groupBy("word_id").agg(
        sort_array(collect_list("edge")).alias("edges")
    )

    # An edge looks back at most max_length positions, each with at most one retained edge per length.
    retained = (_prune_edges_by_merges if model.by_merges else _prune_edges_by_score)(
        col("edges"), (max_length + 1) ** 2
    )
    piece_ids = nested_literal(piece_table["id"].to_pylist(), "array<int>")
    paths = lattices.select(
        "word_id",
        transform(
            _backtrack(retained), lambda code: piece_ids[_piece_index(code)]
        ).alias("ids"),
    )
    return words.join(paths, "word_id", "left").withColumn(
        "ids", coalesce("ids", _byte_fallback_ids("word", model))
    )


def _explode_substrings(words: DataFrame, max_length: int) -> DataFrame:
    lookaheads = regexp_extract_all("word", lit(f"(?s)(?=(.{{1,{max_length}}}))."), 1)
    return (
        words.select("word_id", posexplode(lookaheads).alias("start", "ahead"))
        .withColumn("length", explode(sequence(lit(1), length("ahead"))))
        .withColumn("piece", substr("ahead", lit(1), "length"))
    )


def _build_edge(model: PieceModel) -> Column:
    """Build the ``edge`` struct from a piece table row, offsetting its codes by the substring's end position."""
    end = shiftleft((col("start") + col("length")).cast("long"), END_SHIFT)
    code_columns, ranking_column = (
        (["code", "left", "right"], "precedes")
        if model.by_merges
        else (["code"], "score")
    )
    return struct(
        *((end + col(name)).alias(name) for name in code_columns), ranking_column
    ).alias("edge")


def _edge_end(code: Column) -> Column:
    return shiftright(code, END_SHIFT)


def _edge_start(code: Column) -> Column:
    return _edge_end(code) - shiftright(code.bitwiseAND(2**END_SHIFT - 1), LENGTH_SHIFT)


def _piece_index(code: Column) -> Column:
    return code.bitwiseAND(2**LENGTH_SHIFT - 1)


def _byte_fallback_ids(word_column: str, model: PieceModel) -> Column:
    byte_ids = nested_literal(model.byte_ids, "array<int>")
    hex_bytes = regexp_extract_all(F.hex(word_column), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: byte_ids[conv(hex_byte, 16, 10).cast("int")]
    )


def _prune_edges_by_score(edges: Column, memory: int) -> Column:
    """Return the codes of edges whose best path scores at least as high as any shorter edge's with the same end."""

    def step(retained: Column, edge: Column) -> Column:
        def append_if_best(path_score: Column) -> Column:
            previous = _last(retained)
            is_dominated = (_edge_end(previous["code"]) == _edge_end(edge["code"])) & (
                previous["total"] > path_score
            )
            candidate = struct(edge["code"].alias("code"), path_score.alias("total"))
            return when(is_dominated, retained).otherwise(
                array_append(retained, candidate)
            )

        predecessor = _last(
            F.filter(
                retained,
                lambda entry: _edge_end(entry["code"]) == _edge_start(edge["code"]),
            )
        )
        return let(
            edge["score"] + coalesce(predecessor["total"], lit(0.0)), append_if_best
        )

    return _fold_in_blocks(edges, step, "struct<code long, total double>", memory)[
        "code"
    ]


def _prune_edges_by_merges(edges: Column, memory: int) -> Column:
    """Return the codes of edges that are the last symbol at some step of BPE-merging the prefix up to their end.

    The last symbol starts as one character, and the text to its left merges independently. A longer edge is
    therefore retained if its right part is the latest retained edge, its left part was also retained, and its merge
    precedes the one that extends the left part into the next retained edge. A part that is never extended is
    followed by a single character, which ranks after every merge.
    """

    def step(retained: Column, edge: Column) -> Column:
        has_parts = (_last(retained) == edge["right"]) & array_contains(
            retained, edge["left"]
        )
        has_priority = (
            _piece_index(retained[array_position(retained, edge["left"])])
            < edge["precedes"]
        )
        should_retain = edge["left"].isNull() | (has_parts & has_priority)
        return when(should_retain, array_append(retained, edge["code"])).otherwise(
            retained
        )

    return _fold_in_blocks(edges, step, "long", memory)


def _backtrack(retained: Column) -> Column:
    """Return the path's edge codes, scanning backwards for the first edge that ends where the current path starts."""

    def step(path: Column, code: Column) -> Column:
        return when(_edge_end(code) > _edge_start(_last(path)), path).otherwise(
            array_append(path, code)
        )

    return reverse(_fold_in_blocks(reverse(retained), step, "long", memory=1))


def _last(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def _fold_in_blocks(
    items: Column,
    step: Callable[[Column, Column], Column],
    element_type: str,
    memory: int,
) -> Column:
    """Fold ``items`` with an append-only ``step(acc, item)`` that needs only the last ``memory`` elements of ``acc``.

    Spark copies the accumulator at every step, so long words are folded in nested blocks, each of which starts from
    only the tail of the accumulator.
    """
    empty = array().cast(f"array<{element_type}>")

    def fold_range(
        values: Column,
        initial: Column,
        first: Column,
        last: Column,
        block_sizes: tuple[int, ...],
    ) -> Column:
        if not block_sizes:
            return aggregate(
                transform(sequence(first, last), lambda index: values[index]),
                initial,
                step,
            )

        def fold_block(acc: Column, start: Column) -> Column:
            prefix_size = greatest(size(acc) - memory, lit(0))
            tail = F.slice(acc, prefix_size + 1, memory)
            end = least(start + block_sizes[0] - 1, last)
            return concat(
                F.slice(acc, 1, prefix_size),
                fold_range(values, tail, start, end, block_sizes[1:]),
            )

        return aggregate(
            sequence(first, last, lit(block_sizes[0])), initial, fold_block
        )

    def fold_array(values: Column) -> Column:
        single_block = when(
            size(values) <= _BLOCK_SIZES[-1], aggregate(values, empty, step)
        )
        return single_block.otherwise(
            fold_range(values, empty, lit(0), size(values) - 1, _BLOCK_SIZES)
        )

    return let(items, fold_array)
