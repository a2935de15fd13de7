"""SentencePiece encoding and decoding of a corpus.

Texts are split into *words* wherever no piece contains the two adjacent characters, so no piece can span a boundary.
Each distinct word in the corpus is segmented once by :mod:`touchline.llm.lattice`. The token ids of a bounded number
of frequent words are then broadcast, which also removes the hot keys from the join that looks up the remaining words.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    isnotnull,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from touchline.llm.documents import (
    sort_merge_join,
    document_key,
    pack_documents,
    unpack_documents,
)
from touchline.llm.lattice import segment_words
from touchline.llm.pieces import SPACE_MARK, PieceModel
from touchline.llm.resources import stage, limit_arrow_batch_size
from touchline.plans.staging import release

MAX_FREQUENT_WORDS = 2**18
_MAX_FREQUENT_WORD_BYTES = 48


class WordSplitter:
    """Splits texts between characters that are not adjacent in any of the model's pieces."""

    def __init__(self, model: PieceModel):
        pairs = np.array(
            [
                list(map(ord, pair))
                for pair in {p for piece in model.pieces for p in pairwise(piece)}
            ],
            int,
        )
        alphabet = np.unique(pairs)
        self._letter = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joined = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joined[tuple(self._letter[pairs].reshape(-1, 2).T)] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words. Only non-ASCII characters are decoded."""
        data = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
        )[0].as_buffer()
        utf8 = np.frombuffer(data, np.uint8)
        char_ids = self._letter.take(utf8, mode="clip")
        non_ascii = np.flatnonzero(utf8 >= 0x80)
        is_lead_byte = utf8[non_ascii] >= 0xC0
        code_points = np.frombuffer(
            utf8[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_ids[non_ascii] = self._letter.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            char_ids[:-1] * len(self._joined) + char_ids[1:]
        )
        is_boundary[non_ascii[~is_lead_byte]], is_boundary[text_starts] = False, True
        word_starts = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), data
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_starts).astype(np.int32), words
        )


class Detokenizer:
    """Decodes arrays of token ids back into text."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._unknown_id = model.unknown_id
        self._silent = {
            token_id for token_id, surface in enumerate(model.surfaces) if not surface
        }
        self._word_starts = {
            token_id
            for piece, (token_id, _) in model.pieces.items()
            if piece.startswith(" ")
        }

    def __call__(self, rows: pa.Array) -> pa.Array:
        """Decode each row of token ids."""
        ids = rows.flatten().fill_null(self._unknown_id).to_numpy()
        pieces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        raw_texts = pc.binary_join(
            _to_list_array(rows.value_lengths().fill_null(0), pieces), b""
        ).to_pylist()
        return pa.array(list(map(self._readable, raw_texts, rows)), pa.string())

    def _readable(self, raw_text: bytes, row: pa.ListScalar) -> str | None:
        if not row.is_valid:
            return None
        first_id = next(
            (
                token_id.as_py()
                for token_id in row.values
                if token_id.as_py() not in self._silent
            ),
            None,
        )
        return (raw_text[1:] if first_id in self._word_starts else raw_text).decode(
            errors="replace"
        )


def encode(
    documents: DataFrame,
    model: PieceModel,
    output_col: str = "token_ids",
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Add the SentencePiece token ids of each text as ``output_col``, keeping all rows and columns.

    Empty text yields an empty array and null text yields null. No BOS or EOS token is added. Document ids are ignored
    and duplicate rows are kept. ``frequent_words`` limits the broadcast size and does not affect the result.
    """
    packed, to_ids = _look_up_words(documents, model, frequent_words)
    ids = arrow_udf(to_ids, "array<int>")(
        _add_dummy_prefix("row.text"), "rare_ids", "rare_sizes"
    )
    return unpack_documents(
        packed.withColumn("report", when(isnotnull("row.text"), ids)), output_col
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids into text. Null input yields null.

    This inverts :func:`encode`, except that SentencePiece treats its own space marker as a space. Control ids are
    skipped, out-of-vocabulary ids decode to the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    detokenizer = Detokenizer(model)

    @arrow_udf("string")
    def detokenize(rows: pa.Array) -> pa.Array:
        return detokenizer(rows)

    return detokenize(ids)


def encode_and_decode(
    documents: DataFrame, model: PieceModel, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``token_ids`` from :func:`encode` and their ``decoded`` text for each row.

    Doing both in one UDF uses half as many Python workers as calling :func:`decode` after :func:`encode`.
    """
    packed, to_ids = _look_up_words(
        documents.select("doc_id", "text"), model, frequent_words
    )
    detokenizer = Detokenizer(model)

    @arrow_udf("struct<token_ids array<int>, decoded string>")
    def round_trip(
        texts: pa.Array, rare_ids: pa.Array, rare_sizes: pa.Array
    ) -> pa.Array:
        ids = to_ids(texts, rare_ids, rare_sizes)
        return pa.StructArray.from_arrays(
            [ids, detokenizer(ids)], ["token_ids", "decoded"]
        )

    result = when(
        isnotnull("row.text"),
        round_trip(_add_dummy_prefix("row.text"), "rare_ids", "rare_sizes"),
    )
    return packed.select("row.*", result.alias("both")).select(
        "doc_id", "text", "both.*"
    )


def _look_up_words(
    documents: DataFrame, model: PieceModel, frequent_words: int
) -> tuple[DataFrame, Callable]:
    """Return the packed documents joined with their rare-word token ids, and a function that assembles a text's ids."""
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    splitter = WordSplitter(model)
    texts = documents.select(document_key(), _add_dummy_prefix("text").alias("text"))
    words = stage(
        _count_words(texts, splitter).withColumn(
            "word_id", monotonically_increasing_id()
        )
    )
    lexicon = stage(segment_words(words, model).select("word", "count", "ids"))
    release(words)
    frequent = spark.sparkContext.broadcast(
        _collect_frequent_words(lexicon, frequent_words)
    )
    rare_tokens = stage(_encode_rare_words(texts, lexicon, splitter, frequent))
    release(lexicon)

    def to_ids(
        normalised: pa.Array, rare_ids: pa.Array, rare_sizes: pa.Array
    ) -> pa.Array:
        return _assemble_token_ids(
            splitter(normalised),
            frequent.value,
            rare_ids.flatten(),
            rare_sizes.flatten(),
        )

    return sort_merge_join(pack_documents(documents), rare_tokens), to_ids


def _add_dummy_prefix(text_col: str) -> Column:
    """Prepend a space to non-empty text, as SentencePiece does."""
    prefixed = concat(
        lit(" "), replace(make_valid_utf8(text_col), lit(SPACE_MARK), lit(" "))
    )
    return when(col(text_col) != "", prefixed).otherwise("")


def _to_list_array(sizes: pa.Array, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes.to_numpy())).astype(np.int32), values
    )


def _count_words(texts: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                splitter(batch["text"]).flatten().value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_frequent_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short words and their ids. A count histogram sets the cutoff to avoid a global sort."""
    short_words = lexicon.filter(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    count_bucket = floor(8 * log2("count"))
    cutoff = -1
    for bucket, n_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            cutoff = bucket
            break
    frequent = short_words.filter(count_bucket > cutoff).select("word", "ids").toArrow()
    return frequent.cast(
        pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
    ).combine_chunks()


def _encode_rare_words(
    texts: DataFrame, lexicon: DataFrame, splitter: WordSplitter, frequent: Broadcast
) -> DataFrame:
    """For each document with rare words, return their flattened token ids and the number of tokens per word."""

    def find_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = splitter(batch["text"])
            is_frequent = pc.is_in(words.flatten(), frequent.value["word"]).to_numpy(
                zero_copy_only=False
            )
            rare_idx = np.flatnonzero(~is_frequent)
            rows = words.value_parent_indices().to_numpy()[rare_idx]
            pos = (rare_idx - words.offsets.to_numpy()[rows]).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "slot": pos,
                    "word": words.flatten().take(rare_idx),
                }
            )

    rare = texts.mapInArrow(
        find_rare,
        texts.select("key", lit(0).alias("slot"), col("text").alias("word")).schema,
    )
    encoded = rare.join(lexicon.select("word", "ids"), "word")
    ordered = encoded.groupBy("key").agg(
        sort_array(collect_set(struct("slot", "ids")))["ids"].alias("ids")
    )
    sizes = transform("ids", lambda ids: size(ids))
    return ordered.select(
        "key", flatten("ids").alias("rare_ids"), sizes.alias("rare_sizes")
    )


def _assemble_token_ids(
    words: pa.ListArray, frequent: pa.Table, rare_ids: pa.Array, rare_sizes: pa.Array
) -> pa.ListArray:
    indices = (
        pc.index_in(words.flatten(), frequent["word"]).fill_null(-1).to_numpy().copy()
    )
    indices[indices < 0] = len(frequent) + np.arange(len(rare_sizes))
    ids = pa.concat_arrays(
        [*frequent["ids"].chunks, _to_list_array(rare_sizes, rare_ids)]
    ).take(indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
