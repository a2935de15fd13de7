"""License detection by an exact set-similarity join of text blocks and templates, using only built-in functions.

A block matches a template if it contains at least a threshold fraction of the template's distinct words. The join
follows PPJoin (Xiao et al., 2008). Words are sorted by corpus frequency, rarest first. Two sets with enough overlap
must share a word in their prefixes, so prefix filtering joins on those words only and avoids the common ones.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from touchline.llm.documents import sort_merge_join, document_key
from touchline.llm.expressions import (
    nested_literal,
    indexes_where,
    let,
    null_to_empty,
    words,
)
from touchline.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from touchline.llm.resources import stage

MAX_TEMPLATE_WORDS = 100_000

# A word is a sequence of characters other than ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at a blank line or after a line that ends a sentence, so a line-wrapped notice stays in one block.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the licenses that its text mentions or quotes.

    ``n_mentions`` counts occurrences of ``phrases``, ``first_word`` and ``last_word`` are the word offsets of the
    first and last occurrence (null if there are none), and ``named`` lists their labels. ``labels`` also includes
    the labels of matched templates, and ``score`` is the highest containment among those matches, or 0.
    Null text is treated as empty. Rows are evaluated independently, so null and duplicate ids are safe.
    """
    template_matches = (
        _match_templates(documents, templates, threshold)
        .groupBy("key")
        .agg(collect_set("label").alias("quoted"), F.max("containment").alias("score"))
    )
    mentions = documents.select(
        document_key(), _find_mentions(col("text"), phrases).alias("found")
    )
    starts = col("found.places.start")
    mention_labels = array_sort(array_distinct("found.places.label"))
    return sort_merge_join(mentions, stage(template_matches)).select(
        "key.doc_id",
        "found.n_words",
        size(starts).cast("long").alias("n_mentions"),
        array_min(starts).cast("long").alias("first_word"),
        array_max(starts).cast("long").alias("last_word"),
        mention_labels.alias("named"),
        array_sort(array_union(mention_labels, coalesce("quoted", array()))).alias(
            "labels"
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, zero-based ``block`` and ``template`` indexes, ``label`` and ``containment`` for each match.

    ``templates`` contains (label, text) pairs. Duplicate rows produce duplicate matches; null text produces none.
    """
    return _match_templates(documents, templates, threshold).select(
        "key.doc_id", "block", "template", "label", "containment"
    )


def _match_templates(
    documents: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    word_sets = [set(re.findall(_WORD_PATTERN, text.lower())) for _, text in templates]
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if (
        not word_sets
        or not all(word_sets)
        or sum(map(len, word_sets)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each and at most {MAX_TEMPLATE_WORDS} in all, as they are broadcast"
        )
    required_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(word_set)) for word_set in word_sets
    ]
    vocabulary = sorted(set().union(*word_sets))
    blocks = stage(_tokenize_blocks(documents, vocabulary, min(required_overlaps)))
    words_by_frequency = _sort_by_block_frequency(blocks, vocabulary)

    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, 1)}
    template_rows = [
        {
            "template": index,
            "label": label,
            "needed": overlap,
            "wanted": sorted(map(word_ranks.get, word_set))[::-1],
        }
        for index, ((label, _), word_set, overlap) in enumerate(
            zip(templates, word_sets, required_overlaps)
        )
    ]
    templates_df = documents.sparkSession.range(1, numPartitions=1).select(
        inline(
            nested_literal(
                template_rows,
                "array<struct<template int, label string, needed int, wanted array<long>>>",
            )
        )
    )
    word_order = nested_literal(words_by_frequency, "array<string>")
    block_word_ranks = sort_array(
        transform("words", lambda word: array_position(word_order, word)), asc=False
    )
    return _similarity_join(
        blocks.select("key", "block", block_word_ranks.alias("held")),
        templates_df,
        min(required_overlaps),
    )


def _tokenize_blocks(
    documents: DataFrame, vocabulary: list[str], min_overlap: int
) -> DataFrame:
    """Tokenize each block into a set of template words. Other words cannot affect containment and are dropped."""

    def to_word_set(block: Column, index: Column) -> Column:
        template_words = F.filter(
            words(block, _WORD_PATTERN), lambda word: word.isin(vocabulary)
        )
        return struct(
            index.alias("block"), array_distinct(template_words).alias("words")
        )

    word_sets = transform(
        split(lower(null_to_empty("text")), _BLOCK_END_PATTERN), to_word_set
    )
    return documents.select(
        document_key(),
        inline(F.filter(word_sets, lambda block: size(block["words"]) >= min_overlap)),
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template words by the number of blocks that contain them, descending."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _similarity_join(
    blocks: DataFrame, templates: DataFrame, min_overlap: int
) -> DataFrame:
    """Return block-template pairs whose ``held`` and ``wanted`` arrays share at least ``needed`` words.

    Both arrays must be sorted rarest word first.
    """
    block_size = size("held")
    template_size = size("wanted")
    required_overlap = col("needed")
    probes = blocks.select(
        "*",
        posexplode(F.slice("held", 1, block_size - min_overlap + 1)).alias(
            "position", "word"
        ),
    )
    prefix_index = templates.select(
        "template",
        "needed",
        explode(F.slice("wanted", 1, template_size - required_overlap + 1)).alias(
            "word"
        ),
    )
    length_filter = block_size >= required_overlap
    positional_filter = block_size - col("position") >= required_overlap
    candidates = probes.join(broadcast(prefix_index), "word").filter(
        length_filter & positional_filter
    )
    overlap = array_intersect("held", "wanted")
    # A pair can join on several words. Keep only the row for its rarest shared word to deduplicate without a shuffle.
    return (
        candidates.join(broadcast(templates.drop("needed")), "template")
        .filter(
            (size(overlap) >= required_overlap) & (array_max(overlap) == col("word"))
        )
        .select(
            "key",
            "block",
            "template",
            "label",
            (size(overlap) / template_size).alias("containment"),
        )
    )


def _find_mentions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return a struct of ``n_words`` and ``places``, which lists the ``start`` and ``label`` of each phrase match."""
    tokenized_phrases = [
        (re.findall(_WORD_PATTERN, phrase.lower()), label)
        for phrase, label in phrases.items()
    ]
    if not all(phrase_words for phrase_words, _ in tokenized_phrases):
        raise ValueError("a phrase needs at least one word")
    no_mentions = array().cast("array<struct<start int, label string>>")

    def find_phrase(all_words: Column, phrase_words: list[str], label: str) -> Column:
        def matches_at(word: Column, start: Column) -> Column:
            ngram = array(
                *(get(all_words, start + offset) for offset in range(len(phrase_words)))
            )
            return (word == phrase_words[0]) & (ngram == lit(phrase_words))

        starts = indexes_where(all_words, matches_at)
        return transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )

    # ASCII-only lowercasing is slow, so it runs only on texts that contain the first word of a phrase.
    mentions = let(
        words(translate(text, ascii_uppercase, ascii_lowercase), _WORD_PATTERN),
        lambda all_words: concat(
            no_mentions,
            *(find_phrase(all_words, *phrase) for phrase in tokenized_phrases),
        ),
    )
    first_words = nested_literal(
        [phrase_words[0] for phrase_words, _ in tokenized_phrases], "array<string>"
    )
    return let(
        words(lower(text), _WORD_PATTERN),
        lambda all_words: struct(
            size(all_words).cast("long").alias("n_words"),
            when(arrays_overlap(all_words, first_words), mentions)
            .otherwise(no_mentions)
            .alias("places"),
        ),
    )
