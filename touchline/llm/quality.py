"""Quality filtering with built-in DataFrame functions only: per-text signals and per-host boilerplate detection.

A line shared by many documents from the same host is treated as boilerplate, such as navigation, a footer or a notice.
These lines are removed, and documents that are mostly boilerplate are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from touchline.llm.documents import (
    sort_merge_join,
    document_key,
    pack_documents,
    unpack_documents,
    with_text,
)
from touchline.llm.expressions import indexes_where, let, null_to_empty, words
from touchline.llm.resources import stage
from touchline.plans.staging import release

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated trigrams. A line is boilerplate if it appears in more than ``max_line_documents`` of a host's
    documents, regardless of host size. A document is flagged ``depleted`` if the fraction of its letters outside
    boilerplate is below ``min_letters_left``. ``host`` is the name of the host column.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    min_letters_left: float = 0.5
    host: str = "source"


def quality_report(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_signals`, ``kept``, ``n_boilerplate_lines`` and ``letters_left`` per row.

    Lines are compared by their lowercased letters, and lines without letters are always kept. Document frequency
    counts distinct texts, so duplicate rows or copies of a page do not make it boilerplate. Null is treated as a
    regular host. A null text has no words and fails.
    """
    signals = documents.select(
        document_key(rules.host), text_signals(col("text"), rules).alias("signals")
    )
    return _with_boilerplate(signals, documents, rules).select(
        "key.doc_id",
        "signals.*",
        (~col("signals.base_failed") & ~col("depleted")).alias("kept"),
        coalesce(array_size("boilerplate"), lit(0))
        .cast("long")
        .alias("n_boilerplate_lines"),
        "letters_left",
    )


def filter_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`quality_report` keeps, with all their columns and with boilerplate lines removed."""
    candidates = documents.filter(~text_signals(col("text"), rules)["base_failed"])
    filtered = _with_boilerplate(
        pack_documents(candidates, rules.host), documents, rules
    ).filter(~col("depleted"))

    def remove_boilerplate(lines: Column) -> Column:
        content_indices = array_except(sequence(lit(0), size(lines) - 1), "boilerplate")
        return array_join(transform(content_indices, lambda i: lines[i]), "\n")

    return unpack_documents(
        with_text(
            filtered,
            when(
                isnotnull("boilerplate"),
                let(split("row.text", "\n"), remove_boilerplate),
            ),
        )
    )


def text_signals(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality signals computed from a single text.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words in repeated trigrams; and
    ``base_failed``, whether the text fails the length or repetition rule.
    """

    def compute_signals(all_words: Column) -> Column:
        non_blank_lines = F.filter(
            split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S")
        )
        signals = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_ngram_words(all_words),
        }
        return struct(
            *(signal.cast("long").alias(name) for name, signal in signals.items())
        )

    def apply_base_rules(signals: Column) -> Column:
        is_repetitive = (
            100 * signals["n_repeat_words"]
            > rules.max_repeat_percent * signals["n_words"]
        )
        return signals.withField(
            "base_failed", (signals["n_words"] < rules.min_words) | is_repetitive
        )

    return let(let(words(text), compute_signals), apply_base_rules)


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Count words in repeated trigrams. Trigrams are suffixed with their offset and sorted to group duplicates."""
    entries = transform(
        F.slice(all_words, 3, size(all_words)),
        lambda last_word, start: concat_ws(
            " ", all_words[start], all_words[start + 1], last_word, start.cast("string")
        ),
    )

    def find_duplicate_indices(ngrams: Column) -> Column:
        return indexes_where(
            ngrams,
            lambda ngram, i: (ngram == get(ngrams, i - 1))
            | (ngram == get(ngrams, i + 1)),
        )

    def find_covered_positions(sorted_entries: Column) -> Column:
        duplicate_indices = let(
            transform(sorted_entries, lambda entry: substring_index(entry, " ", 3)),
            find_duplicate_indices,
        )
        starts = transform(
            duplicate_indices,
            lambda i: substring_index(sorted_entries[i], " ", -1).cast("int"),
        )
        return array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )

    return size(let(sort_array(entries), find_covered_positions))


def _with_boilerplate(
    keyed: DataFrame, documents: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``boilerplate`` (indices of the lines to remove, or null if none), ``letters_left`` and ``depleted``."""
    lines = stage(_hash_lines(documents, rules.host))
    frequent_lines = stage(_find_frequent_lines(lines, rules))
    # Duplicate rows contribute the same lines, so scale the letter count down to a single copy.
    line_indices = collect_set("number")
    removed_letters = F.sum("letters") * size(line_indices) / count("*")
    boilerplate_stats = stage(
        lines.join(frequent_lines, ["host", "line"], "left_semi")
        .groupBy("key")
        .agg(
            line_indices.alias("boilerplate"),
            (1 - removed_letters / F.max("all_letters")).alias("letters_left"),
        )
    )
    release(lines, frequent_lines)
    joined = sort_merge_join(keyed, boilerplate_stats).withColumn(
        "letters_left", coalesce("letters_left", lit(1.0))
    )
    return joined.withColumn("depleted", col("letters_left") < rules.min_letters_left)


def _hash_lines(documents: DataFrame, host_col: str) -> DataFrame:
    """Return one row per line with its index, a hash of its letters, and the line and document letter counts."""

    def build_line_structs(lines: Column) -> Column:
        return let(
            length(concat_ws("", lines)),
            lambda total_letters: transform(
                lines,
                lambda line, index: struct(
                    index.alias("number"),
                    xxhash64(line).alias("line"),
                    length(line).alias("letters"),
                    total_letters.alias("all_letters"),
                ),
            ),
        )

    normalised = regexp_replace(
        lower(replace(null_to_empty("text"), lit(" "))), r"[^\p{L}\n]+", ""
    )
    keyed = documents.select(
        document_key(host_col), xxhash64(host_col).alias("host"), "text"
    )
    return keyed.select(
        "key", "host", inline(let(split(normalised, "\n"), build_line_structs))
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``host`` and ``line`` pairs that appear in more than ``max_line_documents`` distinct texts.

    Spark counts distinct values in two stages, each with map-side aggregation, so no task gets a whole host or line.
    """
    n_distinct_texts = count_distinct("key.text_hash")
    counts = (
        lines.filter(col("letters") > 0)
        .groupBy("host", "line")
        .agg(n_distinct_texts.alias("n_documents"))
    )
    return counts.filter(col("n_documents") > rules.max_line_documents).select(
        "host", "line"
    )
