"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    from_json,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
)

# In Java regexes, whitespace is the space and the five characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words, in order. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(words(text)).cast("long")


def total(values: Column | str, func: Callable[[Column], Column]) -> Column:
    """Sum ``func(value)`` over the elements of an array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + func(value))


def indexes_where(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes where ``predicate(value, index)`` is true."""
    return array_compact(
        transform(values, lambda value, index: when(predicate(value, index), index))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, passing it to Spark in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)
