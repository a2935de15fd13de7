"""Parse season labels and the specs that select seasons for training.

A spec is a range of start years (``2010:2020``) or one season label (``2019-2020``).
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    regexp_extract,
    sequence,
    transform,
    trim,
    when,
)

_YEAR_RANGE_PATTERN = "([0-9]{1,4}):([0-9]{1,4})"


def _extract_int(text: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract(text, pattern, group).try_cast("int")


def season_start(season: Column) -> Column:
    """Extract the leading year of a label: 2019 for ``2019-2020``, ``2019/20`` and ``2019``."""
    return _extract_int(season, r"\A *([0-9]{1,9}) *(?:[-/]|\z)")


def extract_first_year(season: Column) -> Column:
    """Extract the first four consecutive digits. Also handles prefixed labels such as ``Season 2019-2020``."""
    return _extract_int(season, "([0-9]{4})")


def spec_seasons(spec: Column) -> Column:
    """Expand each spec into an array of season labels: empty for a reversed range, null if malformed."""
    spec = trim(spec)
    first_year, last_year = (
        _extract_int(spec, rf"\A{_YEAR_RANGE_PATTERN}\z", group) for group in (1, 2)
    )
    labels = transform(
        sequence(first_year, last_year),
        lambda year: format_string("%d-%d", year, year + 1),
    )
    return (
        when(~spec.contains(":"), array(spec))
        .when(first_year <= last_year, labels)
        .when(first_year > last_year, array().cast("array<string>"))
    )


def parse_season_spec(spec: str) -> list[str]:
    """Expand a spec into season labels, oldest first. Raises ``ValueError`` if it is malformed."""
    spec = spec.strip(" ")
    if ":" not in spec:
        return [spec]
    year_range = re.fullmatch(_YEAR_RANGE_PATTERN, spec)
    if not year_range:
        raise ValueError(
            f"{spec!r} is neither a season label nor a range of years such as '2010:2020'"
        )
    return [
        f"{year}-{year + 1}"
        for year in range(int(year_range[1]), int(year_range[2]) + 1)
    ]
