"""Parse individual CSV export lines into typed match rows.

Spark's CSV reader silently repairs stray and unclosed quotes. A truncated line must not be accepted
as a valid record, so lines are validated against the strict CSV grammar instead.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import IntegerType

from touchline.keys import FIXTURE_KEY
from touchline.sources.schemas import SINGLE_LEAGUE_SCHEMA, SINGLE_LEAGUE_RENAMES

_HEADER = ",".join(SINGLE_LEAGUE_SCHEMA.names)

# Possessive quantifiers avoid backtracking, so a line of any length is matched in one pass.
_TEXT_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_NUMBER_FIELD_PATTERN = '(?:"[0-9]{0,9}"|[0-9]{0,9})'
_NOT_EMPTY_PATTERN = '(?!,|"",)'


def _build_record_pattern(required_fields: Collection[str] = ()) -> str:
    """Build a regex that matches a full line whose ``required_fields`` are non-empty."""
    field_patterns = []
    for field in SINGLE_LEAGUE_SCHEMA:
        pattern = (
            _NUMBER_FIELD_PATTERN
            if field.dataType == IntegerType()
            else _TEXT_FIELD_PATTERN
        )
        field_patterns.append(
            _NOT_EMPTY_PATTERN + pattern if field.name in required_fields else pattern
        )
    return rf"\A{','.join(field_patterns)}\z"


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into eight typed columns and a ``status``: ``ok``, ``missing_key`` or ``malformed``.

    Blank lines and headers are dropped. All parsed columns are null for malformed lines.
    """
    line_text = col("line_text")
    status = when(line_text.rlike(_build_record_pattern(FIXTURE_KEY)), "ok").when(
        line_text.rlike(_build_record_pattern()), "missing_key"
    )
    raw_fields = regexp_extract_all(
        concat(line_text, lit(",")), lit(f"({_TEXT_FIELD_PATTERN}),")
    )
    parsed_columns = (
        _unquote(get("fields", index)).cast(field.dataType).alias(field.name)
        for index, field in enumerate(SINGLE_LEAGUE_SCHEMA)
    )
    return (
        lines_df.filter(~line_text.isin("", _HEADER))
        .withColumn("status", status.otherwise("malformed"))
        .withColumn("fields", when(col("status") != "malformed", raw_fields))
        .select(*lines_df.columns, *parsed_columns, "status")
        .withColumnsRenamed(SINGLE_LEAGUE_RENAMES)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
