"""Schema definitions and validation for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_MATCHDAY_FIELDS = {"season": _TEXT, "division": _INT, "matchday": _INT}
_RESULT_FIELDS = {"home_team": _TEXT, "away_team": _TEXT, "score": _TEXT}
_FIXTURE_FIELDS = {
    "league_id": _ID,
    **_MATCHDAY_FIELDS,
    "match_date": _TEXT,
    "match_time": _TEXT,
    **_RESULT_FIELDS,
}

# Source schema of a single league's match table, as stored in its database or CSV export.
SINGLE_LEAGUE_SCHEMA = _build_schema(
    **_MATCHDAY_FIELDS, date=_TEXT, time=_TEXT, **_RESULT_FIELDS
)
SINGLE_LEAGUE_RENAMES = {"date": "match_date", "time": "match_time"}

MATCHES_SCHEMA = _build_schema(match_id=_ID, **_FIXTURE_FIELDS)
UPDATES_SCHEMA = _build_schema(
    update_id=_ID, scraped_at=TimestampNTZType(), **_FIXTURE_FIELDS
)
CSV_LINES_SCHEMA = _build_schema(line_id=_ID, league_id=_ID, line_text=_TEXT)

SCORED_FIXTURES_SCHEMA = _build_schema(
    scored_id=_ID,
    model_id=_ID,
    league_id=_ID,
    **_MATCHDAY_FIELDS,
    match_date=DateType(),
    **_RESULT_FIELDS,
    prediction=_INT,
    confidence=DoubleType(),
)
PREDICTIONS_SCHEMA = _build_schema(
    **_FIXTURE_FIELDS, pred=_TEXT, confidence=DoubleType()
)
NUMBERED_PREDICTIONS_SCHEMA = _build_schema(
    prediction_id=_ID, **_FIXTURE_FIELDS, pred=_TEXT, confidence=DoubleType()
)
LEGACY_PREDICTIONS_SCHEMA = _build_schema(**_FIXTURE_FIELDS, pred=_TEXT)
REQUESTS_SCHEMA = _build_schema(
    request_id=_ID, requested_at=TimestampNTZType(), league_id=_ID, **_MATCHDAY_FIELDS
)

WATCHLISTS_SCHEMA = _build_schema(
    watchlist_id=_ID, league_id=_ID, teams=ArrayType(_TEXT)
)
MODEL_SPECS_SCHEMA = _build_schema(model_id=_ID, training_seasons=_TEXT)
TEAM_CODES_SCHEMA = _build_schema(short_name=_TEXT, team_code=_TEXT)

# Schemas by table name. Each table is stored as <name>.parquet in the data directory.
TABLE_SCHEMAS = {
    "league_matches": MATCHES_SCHEMA,
    "match_updates": UPDATES_SCHEMA,
    "match_csv_lines": CSV_LINES_SCHEMA,
    "scored_fixtures": SCORED_FIXTURES_SCHEMA,
    "stored_predictions": NUMBERED_PREDICTIONS_SCHEMA,
    "legacy_predictions": LEGACY_PREDICTIONS_SCHEMA,
    "prediction_requests": REQUESTS_SCHEMA,
    "team_watchlists": WATCHLISTS_SCHEMA,
    "model_specs": MODEL_SPECS_SCHEMA,
    "team_codes": TEAM_CODES_SCHEMA,
}

_COMPATIBLE_TYPES = (IntegralType, (TimestampType, TimestampNTZType))


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of ``required_columns``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"missing columns: {', '.join(missing_columns)}")


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, casting compatible integer or timestamp types and rejecting other mismatches."""
    require_columns(df, schema.names)
    columns = []
    for field in schema:
        actual_type, expected_type = df.schema[field.name].dataType, field.dataType
        if actual_type.simpleString() == expected_type.simpleString():
            columns.append(field.name)
        elif any(
            isinstance(actual_type, type_group)
            and isinstance(expected_type, type_group)
            for type_group in _COMPATIBLE_TYPES
        ):
            columns.append(col(field.name).cast(expected_type))
        else:
            raise SchemaError(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    return df if df.schema == schema else df.select(*columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
