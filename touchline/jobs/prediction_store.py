"""Maintain the prediction store."""

from pyspark.sql import DataFrame

from touchline.keys import FIXTURE_KEY
from touchline.operators.cleaning import select_unkeyed_rows
from touchline.operators.predictions import build_prediction_records
from touchline.plans.staging import materialize
from touchline.sources.schemas import PREDICTIONS_SCHEMA
from touchline.sources.store import Store
from touchline.sources.tables import publish


def migrate_store_schema(store: Store) -> list[str]:
    """Migrate a store that predates ``confidence`` to the current schema, and return the added column names."""
    return store.add_missing_columns(PREDICTIONS_SCHEMA)


def append_records(records: DataFrame, store: Store) -> None:
    """Migrate the store's schema if needed, then append prepared records without merging or deduplicating."""
    migrate_store_schema(store)
    store.append(records)


def upsert_predictions(scored: DataFrame, store: Store, newest_by: str) -> None:
    """Upsert the record with the highest ``newest_by`` per fixture key, replacing all stored rows for that key."""
    records = materialize(build_prediction_records(scored, newest_by))
    if store.exists():
        migrate_store_schema(store)
        store.upsert(records, FIXTURE_KEY)
    else:
        store.write(records)


def upsert_batch(scored: DataFrame, store: Store, output_dir: str) -> DataFrame:
    """Upsert a batch of scored fixtures, write rows missing a team to ``rejected``, and return the store's rows."""
    upsert_predictions(scored, store, newest_by="scored_id")
    publish(select_unkeyed_rows(scored), output_dir, "rejected")
    return store.read()
