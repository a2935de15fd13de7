"""Pack documents into a struct for joins, so their columns never collide with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    struct,
    to_json,
    xxhash64,
)

from touchline.plans.relational import first_per_group


def document_key(*extra_columns: str) -> Column:
    """Build the composite ``key`` column, which identifies documents even when ids are null or duplicated.

    Rows with the same id and text share a key. Keys sort by id, nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        *extra_columns
    ).alias("key")


def pack_documents(documents: DataFrame, *key_columns: str) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct containing all its columns."""
    return documents.select(document_key(*key_columns), struct("*").alias("row"))


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str = "key", how: str = "left"
) -> DataFrame:
    """Force a sort-merge join with a table that grows with the corpus, regardless of its estimated size.

    Spark would otherwise broadcast it when its compressed files are small, but file size does not bound memory use.
    """
    return left.join(right.hint("merge"), on, how)


def deduplicate_by_key(packed: DataFrame) -> DataFrame:
    """Keep one row per key, chosen deterministically."""
    return first_per_group(packed, ["key"], [to_json(col("row").dropFields("text"))])


def with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Replace the text of packed rows where ``text`` is not null, and update ``n_chars`` if present."""
    row_schema = packed.schema["row"].dataType
    row = col("row").withField("text", coalesce("edited", "row.text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            coalesce(
                length("edited").cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return packed.withColumn("edited", text).withColumn("row", row).drop("edited")


def unpack_documents(packed: DataFrame, report: str | None = None) -> DataFrame:
    """Restore the original document columns. If ``report`` is set, include the report column under that name."""
    row = col("row").withField(report, col("report")) if report else col("row")
    return packed.select(row.alias("row")).select("row.*")
