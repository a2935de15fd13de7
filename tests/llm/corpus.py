"""Synthetic documents and helpers for the corpus operator tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from touchline.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key row report edited fingerprint component leader size copies count target weight slice host line number letters "
    "boilerplate depleted signals first n_lines digest suspects staying tag hits serial cut label score verdict words "
    "block found chunk word ids rare_ids col page payload content original"
).split()


def generate_text(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate seed-specific random words, on a single line unless ``words_per_line`` is set."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    step = words_per_line or max(1, n_words)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def numbered(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_documents() -> list[dict]:
    """Return edge-case rows: nulls, empty, blank and very long texts, unusual whitespace, duplicate ids and rows."""
    duplicate = document(9005, generate_text(9005, 80, 8))
    return [
        document(9000, None),
        document(9001, ""),
        document(9002, " \t\r\n\x0b\x0c\n"),
        document(9003, generate_text(9003, 30_000, 12), None),
        document(
            9004,
            "Tab\tand\u00a0no-break\u2003em\x85next \x00 nul \U0001f600 \u212a İ É.\r\n"
            + generate_text(9004, 60),
        ),
        duplicate,
        duplicate,
        document(9006, generate_text(9006, 70, 7)),
        document(9006, generate_text(9007, 70, 7), "other"),
        document(None, generate_text(9008, 90, 9)),
        document(None, generate_text(9009, 90, 9), None),
        document(-(2**62), "x" * 40_000),
        dict.fromkeys(["doc_id", "text", "lang", "source", "n_chars"]),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a documents DataFrame that also contains every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def load_supplied_documents(data_dir: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, "documents")).to_pylist()


def run_reference_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    """Run DuckDB SQL against one table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register(table_name, pq.read_table(table_path(data_dir, table_name)))
        return connection.sql(sql).to_arrow_table()


def uses_python_workers(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
