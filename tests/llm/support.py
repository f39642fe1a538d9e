"""Helpers for building small test corpora. All texts, credentials and insults are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from marketvane.sources.tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string"
DOCUMENT_WITH_SOURCE_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a few common words and a long tail of rare ones."""
    rng = random.Random(seed)
    return " ".join(f"w{int(50_000 ** rng.random())}" for _ in range(num_words))


def replace_words(text: str, step: int, prefix: str = "x", first: int = 0) -> str:
    """Replace every `step`-th word of `text` with a new token, starting at index `first`."""
    words = text.split()
    words[first::step] = [f"{prefix}{n}" for n in range(len(words[first::step]))]
    return " ".join(words)


def create_documents_df(
    spark, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3
):
    """Create a DataFrame from `rows` with the given number of partitions."""
    return create_small_table(spark, list(rows), schema).repartition(partitions)


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_duckdb_query(query: str, folder: str, table: str) -> Counter:
    """Run a DuckDB query against one sample table and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return to_multiset(connection.sql(query).fetchall())
