"""Helpers for building small corpora and brute-force reference results. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
TABLE_SCHEMAS = {
    "documents": TEXT_SCHEMA
    | {"lang": "string", "source": "string", "n_chars": "bigint"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "place",
        "first",
        "item",
        "check",
        "class",
        "count",
        "document",
        "number",
        "numbers",
    ),
    *(
        "digest",
        "position",
        "pass",
        "edits",
        "step",
        "draw",
        "failed",
        "score",
        "threshold",
        "spans",
        "kept",
    ),
    *(
        "n_words",
        "n_lines",
        "n_hit",
        "n_shingles",
        "n_tokens",
        "token_ids",
        "removed_lines",
        "selected",
        "a.b",
    ),
)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, TEXT_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_tables(folder: Path, **tables: Sequence) -> str:
    """Write each table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


def brute_force_components(
    sets: Mapping[Hashable, set], threshold: str = "0.8"
) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    component_ids, min_similarity = {key: key for key in sets}, Fraction(threshold)
    for (left, left_set), (right, right_set) in combinations(sets.items(), 2):
        overlap = len(left_set & right_set)
        if (
            overlap
            and overlap >= min_similarity * (len(left_set) + len(right_set) - overlap)
            and component_ids[left] != component_ids[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return component_ids
