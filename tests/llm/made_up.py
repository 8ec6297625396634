"""Test corpora and helpers. All texts are synthetic, including the malformed ones."""

import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from formbook.workspace import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    "two words",
    "two\twords\n",
    "12 34 !? <|endoftext|>",
    "no\u00a0break\u2003here \x1c\x85 nul\x00byte",
    "ÄÖÜ äöü İı ΟΔΟΣ 語言 😀 e\u0301",
    "x" * 5000,
    "again and " * 3000,
    "the same line is here again\n" * 40,
]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


@cache
def book() -> str:
    """Return a deterministic text larger than 2 MB."""
    rng = random.Random(0)
    return "\n".join(generate_text(rng, rng.randint(8, 120)) for _ in range(6200))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word-level insertions, deletions and substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(
            max(len(words), 1)
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + num_deleted] = [generate_text(rng, 1)] * num_inserted
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_literal_df(spark, rows, f"doc_id long, text string{extra_schema}")


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names need quoting or collide with an operator's own columns."""
    return df.selectExpr(
        "*", *(f"'clutter' as `{name}`" for name in ("a.b", "c d", *column_names))
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows as dictionaries indexed by the key column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
