"""Helpers for building small test corpora with edge cases. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank doc_key owner data copies digest first group_size kept fingerprint size key origin score toxic "
    "findings piece start length ids host path rule label shape wrapper document held wanted _salt _slice"
).split()


def generate_text(word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghkmnprtvwaeiou", k=rng.randint(3, 7)))
        for _ in range(word_count)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, ties and duplicates."""
    return [
        (1, generate_text(60, 1), "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n", "b"),
        (5, generate_text(30_000, 5), "b"),
        (6, "ab " * 20_000, "ä"),
        (7, generate_text(50, 7), "B"),
        (7, generate_text(50, 7), "B"),
        (8, generate_text(40, 8), None),
        (8, generate_text(45, 80), "a"),
        (None, generate_text(60, 1), "a"),
        (None, generate_text(20, 9), "c"),
        (-9, "Ünïcödé 数据 🙂 Straße\u00a0İstanbul\x00", ""),
        (10, "one", "c"),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def make_documents(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
