"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "nu", "pe", "si", "ro"),
    "bb": ("sch", "ung", "ver", "ei", "ch", "ö", "tz", "au"),
    "cc": ("да", "не", "ло", "ви", "ру", "ск", "ой", "ть"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "A b",
    "a\tB",
    "a\xa0b",
    "É é",
    "😀 \x00 😀",
    "12 34",
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "spread",
    "id",
    "shard",
    "score",
    "spans",
    "starts",
    "ends",
    "data",
    "start",
    "count",
    "fingerprint",
    "component_id",
    "n_tokens",
    "may_match",
    "new_text",
    "toxic",
    "held_out",
    "copies",
    "cells",
    "vector",
    "rank",
    "place",
    "cluster_id",
    "_salt",
)


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    return df.repartition(3).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        **dict.fromkeys(("text", *extra_columns), pa.string()),
    )


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )
