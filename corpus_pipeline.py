"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return documents with the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.packing import measure_documents, pack
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.suffix_dedup import trim_repeats
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.files import exists, join_path, write_table_once
from tallyhouse.storage.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on `labels`.

    Each row is scored independently, and null text is treated as empty. If there are no labels,
    all rows are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over 5-word shingles.

    The smallest id in each cluster is kept, and rows with the same id are deduplicated. Rows with
    a null id or no words are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence.

    Documents are kept even if they end up empty. Rows with null text or a null id are unchanged,
    and rows with the same id are deduplicated.
    """
    return trim_repeats(docs, min_bytes=100)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. All rows are kept, and text without credentials is unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; null or empty text yields only an end token."""
    return pack(measure_documents(docs), capacity=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the final stage's output.

    Each stage's output is checkpointed atomically under its name in `output_dir` and read back as
    the next stage's input. A rerun with the same directory resumes after the last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = join_path(output_root, name)
        if not exists(spark, path):
            write_table_once(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
