"""Shared helpers for reading and transforming document tables (`doc_id`, `text`)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `n_folds` is `fold`. Null ids always match."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep one row per id, with the greatest `content_column`. Rows with a null id are all kept.

    Only ids are shuffled to find duplicates, and only rows with duplicate ids to remove them.
    """
    duplicate_ids_df = (
        df.select(F.col(id_column).alias("id"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .select("id")
    )
    if duplicate_ids_df.isEmpty():
        return df
    wrapped_df = _wrap_rows(df, id_column, "id")
    deduplicated_df = (
        lookup_join(wrapped_df, duplicate_ids_df, ["id"], "left_semi", "spread")
        .groupBy("id")
        .agg(
            F.max_by(
                "row", F.struct(F.col("row")[content_column], F.to_json("row"))
            ).alias("row")
        )
    )
    unique_df = lookup_join(wrapped_df, duplicate_ids_df, ["id"], "left_anti", "spread")
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join at most one annotation to each document, nesting the document's columns in `row`."""
    return lookup_join(
        _wrap_rows(docs_df, "doc_id", "doc_id"),
        annotations_df,
        ["doc_id"],
        how,
        "spread",
    )


def replace_text(annotated_df: DataFrame, new_text: Column) -> DataFrame:
    """Unnest `join_annotations` output. A non-null `new_text` updates `text` and `n_chars`."""
    row_schema = annotated_df.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        annotated_df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _wrap_rows(df: DataFrame, id_column: str, join_key: str) -> DataFrame:
    content = F.col("text") if "text" in df.columns else F.to_json(F.struct("*"))
    return df.select(
        F.col(id_column).alias(join_key),
        F.struct("*").alias("row"),
        F.hash(content).alias("spread"),
    )
