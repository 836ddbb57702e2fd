"""Queries that run each operator on a full table in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import BytePairCodec, encode_documents
from tallyhouse.llm.corpus import in_fold
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.jaccard_join import cluster_by_jaccard
from tallyhouse.llm.language_id import fit_dictionaries, identify_languages
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.packing import measure_with_near_duplicates, pack
from tallyhouse.llm.secret_scan import GENERIC_RULES, find_secrets
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.top_k import quantize, top_k
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, training on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    return _with_held_out_flag(
        identify_languages(docs, fit_dictionaries(docs.filter(~held_out))), held_out
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of generic-rule spans, plus all spans as a string."""
    generic_spans = F.filter("spans", lambda span: span["rule"] < len(GENERIC_RULES))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in GENERIC_RULES),
        F.sha2(format_spans(generic_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have Jaccard similarity >= 85%."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, shingle_words=4, min_percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return per-document counts and a digest of the kept bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text.

    `tokenizer_dir` must contain `word_bpe_49k.json` and defaults to the TOKENIZER_DIR environment
    variable.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = BytePairCodec(os.path.join(resolved_dir, "word_bpe_49k.json"))
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors, linking pairs with the same label and cosine similarity >= 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability under a model trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(10, 0)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement.

    Documents linked by Jaccard similarity >= 80% on 5-word shingles never share a sequence.
    """
    docs = read_table(spark, data_dir, "documents")
    return pack(
        measure_with_near_duplicates(docs, shingle_words=5, min_percent=80),
        capacity=2048,
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _with_held_out_flag(score_toxicity(docs, model, threshold=0.7), held_out)


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
