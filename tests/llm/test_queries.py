"""Tests for the production queries and corpus pipeline on sample and empty tables."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.workspace import materialize
from tests.llm import brute_force
from tests.llm.samples import make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import write_tables

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def sample(sample_dir):
    def read_rows(name, *columns):
        return collect_rows(
            pq.read_table(f"{sample_dir}/{name}.parquet").select(columns)
        )

    return read_rows


@pytest.fixture(scope="module")
def texts(sample):
    return dict(sample("documents", "doc_id", "text"))


def run_all(spark, data_dir, jobs):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: collect_rows(job(spark, data_dir)), jobs))
        )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all(spark, sample_dir, QUERIES)


def sha256_hex(data):
    return sha256(data).hexdigest()


def assign_fold(doc_id, n_folds):
    return crc32(str(doc_id).encode()) % n_folds


def test_language_detection_is_accurate_on_held_out_documents(results, sample):
    languages = dict(sample("documents", "doc_id", "lang"))
    actual = results[queries.document_languages]
    assert_same_rows(
        [row[:2] for row in actual], [(n, assign_fold(n, 5) == 0) for n in languages]
    )
    assert np.mean([row[2] == languages[row[0]] for row in actual if row[1]]) > 0.97


def test_toxicity_classifier_is_accurate_on_held_out_documents(results, sample, texts):
    labels = dict(sample("labels", "doc_id", "toxic"))
    actual = results[queries.document_toxicity]
    assert_same_rows(
        [row[:2] for row in actual], [(n, assign_fold(n, 3) == 1) for n in texts]
    )
    labeled_predictions = [
        (labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels
    ]
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if label]) > 0.7
    )
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if not label])
        < 0.02
    )


def test_document_secrets_match_brute_force(results, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.generic_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256_hex(serialized_spans.encode())))
    assert_same_rows([row[:5] for row in results[queries.document_secrets]], expected)


def test_near_duplicate_documents_match_brute_force(results, texts):
    expected = [
        (n, *assignment)
        for n, assignment in brute_force.jaccard_classes(texts, 4, 85).items()
    ]
    assert_same_rows(results[queries.near_duplicate_documents], expected)


def test_repeated_passages_match_brute_force(results, texts):
    expected = [
        (
            n,
            len(texts[n].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for n, (spans, retained_bytes) in brute_force.remove_repeated_spans(
            texts, 100
        ).items()
    ]
    assert_same_rows(results[queries.repeated_passages], expected)


def test_document_tokens_match_reference_tokenizer(results, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), sha256_hex(np.array(ids, "<u4")), sha256_hex(decoded))
        )
    assert_same_rows(results[queries.document_tokens], expected)


def test_embedding_clusters_and_nearest_neighbors_match_brute_force(results, sample):
    rows = sample("embeddings", "vec_id", "embedding", "label")
    clusters = brute_force.cluster_by_cosine(rows, 0.93).items()
    expected = [(n, n_links, root, n == root) for n, (root, n_links) in clusters]
    assert_same_rows(results[queries.near_duplicate_embeddings], expected)
    assert_same_rows(
        results[queries.nearest_embeddings], brute_force.top_matches(rows, 20, 20)
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    results, texts
):
    actual = results[queries.document_likelihoods]
    rows = [(assign_fold(doc_id, 10) == 0, text) for doc_id, text in texts.items()]
    expected = zip(texts, rows, brute_force.unigram_scores(rows))
    assert_same_rows(
        [row[:6] for row in actual],
        [(n, row[0], *metrics) for n, row, metrics in expected],
    )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_packed_sequences_are_nearly_full(results, texts):
    pieces = results[queries.packed_sequences]
    n_tokens = sum(len(brute_force.split_words(text)) + 1 for text in texts.values())
    assert (
        sum(piece[4] for piece in pieces)
        == n_tokens
        > 0.9 * 2048 * len({p[0] for p in pieces})
    )


def test_each_pipeline_stage_transforms_its_input(spark, sample_dir, texts, tmp_path):
    pieces = corpus_pipeline.run(spark, sample_dir, tmp_path)
    expected_dtypes = read_table(spark, sample_dir, "documents").dtypes
    outputs = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(str(tmp_path / name))
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        outputs.append(dict(collect_rows(docs.select("doc_id", "text"))))
    non_toxic, deduplicated, trimmed, redacted = outputs
    assert (
        0.8 * len(texts) < len(non_toxic) < 0.95 * len(texts)
        and non_toxic.items() < texts.items()
    )
    clusters = brute_force.jaccard_classes(non_toxic, 5, 80)
    assert (
        deduplicated
        == {n: text for n, text in non_toxic.items() if clusters[n][1] == n}
        != non_toxic
    )
    for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
        deduplicated, 100
    ).items():
        assert abs(len(trimmed[doc_id].encode()) - len(retained_bytes)) <= 3 * len(
            spans
        )
    ids_with_secrets = {
        n for n, text in trimmed.items() if brute_force.generic_secrets(text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        n for n, text in redacted.items() if text != trimmed[n]
    }
    assert not any(map(brute_force.generic_secrets, redacted.values()))
    assert_same_rows(
        pieces.groupBy("doc_id").sum("n_tokens"),
        [
            (doc_id, len(brute_force.split_words(text)) + 1)
            for doc_id, text in redacted.items()
        ],
    )
    assert (
        corpus_pipeline.run(spark, sample_dir, tmp_path).inputFiles()
        == pieces.inputFiles()
    )


def test_pipeline_stages_handle_edge_case_rows_and_conflicting_column_names(
    spark, tmp_path
):
    labels = pa.table({"doc_id": [1, None, 2], "toxic": [0, 1, None]})
    data_dir = write_tables(tmp_path, {"labels": labels})
    text = generate_text(Random(1), 3_000)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text, None),
        (3, None, None),
        (4, "", "a"),
    ]
    docs = make_documents(spark, [*rows, (None, "no id", None)], "source")
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, data_dir))
    expected = [(1, 2048), (1, 953), (3, 1), (4, 1), (None, 3)]
    assert_same_rows(docs.select("doc_id", "n_tokens"), expected)


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    names = ("documents", "embeddings", "labels")
    empty_tables = {
        name: pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        for name in names
    }
    results = run_all(
        spark, write_tables(tmp_path, empty_tables), [corpus_pipeline.run, *QUERIES]
    )
    assert not any(results.values())
