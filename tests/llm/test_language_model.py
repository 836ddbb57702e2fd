from random import Random

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import language_model
from tallyhouse.llm.language_model import Vocabulary, score_documents
from tallyhouse.llm.log_bilinear import LogBilinear
from tallyhouse.storage.workspace import ScratchSpace
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows


def test_training_learns_context_and_keeps_probabilities_normalized():
    contexts = np.random.default_rng(6).integers(30, size=(40_000, 2))
    model = LogBilinear(np.full(30, 100))
    model.weights, _ = model.trained([(contexts, (contexts[:, 1] * 7) % 30)] * 3)
    probs = np.exp(model.log_probabilities(np.tile([4, 3], (30, 1)), np.arange(30)))
    assert np.isclose(probs.sum(), 1, atol=1e-5) and probs[21] > 0.7


def test_rare_and_unknown_token_shares_sum_to_one():
    vocabulary = Vocabulary(
        np.array([7, 8]), np.array([50, 40]), n_tokens=96, n_distinct=5
    )
    assert np.isclose(vocabulary.share_of_rare(np.array([4, 1, 1, 0])).sum(), 1)


def test_counts_are_exact_and_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = Random(7)

    def generate_sequential_words(length):
        start = rng.randrange(50)
        return [f"Step{(start + n) % 50}" for n in range(length)]

    ordered = generate_sequential_words(300)
    texts = [
        " ".join(ordered),
        " ".join(rng.sample(ordered, 300)),
        "never seen",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        " ".join(generate_sequential_words(150)) + " " + generate_text(rng, 5)
        for _ in range(300)
    ]
    rows = [
        *enumerate(texts),
        (99, texts[99]),
        (None, "a b"),
        (999, " ".join(generate_sequential_words(200_000))),
    ]
    scores = score_documents(
        make_documents(spark, rows), F.col("doc_id") < 8, n_symbols=100
    ).collect()
    expected = brute_force.unigram_scores(
        [(n is None or n < 8, text) for n, text in rows]
    )
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in scores],
        [(row[0], *metrics) for row, metrics in zip(rows, expected)],
    )
    by_id = {row.doc_id: row for row in scores}
    assert all(-np.inf < row.score < 0 for row in scores)
    assert by_id[0].score > 0.6 * by_id[0].base_score > by_id[1].score


def test_duplicate_rows_are_balanced_across_shards_and_all_counted(spark):
    rows = [
        *[(7, "again and again")] * 2_000,
        *[(None, "no id")] * 2_000,
        (8, "and once"),
    ]
    docs = make_documents(spark, rows)
    with ScratchSpace() as scratch:
        shards = language_model._build_balanced_shards(
            docs.select("doc_id", "text"), scratch
        )
        sizes = [size for _, size in shards.rows.groupBy("shard").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 2 * len(rows) / shards.count
    scores = score_documents(docs, F.col("doc_id") == 8, phases=1).collect()
    expected = brute_force.unigram_scores([(n != 7, text) for n, text in rows])
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in scores],
        [(row[0], *metrics) for row, metrics in zip(rows, expected)],
    )


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        make_documents(spark, [(1, "two words")]), F.lit(True), phases=1
    )
    assert_same_rows(scores, [(1, True, 3, 0, 0, 0.0, 0.0)])
