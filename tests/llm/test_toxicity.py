"""Tests for the toxicity classifier. All insults are made-up words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(rng, is_toxic):
    words = generate_text(rng, rng.randint(50, 300), rng.choice([*SYLLABLES])).split()
    for _ in range(is_toxic * (1 + len(words) // 50)):
        insult = rng.choice(["Grobnik!", "«snarf»", f"blorf{rng.randrange(10**6)}"])
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def fit_test_model(spark, clean, toxic, **fit_kwargs):
    texts = [*enumerate(clean + toxic)]
    labels = spark.createDataFrame(
        [(n, int(n >= len(clean))) for n, _ in texts], LABELS_SCHEMA
    )
    return fit_toxicity(make_documents(spark, texts), labels, **fit_kwargs)


def test_absolute_discounting_with_backoff_returns_normalized_probabilities():
    counts = np.array([[3.0, 1, 0], [0, 0, 0], [0, 0, 9]])
    probs = toxicity._apply_absolute_discounting(counts, np.array([0.5, 0.3, 0.2]))
    assert np.allclose(probs[:2], [[0.75, 0.175, 0.075], [0.5, 0.3, 0.2]])
    assert np.allclose(probs.sum(axis=1), 1)


def test_classifies_unseen_texts_despite_label_noise_and_duplicates(spark):
    rng = Random(9)
    train_rows = [(n, make_synthetic_text(rng, n % 8 == 0)) for n in range(800)]
    labels = [(n, int((n % 8 == 0) != (n % 97 == 1))) for n in range(800)]
    train_rows += [(n, train_rows[0][1] + " harmless") for n in range(800, 1_000)]
    labels += [
        *((n, 1) for n in range(800, 1_000)),
        (None, 1),
        (3, None),
        (8, 0),
        (-5, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, train_rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    clean = [
        *(make_synthetic_text(rng, False) for _ in range(100)),
        "quite harmless",
        *EDGE_CASE_TEXTS,
    ]
    toxic = [make_synthetic_text(rng, True) for _ in range(100)]
    toxic.append(" ".join(clean[:100] + toxic * 10))
    rows = (
        [(0, text) for text in clean]
        + [(1, text) for text in toxic]
        + [(None, toxic[0])]
    )
    scored_df = score_toxicity(make_documents(spark, rows), model)
    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1")
        .groupBy("doc_id", "predicted")
        .count(),
        [(0, 0, len(clean)), (1, 1, len(toxic)), (None, 1, 1)],
    )
    extra_values = ["mine"] * len(CONFLICTING_COLUMN_NAMES)
    non_toxic_df = drop_toxic(make_documents(spark, rows), model)
    assert_same_rows(non_toxic_df, [(0, text, *extra_values) for text in clean])


def test_training_deduplicates_near_duplicates_but_keeps_partially_overlapping_texts(
    spark,
):
    # The texts and their typos are synthetic.
    rng = Random(4)
    passage = generate_text(rng, 100)
    toxic = [f"{passage} {generate_text(rng, 100)}" for _ in range(60)]
    toxic += [toxic[1], *(apply_random_edits(rng, toxic[0], 1) for _ in range(40))]
    # With n examples, all of them toxic, every text scores (n + 1) / (n + 2).
    assert np.allclose(
        fit_test_model(spark, [], toxic).score(pa.array(["any text"])), 61 / 62
    )


@pytest.mark.parametrize(
    "n_insults, uses", [(12, 12), (48, 3)], ids=["past the bound", "rare"]
)
def test_detects_every_insult_when_vocabulary_exceeds_max_markers(
    spark, n_insults, uses
):
    rng = Random(6)
    insults = ["".join(rng.choices("bdfgjqvwxz", k=9)) for _ in range(n_insults)]

    def make_text(insult=""):
        return f" {insult} ".join(generate_text(rng, 15) for _ in range(4))

    clean = [make_text() for _ in range(1_000)]
    model = fit_test_model(
        spark, clean, [make_text(insult) for insult in insults * uses], max_markers=6
    )
    assert (
        np.min(model.score(pa.array([make_text(insult) for insult in insults]))) >= 0.7
    )
    assert np.max(model.score(pa.array([make_text() for _ in range(100)]))) < 0.7


def test_scores_are_neutral_without_labels(spark):
    docs = make_documents(spark, [(1, "any text"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert_same_rows(score_toxicity(docs, model), [(1, 0.5, 0), (2, 0.5, 0)])
