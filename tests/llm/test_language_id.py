from random import Random

from tallyhouse.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.samples import SYLLABLES, make_documents, generate_text
from tests.support.compare import assert_same_rows


def test_identifies_language_from_full_text_and_rejects_low_confidence(spark):
    rng = Random(1)
    train_rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    train_rows += [
        (90, generate_text(rng, 60), None),
        (91, None, "dd"),
        (92, "1 2", "dd"),
        (93, "x", "aa"),
    ]
    dictionaries = fit_dictionaries(make_documents(spark, train_rows, "lang"))
    assert list(dictionaries) == ["aa", "bb", "cc"]

    cases = [
        (n, generate_text(rng, 30, lang), lang, lang)
        for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    cases += [
        (
            20,
            generate_text(rng, 2_000, "aa") + " " + generate_text(rng, 200_000, "bb"),
            "bb",
            "bb",
        ),
        (21, generate_text(rng, 30, "cc").upper().replace(" ", "!!! "), "cc", "cc"),
        (22, "漢", "aa", "und"),
        *[(None, generate_text(Random(2), 30, "bb"), "bb", "bb")] * 2,
        *[(23, text, "und", "und") for text in (None, "", "12 ?! 😀")],
    ]
    predictions = identify_languages(
        make_documents(spark, [case[:2] for case in cases]), dictionaries
    )
    assert_same_rows(
        predictions.selectExpr(
            "doc_id", "lang_pred", "language", "score BETWEEN 0 AND 1"
        ),
        [
            (doc_id, predicted, accepted, True)
            for doc_id, _, predicted, accepted in cases
        ],
    )


def test_language_is_undetermined_without_training_data(spark):
    dictionaries = fit_dictionaries(make_documents(spark, [], "lang"))
    predictions = identify_languages(
        make_documents(spark, [(1, "words")]), dictionaries
    )
    assert_same_rows(predictions, [(1, "und", 0.0, 0.0, True, "und")])
