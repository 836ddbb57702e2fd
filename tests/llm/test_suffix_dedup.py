from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tallyhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tallyhouse.llm.suffix_dedup import (
    remove_repeats,
    find_repeated_spans,
    trim_repeats,
)
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows


def assert_matches_naive_suffix_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from([0, 1, 2, 255]), max_size=200).map(bytes)
)
def test_suffix_array_matches_naive_sort_for_short_strings(text):
    assert_matches_naive_suffix_sort(text)


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 900,
        b"ab" * 400 + b"a" * 99,
        generate_text(Random(1), 150).encode() * 3,
        Random(2).randbytes(5_000),
    ],
    ids=["run", "period", "copies", "noise"],
)
def test_suffix_array_matches_naive_sort_for_long_strings(text):
    assert_matches_naive_suffix_sort(text)


def test_removes_exactly_the_bytes_in_repeated_windows(spark):
    rng = Random(3)
    passage = generate_text(rng, 60, "cc")
    long_text = generate_text(rng, 30_000)
    min_span = "".join(rng.choices("0123456789", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_400:65_700],
        f"{long_text[:500]} {passage}",
    ]
    texts += [
        f"a{min_span}b",
        f"c{min_span}d",
        f"e{min_span[:99]}f",
        min_span[:50],
        min_span[50:],
        min_span + min_span,
    ]
    texts += [
        "z" * 100,
        "z" * 101,
        "y" * 150_000,
        "ab" * 200,
        f"é{passage}é",
        f"©{passage}è",
    ]
    texts += [apply_random_edits(rng, passage, 2) for _ in range(20)]
    texts_by_id = {n * 10**15 - 5: text for n, text in enumerate(texts)}
    rows = [*texts_by_id.items(), (max(texts_by_id), texts[-1]), (None, min_span)]
    expected = [
        (doc_id, len((texts_by_id[doc_id] or "").encode()), len(spans), retained_bytes)
        for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
            texts_by_id, 100
        ).items()
    ]
    actual_df = remove_repeats(make_documents(spark, rows))
    assert_same_rows(actual_df, [*expected, (None, 100, 0, min_span.encode())])


def test_passage_in_every_document_is_retained_once_across_shards(spark):
    rng = Random(4)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 5)
    texts = {
        n: f"{generate_text(rng, 6)} {line} {n} {apply_random_edits(rng, passage, 1)}"
        for n in range(400)
    }
    expected = brute_force.remove_repeated_spans(texts, 40)
    assert_same_rows(
        find_repeated_spans(
            make_documents(spark, texts.items()), min_bytes=40, shard_bytes=30_000
        ),
        [(doc_id, *span) for doc_id, (spans, _) in expected.items() for span in spans],
    )


def test_trim_repeats_preserves_character_boundaries_and_all_columns(spark):
    passage = generate_text(Random(5), 40)
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è!"), (3, passage), (4, None)]
    extra_values = ["mine"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        trim_repeats(make_documents(spark, rows)),
        [(*row, *extra_values) for row in (rows[0], (2, "©!"), (3, ""), (4, None))],
    )
