from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import voronoi
from tallyhouse.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tallyhouse.llm.links import assign_components
from tallyhouse.storage.workspace import ScratchSpace
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows


def make_chained_clusters(rng, n_clusters, cluster_size):
    """Build clusters of sets from 60 elements each, plus a chain of sets linked to the first."""
    sets = [set(range(start, start + 60)) for start in range(1, 120, 2)]
    for cluster in range(n_clusters):
        for _ in range(cluster_size):
            sampled = rng.sample(range(60), 60 - rng.choice([0, 1, 1, 2, 5, 9]))
            sets.append({1000 * cluster + n for n in sampled} | {10**6 + len(sets)})
    return sets


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_clusters_and_link_counts_match_brute_force(spark, width, percent):
    rng = Random(5)
    passage = generate_text(rng, 150)
    long_text = generate_text(rng, 60_000, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 20),
    ]
    texts += ["ha " * 99, "HA " * 9]
    for size in (5, 12, 40, 90, 200):
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(25)
        ]
        texts += [f"{passage} {generate_text(rng, size)}" for _ in range(6)]
    numbered_words = [f"w{n}" for n in range(23)]
    texts += [" ".join(numbered_words[:size]) for size in (23, 20, 19, 16)]
    rows = [*enumerate(texts), (30, texts[30]), (31, ""), (None, "x")]
    expected = brute_force.jaccard_classes(dict(enumerate(texts)), width, percent)
    assert_same_rows(
        cluster_by_jaccard(make_documents(spark, rows), width, percent),
        [
            *((doc_id, *values) for doc_id, values in expected.items()),
            (None, 1, None, 0),
        ],
    )


def test_splitting_dense_region_by_pivots_cores_and_tiles_preserves_links(spark):
    sets = make_chained_clusters(Random(6), 3, 90)
    members = spark.createDataFrame(
        [(0, n, 1, sorted(elements), []) for n, elements in enumerate(sets)],
        "region long, id long, copies long, elements array<long>, met_in array<long>",
    )
    expected = brute_force.find_clusters(
        list(range(len(sets))), find_similar_pairs(sets, 85)
    )
    with ScratchSpace() as scratch:
        members = scratch.table(members)
        join_results = scratch.table(voronoi.join_regions(members, 85, 30_000, scratch))
        actual = assign_components(members.select("id", "copies"), join_results).drop(
            "copies"
        )
        assert_same_rows(actual, [(n, *values) for n, values in expected.items()])


def test_pivots_prune_most_comparisons_without_missing_similar_pairs():
    sets = make_chained_clusters(Random(7), 12, 40)
    all_indices = np.arange(len(sets))
    comparisons = np.zeros((len(sets), len(sets)), int)
    matrix = voronoi._IncidenceMatrix(pa.array(map(sorted, sets)))
    for queries, candidates in voronoi._iter_leaf_cells(
        matrix, all_indices, all_indices, 0.15
    ):
        comparisons[np.ix_(queries, candidates)] += 1
    assert comparisons.max() == 1 and comparisons.mean() < 0.25
    assert all(
        comparisons[a, b] and comparisons[b, a] for a, b in find_similar_pairs(sets, 85)
    )


def test_keeps_first_document_per_cluster_with_all_columns(spark):
    rng = Random(8)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    expected = [(2, text), (3, other_text), (4, None), (5, None), (None, text)]
    docs = make_documents(
        spark,
        [
            *expected,
            (2, text),
            (7, text.upper()),
            (9, apply_random_edits(rng, text, 2)),
        ],
    )
    extra_values = ["mine"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *extra_values) for row in expected]
    )
