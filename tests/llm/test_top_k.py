import numpy as np
import pytest

from tallyhouse.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from tallyhouse.llm.top_k import quantize, top_k
from tests.llm import brute_force
from tests.llm.samples import make_embeddings
from tests.support.compare import assert_same_rows


def test_bounds_prune_most_clustered_points_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(4)
    points = np.repeat(rng.integers(-99, 99, (40, 16)), 100, axis=0)
    points += rng.integers(-2, 3, points.shape)
    tree = BallTreeNode(points, np.arange(4000), 32)
    queries = points[::400]
    sentinel_ids = np.full(10, -1)
    exact_scores = np.sort(queries @ points.T)[:, :-6:-1]
    baseline_search = TopKSearch(
        queries, sentinel_ids, 5, np.full(10, NO_SCORE), sentinel_ids
    )
    threshold_search = TopKSearch(
        queries, sentinel_ids, 5, 2 * exact_scores[:, 0], sentinel_ids
    )
    baseline_search.walk(tree)
    threshold_search.walk(tree)
    assert (baseline_search.scores == exact_scores).all()
    assert threshold_search.n_scored < baseline_search.n_scored < 0.3 * 10 * 4000


@pytest.mark.parametrize(("n_vectors", "k"), [(600, 7), (3, 50)])
def test_top_k_matches_brute_force_across_shard_batches(spark, n_vectors, k):
    rng = np.random.default_rng(5)
    vectors = [
        None,
        [1.0, None],
        [np.nan],
        [-np.inf],
        [],
        [0.0] * 6,
        [-1e-9] * 6,
        [0.5, 0.5],
    ]
    vectors += [[2e7 + n / 64, 1e7] for n in range(5)] + [[0.2] * 6] * 30
    vectors += (rng.integers(-3, 4, (n_vectors, 6)) / 40).tolist()
    rows = [(n - 8, vector, None) for n, vector in enumerate(vectors)]
    quantized_df = quantize(
        make_embeddings(spark, [*rows, rows[20], (None, [9.0], 0), (-99, [1e30], 0)])
    )
    actual_df = top_k(
        quantized_df.filter("vec_id % 4 = 0"),
        quantized_df,
        k,
        shard_vectors=60,
        block_queries=100,
    )
    assert_same_rows(actual_df, brute_force.top_matches(rows, k, every=4))
