import numpy as np

from tallyhouse.llm.e8_lattice import NEIGHBOURS, find_nearest_points
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tests.llm import brute_force
from tests.llm.samples import make_embeddings
from tests.support.compare import assert_same_rows


def rotate_vector(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (500, 8))
    nearest = find_nearest_points(points)
    assert len(NEIGHBOURS) == 240
    assert (
        not (nearest.sum(axis=1) % 2).any()
        and not ((nearest - nearest[:, :1]) % 1).any()
    )
    assert ((points - nearest) @ NEIGHBOURS.T <= 1).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for n, vector in enumerate(rng.normal(size=(400, 64))):
        rotated = 5 * rotate_vector(rng, vector, 0.9301 if n % 2 else 0.9299)
        rows += [(2 * n, vector.tolist(), 1), (2 * n + 1, rotated.tolist(), 1)]
    expected_ids = {
        n
        for n, (_, n_links) in brute_force.cluster_by_cosine(rows, 0.93).items()
        if n_links
    }
    linked = (
        cluster_embeddings(make_embeddings(spark, rows)).filter("n_links > 0").collect()
    )
    assert {(row.vec_id, row.n_links) for row in linked} <= {
        (n, 1) for n in expected_ids
    }
    assert len(linked) >= 0.95 * len(expected_ids) == 380


def test_dense_clusters_duplicates_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    vectors = [(rotate_vector(rng, centre, 0.995).tolist(), n % 2) for n in range(120)]
    vectors += [(centre.tolist(), label) for label in (0, 0, 0, 1, 2, None, None)]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [3.0, 4.0],
        [-1.0],
    ]
    vectors += [(vector, 0) for vector in edge_cases * 2] + [
        ([6.0, 8.0], 0),
        ([3.0, 4.0, 0.0], 0),
    ]
    rows = [(n, *vector) for n, vector in enumerate(vectors)]
    clusters = brute_force.cluster_by_cosine(rows, 0.93)
    expected = [
        (n, n_links, root, n == root) for n, (root, n_links) in clusters.items()
    ]
    embeddings = make_embeddings(spark, [*rows, rows[5], (None, centre.tolist(), 0)])
    assert_same_rows(
        cluster_embeddings(embeddings, tile_vectors=25),
        [*expected, (None, 0, None, True)],
    )
