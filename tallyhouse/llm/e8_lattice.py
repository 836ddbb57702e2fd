"""Locality-sensitive hashing with the E8 lattice, the densest sphere packing in 8 dimensions.

Lattice points have all-integer or all-half-integer coordinates with an even sum. See Conway and
Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np


def _generate_shortest_vectors() -> np.ndarray:
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return candidates[
        ((candidates**2).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


NEIGHBOURS = _generate_shortest_vectors()

# Per-coordinate variance of a point distributed uniformly over a lattice cell.
_CELL_VARIANCE = 929 / 12960
# Lattice spacing as a multiple of the distance between two vectors at the similarity threshold.
_SPACING_PER_DISTANCE = 8
_BLOCK_CHOICES = range(4, 9)


def find_nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point for each row."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH where each table randomly projects unit vectors into `blocks` E8 lattices."""

    tables: int
    blocks: int
    spacing: float
    probes: int = 8
    seed: int = 8

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return keys per vector and table: the home cell, then its `probes` nearest neighbours."""
        cell_keys = np.empty(
            (len(unit_vectors), self.tables, 1 + self.probes), np.int64
        )
        for table in range(self.tables):
            rng = np.random.default_rng((self.seed, table))
            projection = (
                rng.standard_normal((unit_vectors.shape[1], 8 * self.blocks))
                / self.spacing
            )
            shift = rng.uniform(0, 2, 8 * self.blocks)
            weights = rng.integers(-(2**63), 2**63, (self.blocks, 8))
            points = (unit_vectors @ projection + shift).reshape(-1, 8)
            centres = find_nearest_points(points)
            home_keys = (2 * centres).astype(np.int64).reshape(
                len(unit_vectors), -1
            ) @ weights.ravel()
            probe_scores = ((points - centres) @ NEIGHBOURS.T).reshape(
                len(unit_vectors), -1
            )
            nearest = np.argpartition(-probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            key_deltas = (weights @ (2 * NEIGHBOURS.T).astype(np.int64)).ravel()
            cell_keys[:, table] = np.column_stack(
                (home_keys, home_keys[:, None] + key_deltas[nearest])
            )
        return cell_keys


def build_lattice_hash(
    min_cosine: float, n_vectors: int, recall: float = 0.99
) -> LatticeHash:
    """Build a hash in which vectors with similarity `min_cosine` collide with probability `recall`.

    The block count grows with the corpus, targeting about one false positive per vector per table.
    The table count is then estimated by simulation on random pairs; nothing is fitted to the data.
    """
    spacing = _SPACING_PER_DISTANCE * max(math.sqrt(2 - 2 * min_cosine), 1e-3)
    random_collision_prob = (4 * math.pi * (spacing**-2 + _CELL_VARIANCE)) ** -4
    for n_blocks in _BLOCK_CHOICES:
        trial_hash = LatticeHash(8, n_blocks, spacing)
        if n_vectors * (1 + trial_hash.probes) * random_collision_prob**n_blocks <= 1:
            break
    planes = np.linalg.qr(np.random.default_rng(0).standard_normal((500, 32, 2))).Q
    rotated = planes @ (min_cosine, math.sqrt(1 - min_cosine**2))
    left_keys = trial_hash.cells(planes[..., 0])
    right_keys = trial_hash.cells(rotated)
    collisions = (
        (left_keys == right_keys[..., :1]) | (right_keys == left_keys[..., :1])
    ).any(axis=2)
    miss_rate = 1 - (collisions.sum() + 1) / (collisions.size + 2)
    return replace(
        trial_hash, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
    )


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_dims]
    )
    return rounded
