"""Exact set similarity join using Voronoi partitioning under the Jaccard distance.

Pivots partition a region into Voronoi cells. Each member is a *probe* (`asks`) in the cell of its
nearest pivot. By the triangle inequality, a match within radius r is at most 2r farther from that
pivot than from its own, and at most r beyond the cell's farthest member. Each member is therefore
replicated as a *candidate* (`answers`) to every cell whose distance bounds it satisfies. Cells are
partitioned recursively: by Spark until a region fits in one task, and then within the task down to
small matrix multiplications.

Pivots cannot split a dense cluster. In that case, the members within r/2 of the central pivot (the
*core*) are linked without pairwise comparison, and the rest are compared in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    ArrowColumn,
    flatten_lists,
    to_list_array,
    to_numpy,
    offsets_to_row_indices,
    flag_run_starts,
)
from tallyhouse.llm.links import LINK_STATS_SCHEMA, LinkStats, grid_shape, assign_tiles
from tallyhouse.llm.tasks import apply_to_cogroups, apply_to_groups
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.workspace import ScratchSpace

_PIVOTS = 16
_LEAF_MEMBERS = 64
_ROW_BATCH_SIZE = 256
_DENSE_CELLS = 1 << 22
# Fixed overhead added to each member's element count, which bounds the members per task.
_MEMBER_LOAD = 400
# Split a region only if at most this fraction of its comparisons remains.
_MAX_SPLIT_COST_RATIO = 0.7
# Tolerance that widens cell bounds and shrinks cores, so rounding errors never affect a link.
_EPSILON = 1e-9

_MEMBER_COLUMNS = [
    "region",
    "id",
    "copies",
    "elements",
    "met_in",
    "load",
    "asks",
    "answers",
]


def join_regions(
    members: DataFrame, min_percent: int, task_load: int, scratch: ScratchSpace
) -> DataFrame:
    """Return link statistics for all pairs within a region that are at least `min_percent` similar.

    Each member has a `region`, an `id`, a duplicate count (`copies`), its distinct `elements` and a
    list of other regions (`met_in`). Pairs that share a `met_in` region are handled there and
    skipped here. The output schema is `links.LINK_STATS_SCHEMA`.
    """
    radius = 1 - min_percent / 100
    load = F.least(F.size("elements") + _MEMBER_LOAD, F.lit(max(1, task_load // 4)))
    members = members.withColumns(
        {"load": load, "asks": F.lit(True), "answers": F.lit(True)}
    )
    fits_task = F.col("grid_rows") * F.col("grid_columns") <= 1
    leaves, link_stats = [], []
    while True:
        shapes = scratch.table(_compute_grid_shapes(members, task_load))
        leaves.append(_with_grid_shape(members, shapes.filter(fits_task)))
        if shapes.filter(~fits_task).isEmpty():
            break
        oversized = scratch.table(
            _with_distances(
                _with_grid_shape(members, shapes.filter(~fits_task)), radius
            )
        )
        members, unsplit = _split_regions(oversized, radius, scratch)
        if not unsplit.isEmpty():
            core_stats, rest = _resolve_cores(unsplit, radius)
            link_stats.append(core_stats)
            leaves.append(
                _with_grid_shape(
                    rest, scratch.table(_compute_grid_shapes(rest, task_load))
                )
            )
    tiles = assign_tiles(reduce(DataFrame.unionByName, leaves))
    join_tile = partial(_join_tile, min_percent)
    tile_stats = apply_to_groups(
        tiles, ["region", "tile"], join_tile, LINK_STATS_SCHEMA
    )
    return reduce(DataFrame.unionByName, link_stats, tile_stats)


def _compute_grid_shapes(members: DataFrame, task_load: int) -> DataFrame:
    shape = grid_shape(F.col("load"), task_load)
    region_sizes = members.groupBy("region").agg(F.count("*").alias("n"), *shape)
    return region_sizes.filter("n > 1").drop("n")


def _with_grid_shape(members: DataFrame, shapes: DataFrame) -> DataFrame:
    return lookup_join(
        members.select(*_MEMBER_COLUMNS), shapes, ["region"], "inner", "id"
    )


def _with_distances(members: DataFrame, radius: float) -> DataFrame:
    """Add each member's `distances` to its region's pivots, salting regions to bound group size."""
    sample_window = Window.partitionBy("region").orderBy(F.xxhash64("region", "id"))
    n_buckets = F.col("grid_columns")
    pivot_sample = (
        members.filter("asks")
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= _PIVOTS)
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
        .select("region", "part", "place", "elements")
    )

    def compute_distances(bucket: pa.Table, sample: pa.Table) -> pa.Table:
        chunks = [
            *sample.sort_by("place")["elements"].chunks,
            *bucket["elements"].chunks,
        ]
        sets = _IncidenceMatrix(pa.chunked_array(chunks, sample["elements"].type))
        pivots = _select_pivots(sets, np.arange(len(sample)), radius)
        distances = sets.distances(pivots, len(sample) + np.arange(len(bucket))).T
        column = to_list_array(
            distances.ravel(), len(pivots) * np.arange(len(bucket) + 1)
        )
        return bucket.select(_MEMBER_COLUMNS).append_column("distances", column)

    salted = members.select(
        *_MEMBER_COLUMNS, F.pmod(F.xxhash64("id"), n_buckets).alias("part")
    )
    fields = ", ".join(f"{name} {dtype}" for name, dtype in salted.drop("part").dtypes)
    samples = pivot_sample.toDF("of", "for_part", "place", "elements").groupBy(
        "of", "for_part"
    )
    schema = f"{fields}, distances array<double>"
    return apply_to_cogroups(
        salted.groupBy("region", "part"), samples, compute_distances, schema
    )


def _split_regions(
    members: DataFrame, radius: float, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split regions into Voronoi cells where that sufficiently reduces the comparison cost.

    Returns the cells as new regions, and the regions left unsplit.
    """
    distance = F.col("distance")
    nearest = F.array_min("distances")
    assigned = members.withColumn(
        "home", (F.array_position("distances", nearest) - 1).cast("int")
    )
    probes_by_cell = assigned.filter("asks").groupBy(
        "region", F.col("home").alias("cell")
    )
    cells = (
        lookup_join(
            assigned.select("*", F.posexplode("distances").alias("cell", "distance")),
            scratch.table(probes_by_cell.agg(F.max(nearest).alias("reach"))),
            ["region", "cell"],
            "inner",
            "id",
        )
        .filter(
            distance
            <= F.least(nearest + 2 * radius, F.col("reach") + radius) + _EPSILON
        )
        .withColumn("asks", F.col("asks") & (F.col("cell") == F.col("home")))
    )
    cost = F.sum(F.when(F.col("asks"), F.col("load"))).cast("double") * F.sum("load")
    region_costs = members.groupBy("region").agg(cost.alias("before"))
    cell_costs = cells.groupBy("region", "cell").agg(cost.alias("work"))
    regions_to_split = scratch.table(
        region_costs.join(
            cell_costs.groupBy("region").agg(F.sum("work").alias("after")), "region"
        )
        .filter(F.col("after") <= _MAX_SPLIT_COST_RATIO * F.col("before"))
        .select("region")
    )
    cells = lookup_join(cells, regions_to_split, ["region"], "left_semi", "id")
    unsplit = lookup_join(members, regions_to_split, ["region"], "left_anti", "id")
    return cells.withColumn("region", F.xxhash64("region", "cell")), unsplit


def _resolve_cores(unsplit: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Return each region's core link statistics, and two regions for its remaining comparisons."""
    in_core = F.col("distances")[0] <= radius / 2 - _EPSILON
    is_resolved = in_core & F.col("asks") & (F.size("met_in") == 0)
    cores = unsplit.filter(in_core).groupBy("region")
    cores = cores.agg(
        F.sum("copies").alias("core_size"), F.min("id").alias("connected_to")
    )
    core_stats = lookup_join(
        unsplit.filter(is_resolved), cores, ["region"], "inner", "id"
    ).select(
        "id", "connected_to", (F.col("core_size") - F.col("copies")).alias("n_links")
    )
    unresolved = unsplit.withColumn("asks", F.col("asks") & ~is_resolved)
    core_to_noncore = unsplit.withColumns(
        {
            "region": F.xxhash64("region", F.lit(-1)),
            "asks": is_resolved,
            "answers": ~in_core,
        }
    )
    return core_stats, unresolved.unionByName(core_to_noncore)


def _join_tile(min_percent: int, _: tuple, tile: pa.Table) -> pa.Table:
    sets = _IncidenceMatrix(tile["elements"])
    other_regions = _IncidenceMatrix(tile["met_in"])
    link_stats = LinkStats(to_numpy(tile["id"]), to_numpy(tile["copies"]))
    probes, candidates = (
        np.flatnonzero(to_numpy(tile[role])) for role in ("asks", "answers")
    )
    for cell_probes, columns in _iter_leaf_cells(
        sets, probes, candidates, 1 - min_percent / 100
    ):
        for start in range(0, len(cell_probes), _ROW_BATCH_SIZE):
            rows = cell_probes[start : start + _ROW_BATCH_SIZE]
            intersection, union = sets.compare(rows, columns)
            is_match = (100 * intersection >= min_percent * union) & (
                rows[:, None] != columns
            )
            if is_match.any():
                is_match &= other_regions.compare(rows, columns)[0] == 0
                link_stats.count(rows, columns, is_match)
                link_stats.connect(rows, columns, is_match)
    return link_stats.table()


class _IncidenceMatrix:
    """Sparse incidence matrix of a list column, omitting elements that occur in only one row."""

    def __init__(self, lists: ArrowColumn) -> None:
        values, offsets = flatten_lists(lists)
        order = np.argsort(values)
        is_run_start = flag_run_starts(values[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        self._sizes = np.diff(offsets)
        self._rows = offsets_to_row_indices(offsets)[order[is_shared]]
        self._elements = np.cumsum(is_run_start[is_shared]) - 1

    def compare(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact pairwise intersection and union sizes."""
        row_mask = np.zeros(len(self._sizes), bool)
        elem_mask = np.zeros(len(self._elements), bool)
        row_mask[rows] = True
        elem_mask[self._elements[row_mask[self._rows]]] = True
        row_mask[columns] = True
        entries = np.flatnonzero(elem_mask[self._elements] & row_mask[self._rows])
        row_index = np.cumsum(row_mask) - 1
        elements = (np.cumsum(elem_mask) - 1)[self._elements[entries]]
        height = np.count_nonzero(row_mask)
        width = np.count_nonzero(elem_mask)
        step = _DENSE_CELLS // max(height, 1)
        intersection = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, width, step):
            span = slice(*np.searchsorted(elements, (start, start + step)))
            dense = np.zeros((height, min(step, width - start)), np.float32)
            dense[row_index[self._rows[entries[span]]], elements[span] - start] = 1
            intersection += (
                dense[row_index[rows]] @ dense[row_index[columns]].T
            ).astype(np.int64)
        intersection = np.where(
            rows[:, None] == columns, self._sizes[columns], intersection
        )
        return (
            intersection,
            self._sizes[rows, None] + self._sizes[columns] - intersection,
        )

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        intersection, union = self.compare(rows, columns)
        return 1 - intersection / union


def _select_pivots(
    sets: _IncidenceMatrix, sample: np.ndarray, radius: float
) -> np.ndarray:
    """Greedily select pivots more than `2 * radius` apart from `sample`, most central first."""
    distances = sets.distances(sample, sample)
    selected = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, selected] > 2 * radius).all():
            selected.append(candidate)
    return sample[selected]


def _iter_leaf_cells(
    sets: _IncidenceMatrix, probes: np.ndarray, candidates: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if min(len(probes), len(candidates)) > _LEAF_MEMBERS:
        pivots = _select_pivots(sets, probes[:: -(-len(probes) // _PIVOTS)], radius)
        distances = sets.distances(pivots, np.concatenate((probes, candidates)))
        probe_dists, candidate_dists = np.hsplit(distances, [len(probes)])
        cell_ids = probe_dists.argmin(axis=0)
        max_dists = candidate_dists.min(axis=0) + 2 * radius
        cells = []
        for pivot in np.unique(cell_ids):
            bounds = (
                np.minimum(
                    max_dists, probe_dists[pivot, cell_ids == pivot].max() + radius
                )
                + _EPSILON
            )
            cells.append(
                (
                    probes[cell_ids == pivot],
                    candidates[candidate_dists[pivot] <= bounds],
                )
            )
        if sum(len(a) * len(b) for a, b in cells) <= _MAX_SPLIT_COST_RATIO * len(
            probes
        ) * len(candidates):
            for cell in cells:
                yield from _iter_leaf_cells(sets, *cell, radius)
            return
    yield probes, candidates
